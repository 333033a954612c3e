"""Run reports: counts of items seen, succeeded and failed, and failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.messages import failure_body, failure_subject


def run_alert(outcomes: DataFrame, job: str) -> DataFrame:
    """One alert row (subject, message) when any outcome is not ok; none otherwise.

    ``outcomes`` needs a boolean ``ok`` column; one aggregate counts the
    failures.
    """
    failed = outcomes.agg(F.count_if(~F.col("ok")).alias("failed"))
    return (failed.where(F.col("failed") > 0)
            .select(failure_subject(F.lit(job)).alias("subject"),
                    failure_body(F.lit(job), F.col("failed")).alias("message")))
