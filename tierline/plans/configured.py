"""The raw ingest as configured: one run for every stored endpoint list.

A list's requests are answered from recorded fetches, the latest one of each URL. A list
without endpoints stops with an alert before it requests anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.json_values import compact
from tierline.functions.messages import failure_body, failure_subject
from tierline.plans.raw import empty_endpoint_alerts, explode_endpoint_lists, with_fetch_reason
from tierline.session import new_work_dir, stored
from tierline.sources.tables import read_table

ANSWER = ("response_id", "requested_at", "status_code", "payload")


def latest_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request with its latest recorded fetch: that of the same URL without leading spaces.

    The latest fetch is chosen over narrow columns; only chosen payloads move to the
    requests. A request whose URL was never fetched has no answer.
    """
    wanted = requests.withColumn("asked", F.ltrim("url"))
    urls = stored(wanted.select("asked").distinct(), "requested-urls")
    latest = (responses.join(urls, F.col("url") == F.col("asked"), "left_semi").groupBy(F.col("url").alias("asked"))
              .agg(F.max(F.struct("requested_at", "response_id")).alias("latest")).select("asked", "latest.response_id"))
    answers = responses.select(*ANSWER).join(stored(latest, "latest-answers"), "response_id")
    return wanted.join(answers, "asked", "left").drop("asked")


@dataclass
class ConfiguredIngest:
    """``report`` has one row for each list; ``alerts`` are its subjects and messages."""
    report: DataFrame
    alerts: DataFrame


def run_configured_ingest(spark: SparkSession, lists: DataFrame, responses: DataFrame, raw_path: str) -> ConfiguredIngest:
    """Run every endpoint list and store what it accepts as ``raw_path/source=<s>/dataset=<d>``.

    Of several endpoints of one dataset the last in the list stays. Each run replaces the
    datasets that it has and leaves the others. Nothing is stored for a stopped run.
    """
    requests = explode_endpoint_lists(lists).drop("dataset")
    judged = stored(with_fetch_reason(latest_answers(requests, responses)), "answered-requests")
    last = F.max_by("payload", F.struct("list_id", "position"))
    accepted = judged.where("reason is null").groupBy("source", "dataset").agg(last.alias("payload"))
    (accepted.select(compact("payload").alias("value"), "source", "dataset").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source", "dataset").text(raw_path))

    counts = judged.groupBy("list_id").agg(F.count("*").alias("seen"), F.count_if(F.col("reason").isNull()).alias("succeeded"))
    job = F.concat(F.lit("data_"), "source", F.lit("_raw"))
    failed = F.col("seen") - F.col("succeeded")
    stopped = empty_endpoint_alerts(lists).select("list_id", F.lit(True).alias("stopped"), "subject", "message")
    number = lambda value: F.coalesce(value, F.lit(0)).cast("bigint")
    report = (lists.select("list_id", "source", job.alias("job")).join(counts, "list_id", "left").join(stopped, "list_id", "left")
              .select("list_id", "source", "job", F.coalesce("stopped", F.lit(False)).alias("stopped"), number(F.col("seen")).alias("seen"),
                      number(F.col("succeeded")).alias("succeeded"), number(failed).alias("failed"),
                      F.when(failed > 0, failure_subject(F.col("job"))).otherwise(F.col("subject")).alias("alert_subject"),
                      F.when(failed > 0, failure_body(F.col("job"), failed)).otherwise(F.col("message")).alias("alert_message")))
    report = stored(report, "configured-ingest")
    return ConfiguredIngest(report, report.where("alert_subject is not null").select("list_id", "alert_subject", "alert_message"))


def configured_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the raw ingest for every configured endpoint list."""
    return run_configured_ingest(spark, read_table(spark, root, "endpoint_lists"), read_table(spark, root, "api_responses"),
                                 new_work_dir(spark, "configured-raw")).report
