"""Full refresh: raw, bronze, silver, data quality and gold, in order.

Each stage reads what the previous stage stored, so lineage is cut at every
layer and a lost executor only recomputes within one stage.  Per-dataset
problems become outcome rows; a stage that fails outright stops the refresh
before gold is written and raises one failure message to the caller.
Data-quality results are stored but never gate the gold table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.messages import failure_body
from tierline.operators import quality as Q
from tierline.plans.bronze import bronze_from_snapshot, bronze_outcomes, field_types_by_dataset, with_elements
from tierline.plans.catalog import register
from tierline.plans.gold import gold_from_silver, gold_post_statistics
from tierline.plans.raw import classify_fetches, snapshot_of
from tierline.plans.silver import SILVER_DATASETS, clean_dataset, silver_outcome
from tierline.plans.wordpress import (BRONZE_SCHEMAS, DEFAULT_AS_OF, GOLD_PARTITION_KEYS, GOLD_TABLE,
                                      SILVER_RECIPES, SOURCE, silver_posts_ruleset,
                                      silver_statistics_pages_ruleset)
from tierline.session import materialize, new_work_dir, run_concurrently, stored
from tierline.sources.sinks import read_raw_payloads, write_raw_payloads, write_table
from tierline.sources.storage import committed_subdirs
from tierline.sources.tables import read_recursive, read_table

GOLD_INPUTS = ("posts", "statistics_pages")
OUTCOME_COLUMNS = ["source", "layer", "item", "dataset", "ok", "reason"]


class RefreshFailed(RuntimeError):
    """A stage of the refresh failed outright; no gold was written."""


@dataclass
class RefreshResult:
    lake: str
    gold: DataFrame
    outcomes: DataFrame
    quality: dict[str, DataFrame] = field(default_factory=dict)

    def alerts(self) -> DataFrame:
        """One alert per layer with failed items: subject and message text."""
        return layer_alerts(self.outcomes)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _outcome(df: DataFrame, layer: str, item, dataset) -> DataFrame:
    return df.select(F.lit(SOURCE).alias("source"), F.lit(layer).alias("layer"),
                     item.cast("string").alias("item"), dataset.cast("string").alias("dataset"),
                     F.col("ok"), F.col("reason").cast("string").alias("reason"))


def raw_outcomes(fetches: DataFrame) -> DataFrame:
    """Raw-layer outcomes of classified fetches."""
    return _outcome(fetches, "raw", F.col("response_id"), F.col("dataset"))


def planned_silver_outcomes(bronze_report: DataFrame) -> DataFrame:
    """Lenient silver outcome of each ok bronze dataset, from the bronze report alone.

    Bronze tables typed from payloads always carry their declared columns, so
    whether cleaning can run depends only on the name (a recipe exists and
    its dropped columns are declared) and the row count.  One narrow
    projection of the bronze report; no per-dataset job.
    """
    runnable = [name for name in SILVER_DATASETS
                if set(SILVER_RECIPES[name].drop) <= {c for c, _ in BRONZE_SCHEMAS[name]}]
    mapped = F.col("dataset").isin(*SILVER_DATASETS)
    reason = (F.when(~mapped, F.lit("unmapped"))
              .when(~F.col("dataset").isin(*runnable), F.lit("missing_column"))
              .when(F.col("rows") == 0, F.lit("empty")))
    return (bronze_report.where("ok").withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull()))


def ok_datasets(outcomes: DataFrame) -> list[str]:
    """Names of the datasets a layer accepted (one small row per dataset)."""
    return sorted(r["dataset"] for r in outcomes.where("ok").select("dataset").collect())


def refresh_outcomes_of(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Outcome rows of all three layers, computed without storing any layer."""
    fetches = stored(classify_fetches(responses), "fetch-outcomes")
    report = materialize(bronze_outcomes(snapshot_of(responses, fetches)))
    bronze = _outcome(report, "bronze", F.col("dataset"), F.col("dataset"))
    silver = _outcome(planned_silver_outcomes(report), "silver", F.col("dataset"), F.col("dataset"))
    return _union([raw_outcomes(fetches), bronze, silver]).select(*OUTCOME_COLUMNS)


def refresh_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome row per item handled in the raw, bronze and silver layers."""
    return refresh_outcomes_of(spark, read_table(spark, root, "api_responses"))


def layer_summary(outcomes: DataFrame) -> DataFrame:
    """Per layer: items seen, succeeded and failed, the job name and alert subject."""
    job = F.concat(F.lit(f"data_{SOURCE}_"), F.col("layer"))
    counted = outcomes.groupBy("layer").agg(F.count(F.lit(1)).alias("seen"),
                                            F.count_if("ok").alias("succeeded"))
    failed = F.col("seen") - F.col("succeeded")
    return counted.select(
        "layer", job.alias("job"), F.col("seen").cast("bigint").alias("seen"),
        F.col("succeeded").cast("bigint").alias("succeeded"), failed.cast("bigint").alias("failed"),
        F.when(failed > 0, F.concat(job, F.lit(": Ran With Failures"))).alias("alert_subject"))


def layer_alerts(outcomes: DataFrame) -> DataFrame:
    """Alerts of a refresh: '<job>: Ran With Failures' and its message, per failing layer."""
    summary = layer_summary(outcomes)
    return (summary.where(F.col("failed") > 0)
            .select("layer", F.col("alert_subject").alias("subject"),
                    failure_body(F.col("job"), F.col("failed")).alias("message")))


def refresh_layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per layer of a full refresh: seen, succeeded and failed, with the alert subject."""
    return layer_summary(refresh_outcomes(spark, root))


def run_bronze_stage(spark: SparkSession, raw_layer: DataFrame, bronze_root: str,
                     report_path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Raw to bronze: type every acceptable dataset of the raw layer and store it.

    ``raw_layer`` has dataset and payload columns (the stored raw layer, or
    whole JSON documents from ``read_json_documents``).  Returns the stored
    report (one row per dataset) and the stored bronze tables, registered as
    ``bronze_<name>``.  A dataset that is not ok is not written, so its old
    copy stays.  Each document is parsed once: report, types and tables read the
    elements that this keeps for the length of the stage.
    """
    parsed = with_elements(raw_layer).select("dataset", "_elements").persist()
    try:
        report = spark.read.parquet(write_table(bronze_outcomes(parsed), report_path))
        types = field_types_by_dataset(parsed)

        def store(name: str):
            typed = bronze_from_snapshot(parsed, name, types.get(name, {}))
            return lambda: spark.read.parquet(write_table(typed, f"{bronze_root}/{name}"))

        bronze = run_concurrently({name: store(name) for name in ok_datasets(report)})
    finally:
        parsed.unpersist()
    for name, table in bronze.items():
        register(spark, f"bronze_{name}", table)
    return report, bronze


def run_silver_stage(spark: SparkSession, bronze: dict[str, DataFrame], silver_root: str,
                     strict: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Bronze to silver: clean each known dataset and store the ok ones.

    One outcome per dataset (unmapped, missing_column, empty and, when
    ``strict``, bad_timestamp); the outcomes are one small job.  Only ok
    datasets are written, so a failed dataset keeps its old silver copy.
    Returns the outcomes and the stored silver tables, registered as
    ``silver_<name>``.
    """
    parts = [silver_outcome(name, df, strict) for name, df in sorted(bronze.items())]
    if not parts:
        empty = spark.createDataFrame([], "dataset string, rows_in bigint, rows_out bigint, "
                                          "columns_out int, ok boolean, reason string")
        return empty, {}
    outcomes = _union(parts)
    rows = outcomes.collect()

    def store(name: str):
        cleaned = clean_dataset(name, bronze[name])
        return lambda: spark.read.parquet(write_table(cleaned, f"{silver_root}/{name}"))

    silver = run_concurrently({row["dataset"]: store(row["dataset"]) for row in rows if row["ok"]})
    for name, table in silver.items():
        register(spark, f"silver_{name}", table)
    return spark.createDataFrame(rows, outcomes.schema), silver


QUARANTINE_KEEP = {
    "silver_posts": ["ID", "post_type", "post_date", "post_modified"],
    "silver_statistics_pages": ["page_id", "id", "date", "count"],
}


def run_quality_stage(spark: SparkSession, tables: dict[str, DataFrame], quality_root: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Evaluate both silver rulesets on the tables given and store the results.

    ``tables`` holds bronze_<name> and silver_<name> tables.  Results carry
    the ruleset name and evaluation time; they are advisory.  The rows that
    break a row-level rule are stored beside the silver tables as
    ``<ruleset>_failing_rows``; the silver tables themselves are untouched.
    """
    evaluated_at = dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    outputs = {}
    for ruleset, table in ((silver_posts_ruleset(as_of), "silver_posts"),
                           (silver_statistics_pages_ruleset(as_of), "silver_statistics_pages")):
        if table not in tables:
            continue
        results = Q.evaluate(ruleset, tables[table], tables).select(
            F.lit(ruleset.name).alias("ruleset"),
            F.lit(evaluated_at).cast("timestamp_ntz").alias("evaluated_at"), "*")
        outputs[ruleset.name] = results
        outputs[f"{ruleset.name}_failing_rows"] = Q.failing_rows(ruleset, tables[table], tables,
                                                                 keep=QUARANTINE_KEEP[table])

    def store(name: str):
        return lambda: spark.read.parquet(write_table(outputs[name], f"{quality_root}/{name}"))

    return run_concurrently({name: store(name) for name in outputs})


def empty_table(spark: SparkSession, name: str, cleaned: bool) -> DataFrame:
    """A bronze or cleaned table without rows, standing in for a dataset that failed."""
    bronze = spark.createDataFrame([], ", ".join(f"`{column}` {kind}" for column, kind in BRONZE_SCHEMAS[name]))
    return clean_dataset(name, bronze) if cleaned else bronze


def run_gold_stage(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Gold from the stored silver posts and page views, stored and registered.

    A dataset that no refresh has stored yet counts as an empty table.
    """
    stored = committed_subdirs(spark, silver_root)
    posts, stats = (read_recursive(spark, f"{silver_root}/{name}") if name in stored
                    else empty_table(spark, name, cleaned=True) for name in GOLD_INPUTS)
    gold = spark.read.parquet(write_table(gold_from_silver(posts, stats), f"{gold_root}/{GOLD_TABLE}"))
    register(spark, f"gold_{GOLD_TABLE}", gold)
    return gold


def run_full_refresh(spark: SparkSession, responses: DataFrame, lake: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> RefreshResult:
    """Run every layer from recorded fetches into ``lake`` and return the stored gold.

    Layout: ``raw/dataset=<name>/``, ``bronze/<name>/``, ``silver/<name>/``,
    ``quality/<ruleset>/``, ``gold/<table>/`` and ``reports/``.  Silver
    timestamps parse leniently.
    """
    stage = "raw"
    try:
        fetches = stored(classify_fetches(responses), "fetch-outcomes")
        write_raw_payloads(snapshot_of(responses, fetches), f"{lake}/raw")
        outcomes = [raw_outcomes(fetches)]

        stage = "bronze"
        report, bronze = run_bronze_stage(spark, read_raw_payloads(spark, f"{lake}/raw"),
                                          f"{lake}/bronze", f"{lake}/reports/bronze_outcomes")
        outcomes.append(_outcome(report, "bronze", F.col("dataset"), F.col("dataset")))

        stage = "silver"
        silver_report, silver = run_silver_stage(spark, bronze, f"{lake}/silver", strict=False)
        outcomes.append(_outcome(silver_report, "silver", F.col("dataset"), F.col("dataset")))

        stage = "quality"
        tables = {f"bronze_{name}": empty_table(spark, name, cleaned=False) for name in GOLD_INPUTS}
        tables.update({f"silver_{name}": empty_table(spark, name, cleaned=True) for name in GOLD_INPUTS})
        tables.update({f"bronze_{k}": v for k, v in bronze.items()})
        tables.update({f"silver_{k}": v for k, v in silver.items()})
        quality = run_quality_stage(spark, tables, f"{lake}/quality", as_of)

        stage = "gold"
        gold = run_gold_stage(spark, f"{lake}/silver", f"{lake}/gold")
        report_path = write_table(_union(outcomes).select(*OUTCOME_COLUMNS), f"{lake}/reports/outcomes")
        return RefreshResult(lake, gold, spark.read.parquet(report_path), quality)
    except RefreshFailed:
        raise
    except Exception as exc:
        raise RefreshFailed(f"data_{SOURCE}_{stage}: Failed: {exc}") from exc


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh from the recorded fetches and return the gold table."""
    lake = new_work_dir(spark, "lake")
    return run_full_refresh(spark, read_table(spark, root, "api_responses"), lake).gold


def write_gold_partitioned(gold: DataFrame, path: str) -> str:
    """Store gold partitioned by view year and month (snappy, overwrite)."""
    return write_table(gold, path, partition_by=GOLD_PARTITION_KEYS)


def read_gold_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the partitioned gold back with its partition columns as bigint, in column order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in GOLD_PARTITION_KEYS else F.col(c)
                       for c in columns])


def gold_post_statistics_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The gold table stored partitioned by view year and month, read back."""
    gold = gold_post_statistics(spark, root)
    path = write_gold_partitioned(gold, new_work_dir(spark, "gold-partitioned"))
    return read_gold_partitioned(spark, path, gold.columns)
