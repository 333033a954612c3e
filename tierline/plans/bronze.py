"""Bronze layer: typed Parquet tables from raw JSON snapshots.

A snapshot payload that is a non-empty JSON array of objects becomes one row
per element.  Declared columns convert by fixed rules (see
``tierline.functions.json_values``); undeclared fields, where a dataset keeps
them, are typed by the JSON kinds seen across elements.  The only driver-side
step is that small field/kind summary, needed to fix the table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json_values as J
from tierline.operators.projection import spread, with_columns_once
from tierline.plans.raw import snapshot_of
from tierline.functions.messages import job_name
from tierline.operators.reporting import run_alert
from tierline.plans.wordpress import BRONZE_SCHEMAS, KEEPS_EXTRA_FIELDS, SOURCE
from tierline.session import materialize
from tierline.sources.tables import read_table


def with_elements(snapshot: DataFrame) -> DataFrame:
    """Add ``_elements``: the payload's array elements (NULL when not an array).

    Parsed once into its own column; later projections reference it.  A snapshot that
    has the column already is returned as it is.
    """
    if "_elements" in snapshot.columns:
        return snapshot
    J.allow_repeated_keys(snapshot.sparkSession)
    return with_columns_once(snapshot, {"_elements": J.elements("payload")})


def elements_are_table() -> Column:
    """True when ``_elements`` is non-empty and every element is an object."""
    arr = F.col("_elements")
    return (F.coalesce(F.array_size(arr) > 0, F.lit(False))
            & F.coalesce(F.forall(arr, lambda e: J.kind(e) == "object"), F.lit(False)))


def snapshot_records(snapshot: DataFrame, dataset: str) -> DataFrame:
    """Elements of one dataset's snapshot payload, one row each (repeats kept).

    A document is parsed and exploded by the one task that reads it; its
    records are then spread over the cluster for typing and writing.
    """
    rows = with_elements(snapshot.where(F.col("dataset") == dataset))
    return spread(rows.where(elements_are_table()).select(F.explode("_elements").alias("element")))


def _column_type(kinds: set[str], whole: bool) -> str:
    """Whole numbers give bigint, other numbers double, booleans boolean, else string."""
    kinds = kinds - {"null"}
    if kinds == {"number"}:
        return "bigint" if whole else "double"
    if kinds == {"boolean"}:
        return "boolean"
    return "string"


def _kind_summary(records: DataFrame, keys: list[str]) -> DataFrame:
    members = records.select(*keys, F.explode(J.as_object(F.col("element"))).alias("field", "value"))
    members = with_columns_once(members, {"_kind": J.kind(F.col("value"))})
    return (members.groupBy(*keys, "field")
            .agg(F.collect_set("_kind").alias("kinds"),
                 F.bool_and((F.col("_kind") != "number")
                            | J.is_whole_number(F.col("value"), F.col("_kind"))).alias("whole")))


def field_types(records: DataFrame) -> dict[str, str]:
    """Column type per field, from the JSON kinds seen across elements.

    The summary has one row per distinct field name (bounded by the schema
    width, not the data size); it is the only thing brought to the driver.
    """
    return {r["field"]: _column_type(set(r["kinds"]), r["whole"])
            for r in _kind_summary(records, []).collect()}


def field_types_by_dataset(snapshot: DataFrame) -> dict[str, dict[str, str]]:
    """``field_types`` of every dataset of a snapshot, in one job."""
    rows = with_elements(snapshot).where(elements_are_table())
    records = rows.select("dataset", F.explode("_elements").alias("element"))
    types: dict[str, dict[str, str]] = {}
    for r in _kind_summary(records, ["dataset"]).collect():
        types.setdefault(r["dataset"], {})[r["field"]] = _column_type(set(r["kinds"]), r["whole"])
    return types


def typed_records(records: DataFrame, declared: list[tuple[str, str]] | None,
                  keep_extra: bool, extra: dict[str, str] | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Project elements onto typed columns: declared first, then extras by name.

    ``extra`` (field -> type) may be passed when already known; otherwise it
    is computed from the records.  ``keep`` names further columns to return.
    """
    columns = list(declared or [])
    if keep_extra or declared is None:
        known = {name for name, _ in columns}
        extra = field_types(records) if extra is None else extra
        columns += [(name, extra[name]) for name in sorted(extra) if name not in known]
    members = J.with_members(records, "element", {str(i): (name,) for i, (name, _) in enumerate(columns)})
    return members.select(*[F.expr(J.typed_sql(f"_j_{i}", t, f"_j_{i}_kind")).cast(t).alias(name)
                            for i, (name, t) in enumerate(columns)], *keep)


def bronze_from_snapshot(snapshot: DataFrame, dataset: str,
                         extra: dict[str, str] | None = None) -> DataFrame:
    """Bronze table of one dataset, by its declared schema when it has one."""
    declared = BRONZE_SCHEMAS.get(dataset)
    keep_extra = declared is None or dataset in KEEPS_EXTRA_FIELDS
    return typed_records(snapshot_records(snapshot, dataset), declared, keep_extra, extra)


def bronze_outcomes(snapshot: DataFrame) -> DataFrame:
    """One outcome per snapshot dataset: element and field counts, ok and reason."""
    arr = F.col("_elements")
    is_table = F.coalesce(F.forall(arr, lambda e: J.kind(e) == "object"), F.lit(False))
    reason = (F.when(arr.isNull() | ~is_table, F.lit("not_array"))
              .when(F.array_size(arr) == 0, F.lit("empty")))
    keys = F.array_distinct(F.flatten(F.transform(arr, lambda e: F.map_keys(J.as_object(e)))))
    return (with_elements(snapshot).withColumn("reason", reason)
            .select("dataset",
                    F.when(F.col("reason").isNull(), F.array_size(arr)).cast("bigint").alias("rows"),
                    F.when(F.col("reason").isNull(), F.size(keys)).cast("int").alias("columns"),
                    F.col("reason").isNull().alias("ok"),
                    F.col("reason").cast("string").alias("reason")))


def raw_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Run report of turning each raw dataset snapshot into a bronze table."""
    return bronze_outcomes(snapshot_of(read_table(spark, root, "api_responses")))


def _bronze_query(dataset: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        snapshot = materialize(snapshot_of(read_table(spark, root, "api_responses")).where(F.col("dataset") == dataset))
        return bronze_from_snapshot(snapshot, dataset)
    query.__name__ = f"bronze_{dataset}_from_payload"
    query.__doc__ = f"Bronze {dataset} table typed from the latest raw {dataset} payload."
    return query


bronze_posts_from_payload = _bronze_query("posts")
bronze_statistics_pages_from_payload = _bronze_query("statistics_pages")
bronze_terms_from_payload = _bronze_query("terms")
bronze_term_taxonomy_from_payload = _bronze_query("term_taxonomy")
bronze_term_relationship_from_payload = _bronze_query("term_relationship")


def bronze_alert(outcomes: DataFrame) -> DataFrame:
    """'data_wordpress_api_bronze: Ran With Failures' when any dataset was not ok."""
    return run_alert(outcomes, job_name(SOURCE, "bronze"))
