"""Data-quality reports over the lakehouse tables.

The two silver rulesets are evaluated with ``tierline.operators.quality``.
The cross-table profiles (primary keys, completeness, row-count match,
referential integrity) build one aggregate per table and union the one-row
results, so Spark runs them as a single job with one scan per table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import quality as Q
from tierline.operators.distinct import key_counts
from tierline.plans.silver import SILVER_DATASETS, clean_dataset
from tierline.plans.wordpress import (DEFAULT_AS_OF, silver_posts_ruleset,
                                      silver_statistics_pages_ruleset)
from tierline.sources.tables import LAKE_TABLES, read_table

RULE_RESULT_COLUMNS = ["position", "column_name", "metric", "passed"]

# Identifying column of each table: its first column.
PRIMARY_KEYS = {
    "posts": "ID", "statistics_pages": "page_id", "terms": "term_id",
    "term_taxonomy": "term_taxonomy_id", "term_relationship": "object_id",
    "api_responses": "response_id", "object_events": "event_id",
    "vehicle_lookups": "lookup_id", "endpoint_lists": "list_id",
}

# Id references between the content tables: (child, column, parent, column).
REFERENCES = [
    ("statistics_pages", "id", "posts", "ID"),
    ("term_relationship", "object_id", "posts", "ID"),
    ("term_relationship", "term_taxonomy_id", "term_taxonomy", "term_taxonomy_id"),
    ("term_taxonomy", "term_id", "terms", "term_id"),
]

# Share of matched child rows a reference needs to pass.
REFERENCE_THRESHOLD = 0.9


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def quality_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Bronze and silver tables of posts and page views, by ruleset name."""
    bronze_posts = read_table(spark, root, "posts")
    bronze_stats = read_table(spark, root, "statistics_pages")
    return {
        "bronze_posts": bronze_posts,
        "bronze_statistics_pages": bronze_stats,
        "silver_posts": clean_dataset("posts", bronze_posts),
        "silver_statistics_pages": clean_dataset("statistics_pages", bronze_stats),
    }


def dq_silver_posts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 27 results of the silver posts ruleset, one per rule position."""
    tables = quality_tables(spark, root)
    results = Q.evaluate(silver_posts_ruleset(as_of), tables["silver_posts"], tables)
    return results.select(*RULE_RESULT_COLUMNS)


def dq_silver_statistics_pages(spark: SparkSession, root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 20 results of the silver page-view ruleset, including the posts reference."""
    tables = quality_tables(spark, root)
    results = Q.evaluate(silver_statistics_pages_ruleset(as_of),
                         tables["silver_statistics_pages"], tables)
    return results.select(*RULE_RESULT_COLUMNS)


def dq_posts_failing_rows(spark: SparkSession, root: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine of silver posts rows breaking a row-level rule, with the positions."""
    tables = quality_tables(spark, root)
    return Q.failing_rows(silver_posts_ruleset(as_of), tables["silver_posts"], tables,
                          keep=["ID", "post_type", "post_date", "post_modified"])


def dq_statistics_failing_rows(spark: SparkSession, root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarantine of silver page-view rows breaking a row-level rule, including orphans."""
    tables = quality_tables(spark, root)
    return Q.failing_rows(silver_statistics_pages_ruleset(as_of),
                          tables["silver_statistics_pages"], tables,
                          keep=["page_id", "id", "date", "count"])


def primary_key_profile(name: str, df: DataFrame, column: str) -> DataFrame:
    """rows, nulls and distinct non-NULL values of one key column, and the verdict."""
    stats = key_counts(df, column)
    return stats.select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        ((F.col("nulls") == 0) & (F.col("distinct_values") == F.col("rows"))).alias("passed"))


def dq_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key check of each table's identifying column: unique and never NULL."""
    return _union([primary_key_profile(t, read_table(spark, root, t), PRIMARY_KEYS[t])
                   for t in LAKE_TABLES])


def completeness_profile(name: str, df: DataFrame) -> DataFrame:
    """NULL count of every top-level column, from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                           for i, c in enumerate(df.columns)])
    return (stats.select(F.col("_rows").alias("rows"), F.inline(per_column))
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("nulls").cast("bigint").alias("nulls"),
                    (F.col("nulls") == 0).alias("complete")))


def dq_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Completeness profile: NULL count for every top-level column of every table."""
    return _union([completeness_profile(t, read_table(spark, root, t)) for t in LAKE_TABLES])


def dq_row_count_match(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each silver table against its bronze source, and their ratio.

    Bronze and silver rows are counted in one aggregate over a tagged union,
    with no join between the two counts.
    """
    parts = []
    for name in SILVER_DATASETS:
        bronze = read_table(spark, root, name)
        silver = clean_dataset(name, bronze)
        tagged = (bronze.select(F.lit(1).alias("b"), F.lit(0).alias("s"))
                  .unionByName(silver.select(F.lit(0).alias("b"), F.lit(1).alias("s"))))
        counts = tagged.agg(F.sum("b").cast("bigint").alias("bronze_rows"),
                            F.sum("s").cast("bigint").alias("silver_rows"))
        ratio = F.try_divide(F.col("silver_rows").cast("double"), F.col("bronze_rows").cast("double"))
        parts.append(counts.select(
            F.lit(name).alias("dataset"),
            F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
            F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
            ratio.alias("ratio"),
            F.coalesce(ratio == 1.0, F.lit(False)).alias("passed")))
    return _union(parts)


def dq_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Share of child rows whose id is found in the parent, for each id reference."""
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        counts = Q.reference_match_counts(read_table(spark, root, child), column,
                                          read_table(spark, root, parent), parent_column)
        ratio = F.try_divide(F.col("matched").cast("double"), F.col("rows").cast("double"))
        parts.append(counts.select(
            F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{parent_column}").alias("parent"),
            "rows", "matched", ratio.alias("ratio"),
            F.coalesce(ratio >= REFERENCE_THRESHOLD, F.lit(False)).alias("passed")))
    return _union(parts)
