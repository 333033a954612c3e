"""Bronze to silver: per-dataset cleaning, the strict run report and the parse report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.timestamps import parse_timestamp, timestamp_outcome
from tierline.operators.cleaning import clean, unparseable_count
from tierline.operators.columns import MissingColumnError
from tierline.functions.messages import job_name
from tierline.operators.reporting import run_alert
from tierline.plans.wordpress import SILVER_RECIPES, SOURCE
from tierline.sources.tables import read_table

SILVER_DATASETS = tuple(SILVER_RECIPES)


def clean_dataset(name: str, bronze: DataFrame) -> DataFrame:
    """Silver table of a known dataset (lenient timestamps: invalid values are NULL)."""
    return clean(bronze, SILVER_RECIPES[name])


def silver_posts(spark: SparkSession, root: str) -> DataFrame:
    """Silver posts: 13 columns dropped, post and modified dates parsed and split."""
    return clean_dataset("posts", read_table(spark, root, "posts"))


def silver_statistics_pages(spark: SparkSession, root: str) -> DataFrame:
    """Silver page views: the view date parsed and split into year, month, day."""
    return clean_dataset("statistics_pages", read_table(spark, root, "statistics_pages"))


def silver_terms(spark: SparkSession, root: str) -> DataFrame:
    """Silver terms: term_group dropped and '&amp;' in names turned into '&'."""
    return clean_dataset("terms", read_table(spark, root, "terms"))


def silver_term_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Silver term_taxonomy: description and parent dropped."""
    return clean_dataset("term_taxonomy", read_table(spark, root, "term_taxonomy"))


def silver_term_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Silver term_relationship: term_order dropped."""
    return clean_dataset("term_relationship", read_table(spark, root, "term_relationship"))


def silver_outcome(name: str, bronze: DataFrame, strict: bool) -> DataFrame:
    """One outcome row for cleaning one bronze dataset.

    Columns: dataset, rows_in, rows_out, columns_out, ok, reason.  The reason
    is the first of 'unmapped', 'missing_column', 'empty' and (strict only)
    'bad_timestamp' that applies.  A single aggregate over the bronze table
    yields both the row count and the count of unparseable timestamps.
    """
    recipe = SILVER_RECIPES.get(name)
    static_reason = None
    columns_out = None
    if recipe is None:
        static_reason = "unmapped"
    else:
        try:
            columns_out = len(clean(bronze, recipe).columns)
        except MissingColumnError:
            static_reason = "missing_column"
    bad = unparseable_count(recipe) if (strict and static_reason is None) else F.lit(0).cast("bigint")
    stats = bronze.agg(F.count(F.lit(1)).alias("rows_in"), bad.alias("bad"))
    reason = (F.when(F.lit(static_reason).isNotNull(), F.lit(static_reason))
              .when(F.col("rows_in") == 0, F.lit("empty"))
              .when(F.col("bad") > 0, F.lit("bad_timestamp")))
    ok = reason.isNull()
    return stats.select(
        F.lit(name).alias("dataset"),
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.when(ok, F.col("rows_in")).cast("bigint").alias("rows_out"),
        F.when(ok, F.lit(columns_out)).cast("int").alias("columns_out"),
        ok.alias("ok"),
        reason.cast("string").alias("reason"))


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Strict run report over the five bronze tables: one outcome per dataset."""
    parts = [silver_outcome(name, read_table(spark, root, name), strict=True)
             for name in SILVER_DATASETS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def post_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Parse report of the posts date columns, one row per distinct raw value.

    The two columns are unpivoted and counted first (a map-side combined
    aggregation), so each distinct value is parsed once, not once per row.
    """
    posts = read_table(spark, root, "posts").select("post_date", "post_modified")
    values = posts.select(F.inline(F.array(
        F.struct(F.lit("post_date").alias("column_name"), F.col("post_date").alias("value")),
        F.struct(F.lit("post_modified").alias("column_name"), F.col("post_modified").alias("value")))))
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "column_name", "value",
        parse_timestamp(F.col("value")).alias("parsed"),
        timestamp_outcome(F.col("value")).alias("outcome"),
        F.col("rows").cast("bigint").alias("rows"))


def silver_alert(outcomes: DataFrame) -> DataFrame:
    """'data_wordpress_api_silver: Ran With Failures' when any dataset failed to clean."""
    return run_alert(outcomes, job_name(SOURCE, "silver"))
