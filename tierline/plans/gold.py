"""Gold: page views joined to their posts, mapped to fifteen typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.columns import starts_with
from tierline.operators.joins import salted_join
from tierline.plans.silver import clean_dataset
from tierline.plans.wordpress import GOLD_MAPPING, GOLD_POST_TYPE_PREFIX
from tierline.sources.tables import read_table

# Columns each side of the gold join contributes.
POST_COLUMNS = ("ID", "post_title", "post_status", "post_parent", "post_type", "post_date_todate",
                "post_date_year", "post_date_month", "post_date_day")
STATISTICS_COLUMNS = ("page_id", "date_todate", "count", "id", "date_year", "date_month", "date_day")


def gold_from_silver(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Join silver posts to silver page views on ``posts.ID = statistics.id``.

    Inner equi-join: NULL ids never match and repeated rows on either side
    multiply.  The post-type prefix filter is a ``startswith`` on the posts
    side, so Parquet receives it as a pushed filter below the join, and only
    the mapped columns are read.  A landing page can draw a large share of the
    views, so the views of each post are dealt over several tasks
    (see ``tierline.operators.joins``).
    """
    p = posts.where(starts_with(F.col("post_type"), GOLD_POST_TYPE_PREFIX))
    p = p.select(*[F.col(f"`{c}`").alias(f"p_{c}") for c in POST_COLUMNS])
    s = statistics.where(F.col("id").isNotNull())
    s = s.select(*[F.col(f"`{c}`").alias(f"s_{c}") for c in STATISTICS_COLUMNS])
    return salted_join(s, p, "s_id", "p_ID").select(
        *[F.col(src.replace(".", "_", 1)).cast(t).alias(dst) for src, dst, t in GOLD_MAPPING])


def gold_post_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Flagship gold table built from the bronze posts and page-view tables."""
    posts = clean_dataset("posts", read_table(spark, root, "posts"))
    stats = clean_dataset("statistics_pages", read_table(spark, root, "statistics_pages"))
    return gold_from_silver(posts, stats)


def daily_views(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Views per post and view day, for posts whose type begins with 'post'.

    Views are summed before posts are looked up, so a post sent twice counts its
    views once, and a post drawing a large share of the views costs one row per
    day and task in the shuffles.
    """
    known = posts.where(starts_with(F.col("post_type"), GOLD_POST_TYPE_PREFIX)).select(F.col("ID").alias("post_ID")).distinct()
    views = (statistics.where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("post_ID"), F.col("date_todate").alias("view_date"))
             .agg(F.sum("count").cast("bigint").alias("views"), F.count(F.lit(1)).cast("bigint").alias("rows")))
    return views.join(known, "post_ID", "left_semi")


def post_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views rolled up per post and day."""
    return daily_views(read_table(spark, root, "posts"),
                       clean_dataset("statistics_pages", read_table(spark, root, "statistics_pages")))
