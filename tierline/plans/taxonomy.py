"""Post taxonomy: which categories and tags each post carries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.joins import salted_join
from tierline.plans.silver import clean_dataset
from tierline.sources.tables import read_table


def terms_of_posts(posts: DataFrame, relationships: DataFrame, taxonomy: DataFrame,
                   terms: DataFrame) -> DataFrame:
    """One row per distinct (post, term taxonomy) link whose post and term exist.

    Repeated relationship rows and repeated term rows are copies, so both
    are reduced to distinct rows first.  A few terms hold most links, so the links
    of each term are dealt over several tasks.
    """
    links = relationships.select("object_id", "term_taxonomy_id").distinct()
    post_ids = posts.select(F.col("ID").alias("object_id")).where(F.col("object_id").isNotNull()).distinct()
    named = (taxonomy.select(F.col("term_taxonomy_id").alias("named_id"), "term_id", "taxonomy")
             .join(terms.select("term_id", "name", "slug").dropDuplicates(["term_id"]), "term_id"))
    return (salted_join(links.join(post_ids, "object_id", "left_semi"), named, "term_taxonomy_id", "named_id")
            .select(F.col("object_id").alias("post_ID"), "taxonomy", "term_taxonomy_id", "term_id",
                    "name", "slug"))


def post_terms(spark: SparkSession, root: str) -> DataFrame:
    """Categories, tags and other terms of every post, with the cleaned term names."""
    return terms_of_posts(read_table(spark, root, "posts"),
                          clean_dataset("term_relationship", read_table(spark, root, "term_relationship")),
                          clean_dataset("term_taxonomy", read_table(spark, root, "term_taxonomy")),
                          clean_dataset("terms", read_table(spark, root, "terms")))
