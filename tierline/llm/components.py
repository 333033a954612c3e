"""Connected components of links, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import new_work_dir

ROWS_PER_TASK = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors
    that did it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, rows: int) -> DataFrame:
    """Let a task handle up to a million of ``rows`` narrow rows, so that few rows do
    not pay for a task and a file in every shuffle partition."""
    return df.coalesce(rows // ROWS_PER_TASK + 1)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the least node it is connected to).

    ``links`` has two long columns ``a`` and ``b``; nodes without a link to another
    node are not returned. Each turn ties every node's neighbours to the least of
    them, first the larger neighbours and then the smaller ones, until each node is
    tied to the least node of its component and to nothing else. The number of turns
    grows with the logarithm of the longest chain. A node's least neighbour is
    computed by a combined aggregate, so a node with very many links costs one row per task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, count = state, state[0]
        both = dealt(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), count)
        least = dealt(both.groupBy("a").agg(F.min("b").alias("m")), count)
        larger = dealt(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")), count)
        least = dealt(larger.groupBy("a").agg(F.min("b").alias("m")), count)
        smaller = dealt(larger.join(least, "a").where("b <> m"), count).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(dealt(smaller.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct(), count), "links")
