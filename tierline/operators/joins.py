"""Equi-joins where a few keys of the large side hold a large share of its rows.

A sort-merge join sends all rows of one key to one task.  When a key holds a large
share of the large side (one landing post draws a tenth of all page views), that task
does the work of many.  ``salted_join`` first sketches which keys are frequent, then deals
the rows of each over as many tasks as its share asks for.  Only the other side's rows of
those keys are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than one part in so many is dealt out, one task for each such part.
PARTS = 128


def frequent_keys(df: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """Keys that hold more than a share of 1/``parts`` of the rows, with their ``tasks``.

    Columns: ``key`` (NULL counts as one) and ``tasks``.  Frequencies come from a
    frequent-items sketch, combined in the tasks before it is shuffled; the result has
    fewer than ``parts`` rows whatever the input.
    """
    sketch = df.select(F.col(f"`{key}`").alias("k")).agg(F.expr(f"approx_top_k(k, {parts})").alias("top"), F.count("*").alias("rows"))
    return (sketch.select("rows", F.inline("top")).where(F.col("count") * parts > F.col("rows"))
            .select(F.col("item").alias("key"), F.ceil(F.col("count") * parts / F.col("rows")).cast("int").alias("tasks")))


def salted_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str,
                how: str = "inner", parts: int = PARTS) -> DataFrame:
    """``large JOIN small ON large_key = small_key``, with frequent keys dealt over several tasks.

    ``how`` is 'inner' or 'left' (all rows of the large side kept; those with a NULL key
    are dealt out too).  Column names must differ between the sides.  A row's salt is a hash
    of its values, so a repeated task deals its rows as before.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    # Fewer than ``parts`` rows, so a broadcast is safe.
    frequent = F.broadcast(frequent_keys(large, large_key, parts).select(F.col("key").alias("_frequent"), F.col("tasks").alias("_tasks")))

    def with_tasks(df: DataFrame, key: str) -> DataFrame:
        return df.join(frequent, F.col(f"`{key}`").eqNullSafe(F.col("_frequent")), "left").drop("_frequent")

    tasks: Column = F.coalesce("_tasks", F.lit(1))
    values = [F.col(f"`{name}`") for name in large.columns]
    dealt = with_tasks(large, large_key).withColumn("_salt", F.pmod(F.xxhash64(*values), tasks).cast("int")).drop("_tasks")
    repeated = with_tasks(small, small_key).withColumn("_small_salt", F.explode(F.sequence(F.lit(0), tasks - 1))).drop("_tasks")
    same = (F.col(f"`{large_key}`") == F.col(f"`{small_key}`")) & (F.col("_salt") == F.col("_small_salt"))
    return dealt.join(repeated, same, how).drop("_salt", "_small_salt")
