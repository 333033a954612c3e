"""Evaluate expensive columns exactly once per row.

Catalyst inlines a projected expression into every consumer: a filter above
a projection is pushed below it with the expression substituted, and CASE
branches defeat common-subexpression elimination.  For cheap expressions
that is ideal; for JSON parsing and VARIANT member access it multiplies the
work and produces generated methods too large for the JIT.

``with_columns_once`` adds the columns as the output of a one-row generator
(``inline`` of a one-element array).  Consumers then read generated
attributes, which no optimizer rule can push a filter below or inline, so
each expression runs once per input row.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks, if they are fewer.

    For CPU-heavy per-row work (JSON parsing) on inputs that arrive in a few
    large, unsplittable files.  An input already split into enough partitions
    (the normal case for large tables) is returned unchanged, so no shuffle
    is added where the scan already spreads the work.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
