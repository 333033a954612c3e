"""Distinct counts of key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers between the least and greatest id for each row, up to which a bitmap is smaller than the ids.
SPARSEST = 64


def is_dense(df: DataFrame, column: str) -> bool:
    """Whether a column holds whole numbers that lie close together (one row reaches the driver)."""
    if dict(df.dtypes)[column] not in ("tinyint", "smallint", "int", "bigint"):
        return False
    c = F.col(f"`{column}`")
    low, high, rows = df.agg(F.min(c), F.max(c), F.count(c)).first()
    return rows > 0 and high - low <= SPARSEST * rows


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: ``rows``, ``nulls`` and exact ``distinct_values`` of a column.

    Ids that lie close together are marked in bitmaps, one for each range of 32,768
    numbers. The tasks combine their bitmaps before the shuffle, so it carries a few bits for each
    id instead of every id. Other columns are counted value by value.
    """
    c = F.col(f"`{column}`")
    rows, nulls = F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("nulls")
    if not is_dense(df, column):
        return df.agg(rows, nulls, F.count_distinct(c).alias("distinct_values"))
    ranges = (df.groupBy(F.bitmap_bucket_number(c.cast("bigint")).alias("range"))
              .agg(rows, nulls, F.bitmap_construct_agg(F.bitmap_bit_position(c.cast("bigint"))).alias("bits")))
    return ranges.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"),
                      F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("distinct_values"))
