"""The next row in the order of a key, without sorting the whole table in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each shuffle partition, so that a partition that gets a few more stays even.
RANGES = 4


def _range_of(at: Column, limits: list[int]) -> Column:
    """Number of limits at or below ``at``."""
    edges = np.unique(np.array(limits, np.int64))

    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, np.asarray(keys), side="right").astype(np.int32))
    return number(at)


def with_next(rows: DataFrame, key: str, columns: list[str], name: str = "next") -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the row that follows in ascending ``key``.

    After the last row comes the first; a single row follows itself. ``key`` is a whole
    number, and rows without one come first. Rows with equal keys are ordered by
    ``columns``. The table is cut into ranges of the key with about equally many rows, and
    the first row of each range is also sent to the range before it, so every row moves once.
    Only the limits of the ranges reach the driver.
    """
    at = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    count = RANGES * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = rows.agg(F.percentile_approx(at, [i / count for i in range(1, count)] or [0.5], 10 * count)).first()[0] or []

    firsts = sorted(row["at"] for row in rows.select(at.alias("at")).groupBy(_range_of(F.col("at"), limits))
                    .agg(F.min("at").alias("at")).collect())
    placed = rows.withColumn("_at", at).withColumn("_range", _range_of(F.col("_at"), firsts[1:]))
    before = F.when(F.col("_range") == 0, F.lit(len(firsts) - 1)).otherwise(F.col("_range") - 1)
    places = F.when(F.col("_at").isin(firsts), F.array("_range", before)).otherwise(F.array("_range"))
    placed = placed.select(*rows.columns, "_at", F.posexplode(places).alias("_guest", "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", "_at", *columns)
    following = F.struct(*[F.lead(column).over(order).alias(column) for column in columns])
    return (placed.withColumn(name, following).where("_guest = 0")
            .drop("_at", "_guest", "_range"))
