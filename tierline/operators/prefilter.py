"""Drop most rows that a join would not match before they are shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in a row of the filter, and rows in the largest filter: 32 MB.
WORDS, MOST_ROWS = 8, 1 << 19
#: From so many values on, the largest filter is used.
MOST_VALUES = MOST_ROWS * WORDS * 8


def likely_in(df: DataFrame, column: str, wanted: DataFrame, values: int | None = None) -> DataFrame:
    """Rows of ``df`` whose long ``column`` is in the only column of ``wanted``, and a few others.

    The wanted values set bits in words that every task gets. At most four million words are
    sent, so the broadcast is bounded; with very many wanted values more other rows pass,
    which the join that follows removes. ``values`` is about how many values are wanted;
    they are counted if it is not given.
    """
    values = wanted.count() if values is None else values
    rows = min(MOST_ROWS, 1 << max(3, (values // (WORDS * 8)).bit_length()))
    hashed = lambda name: F.xxhash64(name).alias("_hash")
    row, word = F.pmod("_hash", F.lit(rows)), F.shiftrightunsigned("_hash", 55).bitwiseAND(F.lit(WORDS - 1))
    bit = "cast(shiftrightunsigned(_hash, 58) as int)"
    bits = (wanted.select(hashed(wanted.columns[0])).groupBy(row.alias("_row"))
            .agg(*[F.bit_or(F.when(word == at, F.expr(f"shiftleft(1L, {bit})"))).alias(f"_bits{at}") for at in range(WORDS)]))
    marked = df.select("*", hashed(column)).withColumn("_at", row).join(F.broadcast(bits), F.col("_at") == F.col("_row"))
    found = reduce(lambda rest, at: F.when(word == at, F.col(f"_bits{at}")).otherwise(rest), range(1, WORDS), F.col("_bits0"))
    return marked.where(F.getbit(found, F.expr(bit)) == 1).select(*df.columns)
