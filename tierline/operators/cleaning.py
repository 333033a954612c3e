"""Silver cleaning: apply a dataset's recipe to its bronze table.

Cleaning never filters rows: it drops columns (failing on a missing one),
adds parsed timestamps with their year, month and day, and unescapes ``&amp;``.
All of it is one narrow projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.text import unescape_amp
from tierline.functions.timestamps import date_parts, is_unparseable, parse_timestamp
from tierline.operators.columns import drop_columns


def clean(df: DataFrame, recipe) -> DataFrame:
    """Apply a ``CleaningRecipe``: drop, unescape, then append parsed timestamps."""
    out = drop_columns(df, list(recipe.drop))
    if recipe.unescape:
        out = out.withColumns({c: unescape_amp(F.col(f"`{c}`")) for c in recipe.unescape})
    for source, prefix in recipe.timestamps:
        out = out.withColumn(f"{prefix}_todate", parse_timestamp(F.col(f"`{source}`")))
        out = out.withColumns(date_parts(F.col(f"{prefix}_todate"), prefix))
    return out


def unparseable_count(recipe) -> Column:
    """Aggregate expression: rows holding a timestamp that strict parsing rejects."""
    if not recipe.timestamps:
        return F.lit(0).cast("bigint")
    bad = None
    for source, _ in recipe.timestamps:
        cond = is_unparseable(F.col(f"`{source}`"))
        bad = cond if bad is None else (bad | cond)
    return F.count_if(bad)
