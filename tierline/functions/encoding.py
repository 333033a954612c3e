"""Typed item encoding for the key-value store.

Each attribute becomes a one-entry object tagged by type: ``{"S": text}``,
``{"N": "digits"}`` (numbers travel as strings) or ``{"BOOL": true}``.  NULL
attributes are left out of the item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_text(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(c.cast("string").alias("S")))


def tag_number(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(c.cast("string").alias("N")))


def tag_bool(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(c.cast("boolean").alias("BOOL")))


def encode_item(attributes: list[tuple[str, str, Column]]) -> Column:
    """JSON text of an item from ``(name, tag, column)`` triples, tag in S, N, BOOL.

    ``to_json`` leaves out NULL members, which drops NULL attributes.
    """
    taggers = {"S": tag_text, "N": tag_number, "BOOL": tag_bool}
    return F.to_json(F.struct(*[taggers[tag](c).alias(name) for name, tag, c in attributes]),
                     {"ignoreNullFields": "true"})
