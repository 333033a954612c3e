"""Column-level operators: strict drop, typed mapping and prefix filtering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """Raised when an operator is asked to use a column the table lacks."""


def drop_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop columns, failing on any name the table does not have.

    Spark's own ``drop`` ignores unknown names; a cleaning recipe that names a
    column which vanished upstream is a schema change we want to surface.
    Names compare exactly (case-sensitive).
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"cannot drop missing columns {missing}; table has {df.columns}")
    keep = [c for c in df.columns if c not in set(columns)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


@dataclass(frozen=True)
class Mapping:
    """One output column: source expression name, target name and target type."""

    source: str
    target: str
    target_type: str


def apply_mapping(df: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """Select, rename and cast in one projection; unlisted columns vanish."""
    return df.select(*[F.col(m.source).cast(m.target_type).alias(m.target) for m in mappings])


def starts_with(column: Column, prefix: str) -> Column:
    """Case-sensitive, untrimmed prefix test; NULL is not kept by a filter.

    Expressed as ``startswith`` so Parquet receives it as a pushed filter.
    """
    return column.startswith(prefix)
