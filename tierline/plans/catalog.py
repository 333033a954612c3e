"""Schema discovery and table shapes of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import LAKE_TABLES, read_table

SCHEMA_COLUMNS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
])


def register(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Make a table queryable by name in the session catalog."""
    df.createOrReplaceTempView(name)


def describe(name: str, df: DataFrame) -> list[tuple[str, str, int, str]]:
    """(table, column, 1-based position, type as Spark SQL prints it) per top-level column."""
    return [(name, f.name, i + 1, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]


def discover(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """Register each table under ``prefix + name`` and list its columns.

    Only schemas (footer metadata) reach the driver; no rows are read.
    """
    rows = []
    for name, df in tables.items():
        register(spark, prefix + name, df)
        rows += describe(name, df)
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def schema_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Schema of every stored table, merged across its files, registered by name."""
    tables = {t: read_table(spark, root, t, merge_schema=True) for t in LAKE_TABLES}
    return discover(spark, tables)


def shape(name: str, df: DataFrame) -> DataFrame:
    """Row count (repeats included) and top-level column count of one table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of every stored table."""
    parts = [shape(t, read_table(spark, root, t)) for t in LAKE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)
