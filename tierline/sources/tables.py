"""Reading the lakehouse's Parquet tables.

A table is addressed by a root folder and a name; ``<root>/<name>.parquet``
may be a single file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.sources.storage import exists, is_folder

# The nine tables of the blog lakehouse, in the order reports list them.
LAKE_TABLES = ("posts", "statistics_pages", "terms", "term_taxonomy", "term_relationship",
               "api_responses", "object_events", "vehicle_lookups", "endpoint_lists")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, merge_schema: bool = False,
               if_missing: str | None = None) -> DataFrame:
    """Scan one named table; Catalyst prunes columns and pushes filters into it.

    A table that was never stored raises, or reads as an empty one with the schema
    ``if_missing``.
    """
    if if_missing is not None and not exists(spark, table_path(root, name)):
        return spark.createDataFrame([], if_missing)
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(table_path(root, name))


def stream_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern under which a stream finds the files of a named table.

    A stream reads folders only, so a table that is a single file is picked out of ``root``.
    """
    path = table_path(root, name)
    return (path, "*") if is_folder(spark, path) else (root, f"{name}.parquet")


def read_recursive(spark: SparkSession, *paths: str) -> DataFrame:
    """All Parquet files under the given folders as one table (no partition discovery)."""
    return spark.read.option("recursiveFileLookup", "true").parquet(*paths)


def list_files(spark: SparkSession, prefix: str, suffix: str) -> DataFrame:
    """Objects under ``prefix`` whose name ends in ``suffix`` (no dot), as (path, length).

    Only file metadata is read: the binary content column is pruned away.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", f"*{suffix}")
            .load(prefix)
            .select("path", "length"))


def read_json_documents(spark: SparkSession, prefix: str, suffix: str = "json") -> DataFrame:
    """Whole JSON documents under ``prefix`` whose name ends in ``suffix``, one row per file.

    Columns: path, dataset (the file name cut before its last dot) and
    payload (the document text).  A prefix that does not exist gives an
    empty table, as a missing object does.
    """
    from pyspark.sql import functions as F
    from tierline.functions.naming import dataset_from_path
    empty = spark.createDataFrame([], "path string, dataset string, payload string")
    if not exists(spark, prefix):
        return empty
    docs = (spark.read.text(prefix, wholetext=True, recursiveFileLookup=True,
                            pathGlobFilter=f"*{suffix}")
            .select(F.input_file_name().alias("path"), F.col("value").alias("payload")))
    return docs.select("path", dataset_from_path(F.col("path")).alias("dataset"), "payload")
