"""Keep the vehicle store current as lookup responses arrive.

Each micro-batch reduces its successful lookups to the latest per
registration and merges them into the keyed store (an older lookup never
replaces a newer one), as a new version named after the batch id (see
``tierline.sources.keyed_store``).  Only the buckets that the batch touches are
rewritten.  A replayed batch builds on the version before it and replaces its own, so
restarts neither lose nor repeat updates.  Failed lookups of the batch go to a
failure folder of the same batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierline.plans.vehicles import apply_to_store, distinct_lookups, failures, keyed_vehicles, parse_lookups
from tierline.session import new_work_dir
from tierline.sources.sinks import write_table
from tierline.sources.tables import stream_files, table_path


def current_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Latest complete version of the store; None before the first batch."""
    return keyed_vehicles(spark, store).read()


def read_failures(spark: SparkSession, failures_path: str) -> DataFrame:
    """All failed lookups written so far, one row per lookup_id."""
    return spark.read.parquet(failures_path).drop("batch").dropDuplicates(["lookup_id"])


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                failures_path: str) -> None:
    """Apply one micro-batch to the store and record its failures.

    The parsed batch feeds both outputs, so it is cached for the two writes
    and released afterwards.
    """
    parsed = parse_lookups(batch).persist()
    try:
        keyed_vehicles(spark, store).merge(apply_to_store(parsed), version=batch_id)
        failed = distinct_lookups(failures(parsed))
        write_table(failed, f"{failures_path}/batch={batch_id}")
    finally:
        parsed.unpersist()


def start_store_stream(spark: SparkSession, source: str, store: str, failures_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       glob: str = "*.parquet") -> StreamingQuery:
    """Start the store stream over Parquet files under ``source``."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source).writeStream
            .foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, store, failures_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def vehicle_store_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the store stream over the recorded lookups and return the current store."""
    work = new_work_dir(spark, "vehicle-store")
    source, glob = stream_files(spark, root, "vehicle_lookups")
    query = start_store_stream(spark, source, f"{work}/store", f"{work}/failures", f"{work}/checkpoint", glob=glob)
    query.awaitTermination()
    nothing = spark.read.parquet(table_path(root, "vehicle_lookups")).where("false")
    return keyed_vehicles(spark, f"{work}/store").read(otherwise=apply_to_store(parse_lookups(nothing)))
