"""Validate object-created events continuously, one verdict per event.

The first delivery of an event decides its verdict; later deliveries of the
same ``event_id`` (redeliveries, in the same micro-batch or days later) add
nothing.  The stream aggregates per event id in its state store: the key of
the earliest delivery (``min_by`` over ``ingested_at``) and the times of the
first and last micro-batch that touched the id.  In update mode each batch
emits the ids it touched; an id whose first and last touch are this batch is
new, and only those are judged and written.  All of it runs in the JVM.

No watermark bounds the state on purpose: redelivery has no known horizon
and no event may be dropped for lateness.  Each batch writes its verdicts to
its own folder, overwriting it, so a batch replayed after a failure rewrites
the same rows; together with the checkpoint, restarts neither repeat nor
lose verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.validation import KeyRules
from tierline.plans.objects import VERDICT_COLUMNS, created_events, validate_events
from tierline.session import new_work_dir
from tierline.sources.sinks import write_table
from tierline.sources.tables import stream_files


def first_touch_updates(events: DataFrame) -> DataFrame:
    """Per event id: earliest delivery's key and the batch times of first and last touch."""
    touched = created_events(events).withColumn("_batch_time", F.current_timestamp())
    return (touched.groupBy("event_id")
            .agg(F.min_by("key", "ingested_at").alias("key"),
                 F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch")))


def new_verdicts(updates: DataFrame, rules: KeyRules = KeyRules()) -> DataFrame:
    """Verdicts of the ids first seen in this batch."""
    fresh = updates.where(F.col("_first_batch") == F.col("_last_batch")).select("event_id", "key")
    return validate_events(fresh, rules)


def write_batch_verdicts(updates: DataFrame, batch_id: int, sink: str,
                         rules: KeyRules = KeyRules()) -> None:
    write_table(new_verdicts(updates, rules), f"{sink}/batch={batch_id}")


def start_validation(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True, glob: str = "*.parquet",
                     rules: KeyRules = KeyRules()) -> StreamingQuery:
    """Start the validation stream from Parquet files under ``source`` into ``sink``.

    ``glob`` selects the files of the folder that belong to the stream.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (first_touch_updates(reader.parquet(source)).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch_verdicts(df, batch_id, sink, rules))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """All verdicts written so far, one row per event id."""
    return spark.read.parquet(sink).select(*VERDICT_COLUMNS)


def object_key_validation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation stream over the recorded events and return the sink table."""
    work = new_work_dir(spark, "object-validation")
    source, glob = stream_files(spark, root, "object_events")
    query = start_validation(spark, source, f"{work}/verdicts", f"{work}/checkpoint", glob=glob)
    query.awaitTermination()
    return read_verdicts(spark, f"{work}/verdicts")
