"""Daily figures of the landing buckets, kept current as object events arrive.

An event counts once, on the day it happened and as its earliest delivery says. The stream
keeps that delivery for every event id in its state. What a micro-batch changes is written as
differences per bucket and day: one more event for an id seen for the first time, and for
the rare id whose earliest delivery arrives after a later one, the old count taken back and the
new one added. The monitor is the sum of all differences, so a late event corrects its own day
and a redelivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.validation import KeyRules, combined_valid
from tierline.plans.objects import CREATED
from tierline.session import new_work_dir
from tierline.sources.sinks import write_table
from tierline.sources.tables import stream_files

COUNTS = ("created", "accepted", "rejected", "accepted_bytes", "late")
DELIVERY = ("ingested_at", "event_time", "bucket", "key", "size")


def deciding_deliveries(events: DataFrame) -> DataFrame:
    """Per event id: its earliest delivery, and the batches that brought it and the id's first one."""
    created = (events.where(F.col("detail_type") == CREATED)
               .select("event_id", "ingested_at", "event_time", F.col("detail.bucket.name").alias("bucket"),
                       F.col("detail.object.key").alias("key"), F.col("detail.object.size").alias("size"),
                       F.current_timestamp().alias("batch")))
    return created.groupBy("event_id").agg(F.min_by(F.struct(*DELIVERY, "batch"), "ingested_at").alias("first"),
                                           F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))


def daily_counts(deliveries: DataFrame, sign: int = 1, rules: KeyRules = KeyRules()) -> DataFrame:
    """Figures per bucket and day of event; ``sign`` -1 takes them back."""
    valid = combined_valid(F.col("key"), rules)
    late = F.to_date("ingested_at") > F.to_date("event_time")
    figures = {"created": F.lit(1), "accepted": valid.cast("int"), "rejected": (~valid).cast("int"),
               "accepted_bytes": F.when(valid, F.coalesce("size", F.lit(0))).otherwise(0), "late": late.cast("int")}
    return (deliveries.groupBy("bucket", F.to_date("event_time").alias("day"))
            .agg(*[(sign * F.sum(value)).cast("bigint").alias(name) for name, value in figures.items()]))


def write_batch_changes(spark: SparkSession, updates: DataFrame, batch_id: int, sink: str, rules: KeyRules) -> None:
    """Store the deliveries that decide since this batch, and how they change the figures.

    Both go to folders of the batch, so a batch that is run again replaces what it wrote.
    """
    changed = (updates.where("first.batch = last_batch").select("event_id", "first.*", (F.col("first_batch") < F.col("last_batch")).alias("again"))
               .drop("batch"))
    deliveries = spark.read.schema(changed.schema).parquet(write_table(changed, f"{sink}/deliveries/batch={batch_id}"))
    counts = daily_counts(deliveries, rules=rules)
    corrected = deliveries.where("again").select("event_id")
    if batch_id and corrected.limit(1).count():
        earlier = (spark.read.option("basePath", f"{sink}/deliveries").parquet(f"{sink}/deliveries").where(F.col("batch") < batch_id)
                   .join(corrected, "event_id", "left_semi"))
        decided = earlier.groupBy("event_id").agg(F.min_by(F.struct(*DELIVERY), "ingested_at").alias("first")).select("first.*")
        counts = counts.unionByName(daily_counts(decided, -1, rules))
    write_table(counts, f"{sink}/changes/batch={batch_id}")


def start_monitor(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True, glob: str = "*.parquet", rules: KeyRules = KeyRules()) -> StreamingQuery:
    """Start the monitor over Parquet files of object events under ``source``."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (deciding_deliveries(reader.parquet(source)).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch_changes(spark, df, batch_id, sink, rules))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monitor(spark: SparkSession, sink: str) -> DataFrame:
    """Current figures: one row for each bucket and day that has events."""
    changes = spark.read.option("recursiveFileLookup", "true").parquet(f"{sink}/changes")
    totals = changes.groupBy("bucket", "day").agg(*[F.sum(name).cast("bigint").alias(name) for name in COUNTS])
    return totals.where("created > 0")


def landing_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the monitor over the recorded events and return its figures."""
    work = new_work_dir(spark, "landing-monitor")
    source, glob = stream_files(spark, root, "object_events")
    start_monitor(spark, source, f"{work}/monitor", f"{work}/checkpoint", glob=glob).awaitTermination()
    return read_monitor(spark, f"{work}/monitor")
