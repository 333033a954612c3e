"""Streams end equal to their batch forms across restarts, redeliveries and replays."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import canonical
from tierline.streaming.landing_monitor import landing_monitor_stream, read_monitor, start_monitor
from tierline.streaming.object_events import object_key_validation_stream, read_verdicts, start_validation
from tierline.streaming.vehicle_store import  vehicle_store_stream


def write_slices(df, order_col: str, slices: int, folder: str, start: int = 0) -> list[str]:
    """Write ``df`` as ``slices`` files in ``order_col`` order, one write per file."""
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, slices + 1):
        path = os.path.join(folder, f"part-{start + i:03d}")
        part = ranked.where(F.col("_slice") == i).drop("_slice", "_o")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_files(spark, written: list[str], source: str, upto: int, already: int = 0) -> None:
    """Link slice files into the stream's source folder, oldest first."""
    for path in written[already:upto]:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, os.path.basename(path) + ".parquet"))


def test_first_delivery_decides_within_and_across_batches(spark, scratch):
    import datetime as dt
    schema = ("event_id string, event_time timestamp_ntz, ingested_at timestamp_ntz, source string, "
              "detail_type string, detail struct<version:string, bucket:struct<name:string>, "
              "object:struct<key:string, size:bigint, etag:string, sequencer:string>, reason:string>")
    t0 = dt.datetime(2024, 3, 1, 9, 0, 0)
    key = ("0", ("b",), ("in/iTunes-2024-03-01.txt", 1, "e", "01"), None)

    # Deliveries made up for the test: the first copy of event "e1" lost its detail.
    def delivery(eid, minutes, detail):
        return (eid, t0, t0 + dt.timedelta(minutes=minutes), "storage", "Object Created", detail)

    source = os.path.join(scratch, "source")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    spark.createDataFrame([delivery("e1", 1, None), delivery("e1", 5, key), delivery("e2", 2, key)],
                          schema).coalesce(1).write.parquet(os.path.join(source, "a"))
    start_validation(spark, os.path.join(source, "a"), sink, checkpoint).awaitTermination()
    first = {r.event_id: (r.key, r.failed_check) for r in read_verdicts(spark, sink).collect()}
    assert first == {"e1": (None, "K1"), "e2": ("in/iTunes-2024-03-01.txt", None)}

    spark.createDataFrame([delivery("e1", 60 * 24 * 3, key)], schema).coalesce(1) \
        .write.mode("append").parquet(os.path.join(source, "a"))
    start_validation(spark, os.path.join(source, "a"), sink, checkpoint).awaitTermination()
    assert {r.event_id: (r.key, r.failed_check) for r in read_verdicts(spark, sink).collect()} == first


def test_monitor_corrects_earlier_days_and_survives_restarts(spark, scratch):
    import datetime as dt
    schema = ("event_id string, event_time timestamp_ntz, ingested_at timestamp_ntz, source string, detail_type string, "
              "detail struct<version:string, bucket:struct<name:string>, object:struct<key:string, size:bigint>>")
    day = lambda n, hour=9: dt.datetime(2024, 3, n, hour)

    # Deliveries made up for the test.
    def delivery(eid, happened, arrived, key="in/iTunes-2024-03-01.txt", size=10, kind="Object Created", bucket="b"):
        return (eid, happened, arrived, "storage", kind, None if key is None else ("0", (bucket,), (key, size)))

    batches = [
        [delivery("e1", day(1), day(1, 10)), delivery("e2", day(1), day(1, 11), "in/x.csv"), delivery("e3", day(2), day(2), size=None),
         delivery("e4", day(1), day(4), "in/y.csv", 7), delivery("d", day(1), day(1), kind="Object Deleted")],
        [delivery("e1", day(1), day(5), "in/other.csv"),  # redelivered with another content: nothing changes
         delivery("e4", day(2), day(2, 10), size=3),  # an earlier delivery that arrives later decides
         delivery("e5", day(1), day(6), size=5), delivery("e6", day(3), day(3), None)],
    ]
    source, sink, checkpoint = (os.path.join(scratch, name) for name in ("source", "sink", "ckpt"))
    expected = [
        {("b", 1): (3, 1, 2, 10, 1), ("b", 2): (1, 1, 0, 0, 0)},
        {("b", 1): (3, 2, 1, 15, 1), ("b", 2): (2, 2, 0, 3, 0), (None, 3): (1, 0, 1, 0, 0)},
    ]
    for rows, figures in zip(batches, expected):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # the second start finds nothing new
            start_monitor(spark, source, sink, checkpoint).awaitTermination()
            found = {(r.bucket, r.day.day): (r.created, r.accepted, r.rejected, r.accepted_bytes, r.late) for r in read_monitor(spark, sink).collect()}
            assert found == figures


def table_in_parts(spark, root, name, scratch) -> str:
    """A folder that holds the table ``name`` as a folder of three part files."""
    spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/parts/{name}.parquet")
    return f"{scratch}/parts"


def test_monitor_reads_a_table_of_several_files(spark, odd, scratch):
    parts = table_in_parts(spark, odd, "object_events", scratch)
    assert canonical(landing_monitor_stream(spark, parts).collect()) == canonical(landing_monitor_stream(spark, odd).collect())
