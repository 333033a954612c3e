"""Command line: run the main jobs against a folder of input tables.

    python -m tierline refresh  <input-root> <lake>      # all layers, rulesets, gold
    python -m tierline enrich   <input-root> <out>       # vehicle store, failures, messages
    python -m tierline quality  <input-root>             # both silver rulesets, printed
    python -m tierline validate <events-folder> <sink> <checkpoint>   # event stream, once

``<input-root>`` holds the tables as ``<name>.parquet``.  Pass ``--master``
to run locally; on a cluster, submit this module with ``spark-submit``.
"""

from __future__ import annotations

import argparse

from tierline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierline")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run every layer from the recorded fetches")
    refresh.add_argument("root")
    refresh.add_argument("lake")
    enrich = sub.add_parser("enrich", help="apply the vehicle lookups to the keyed store")
    enrich.add_argument("root")
    enrich.add_argument("out")
    quality = sub.add_parser("quality", help="evaluate both silver rulesets")
    quality.add_argument("root")
    validate = sub.add_parser("validate", help="validate object-created events as a stream")
    validate.add_argument("source")
    validate.add_argument("sink")
    validate.add_argument("checkpoint")
    args = parser.parse_args(argv)

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()

    if args.command == "refresh":
        from tierline.plans.refresh import run_full_refresh
        from tierline.sources.tables import read_table
        result = run_full_refresh(spark, read_table(spark, args.root, "api_responses"), args.lake)
        result.alerts().show(truncate=False)
        print(f"gold rows: {result.gold.count()}")
    elif args.command == "enrich":
        from tierline.plans.vehicles import run_vehicle_enrichment
        from tierline.sources.tables import read_table
        written = run_vehicle_enrichment(spark, read_table(spark, args.root, "vehicle_lookups"), args.out)
        for name, table in written.items():
            print(f"{name}: {table.count()} rows")
    elif args.command == "quality":
        from tierline.plans.quality import dq_silver_posts, dq_silver_statistics_pages
        dq_silver_posts(spark, args.root).orderBy("position").show(30, truncate=False)
        dq_silver_statistics_pages(spark, args.root).orderBy("position").show(30, truncate=False)
    elif args.command == "validate":
        from tierline.streaming.object_events import read_verdicts, start_validation
        start_validation(spark, args.source, args.sink, args.checkpoint).awaitTermination()
        print(f"verdicts: {read_verdicts(spark, args.sink).count()}")


if __name__ == "__main__":
    main()
