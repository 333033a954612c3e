"""Session set-up and the shared work folder.

Jobs that must write intermediate tables (streams, the full refresh) put them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent, as in local tests, do we make a private folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing and skew splitting) and a zone-free session clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tierline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tierline-ckpt-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tierline/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df, purpose: str):
    """Write ``df`` to the shared work folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors
    that did it, and the planner knows its size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    Used for small intermediate results that several later steps read, so a
    lost executor or a second use does not recompute the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions (e.g. writes of different tables) at the same time.

    Each callable submits its own Spark job from its own thread, so the
    cluster can run the tasks of several small jobs together instead of
    paying each job's fixed latency in turn.  The first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
