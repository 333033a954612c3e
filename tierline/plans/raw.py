"""Raw layer: classify recorded endpoint fetches and keep the latest payload per dataset.

A refresh run fetches a list of endpoints; each fetch is one ``api_responses``
row.  A fetch is accepted when its URL names a dataset, its status is 200 and
its body is JSON that carries something.  The raw layer holds, per dataset
name, the payload of the accepted fetch that replaced it last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json_values as J
from tierline.functions.messages import failure_body, failure_subject, job_name
from tierline.functions.naming import dataset_from_url, is_blank
from tierline.functions.text import split_list
from tierline.operators.projection import spread, with_columns_once
from tierline.plans.wordpress import SOURCE
from tierline.session import materialize, stored
from tierline.sources.http import fetch_json, urllib_get
from tierline.sources.sinks import write_raw_payloads
from tierline.sources.tables import read_table

RAW_JOB = job_name(SOURCE, "raw")


def with_fetch_reason(responses: DataFrame) -> DataFrame:
    """Add dataset and the first failing check of each fetch (NULL when accepted).

    Only payloads of successful fetches are checked. A payload's top-level kind is read
    from its first character, so a large document is walked by the JSON check only.
    """
    staged = with_columns_once(spread(responses).withColumn("dataset", dataset_from_url(F.col("url"))),
                               {"_valid": (F.col("status_code") == 200) & J.is_json("payload"),
                                "_k": J.text_kind(F.col("payload"))})
    reason = (F.when(is_blank(F.coalesce(F.col("dataset"), F.lit(""))), F.lit("no_name"))
              .when(F.coalesce(F.col("status_code") != 200, F.lit(True)), F.lit("http_status"))
              .when(~F.col("_valid"), F.lit("bad_json"))
              .when(J.text_is_falsy(F.col("payload"), F.col("_k")), F.lit("empty_payload")))
    return with_columns_once(staged, {"reason": reason}).drop("_valid", "_k")


def classify_fetches(responses: DataFrame) -> DataFrame:
    """Per fetch: dataset, ok and reason, next to the fetch's identifying columns.

    A narrow projection: the payload is parsed where it is scanned and not
    carried further.
    """
    return (with_fetch_reason(responses)
            .select("response_id", "run_id", "position", "url", "requested_at", "dataset",
                    F.col("reason").isNull().alias("ok"), "reason"))


def accepted_fetches(responses: DataFrame) -> DataFrame:
    """The accepted fetches with their dataset name, payload included (one scan)."""
    return with_fetch_reason(responses).where(F.col("reason").isNull()).drop("reason")


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per recorded fetch: dataset name, accepted or not, and why."""
    outcomes = classify_fetches(read_table(spark, root, "api_responses"))
    return outcomes.select("response_id", "run_id", "position", "dataset", "ok", "reason")


def run_starts(responses: DataFrame) -> DataFrame:
    """Earliest request time of each run (one row per run)."""
    return responses.groupBy("run_id").agg(F.min("requested_at").alias("run_start"))


def snapshot_of(responses: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Latest accepted payload per dataset name.

    ``fetches`` has the outcomes of ``classify_fetches``, if they are known already.

    The winner per dataset is the accepted fetch with the greatest
    (run start, run_id, position).  It is chosen over narrow key columns by a
    ``max`` aggregation (map-side combined, so a dataset fetched in every run
    costs one row per task).  The winners (one row per dataset name) are
    stored, so Spark knows their size in bytes and broadcasts them within its own
    limit; fetching the winning payloads then shuffles none of them.
    """
    accepted = (classify_fetches(responses) if fetches is None else fetches).where("ok")
    ranked = accepted.join(run_starts(responses), "run_id")
    winners = (ranked.groupBy("dataset")
               .agg(F.max(F.struct("run_start", "run_id", "position", "response_id")).alias("w"))
               .select("dataset", F.col("w.run_id").alias("run_id"),
                       F.col("w.position").alias("position"),
                       F.col("w.response_id").alias("response_id")))
    winners = stored(winners, "winners")
    payloads = responses.select("response_id", "payload")
    return (payloads.join(winners, "response_id")
            .select("dataset", "run_id", "position", "response_id", "payload"))


def raw_dataset_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer after all recorded runs: one payload per dataset name."""
    return snapshot_of(read_table(spark, root, "api_responses"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: start time and fetches seen, succeeded and failed."""
    return (outcomes.groupBy("run_id")
            .agg(F.min("requested_at").alias("started_at"),
                 F.count(F.lit(1)).alias("seen"),
                 F.count_if("ok").alias("succeeded"))
            .select("run_id", F.lit(RAW_JOB).alias("job"), "started_at",
                    F.col("seen").cast("bigint").alias("seen"),
                    F.col("succeeded").cast("bigint").alias("succeeded"),
                    (F.col("seen") - F.col("succeeded")).cast("bigint").alias("failed")))


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh run: endpoints seen, succeeded and failed in the raw layer."""
    return run_summary(classify_fetches(read_table(spark, root, "api_responses")))


def failure_alerts(summary: DataFrame) -> DataFrame:
    """One alert per run with failures: subject and message text."""
    return (summary.where(F.col("failed") > 0)
            .select("run_id", failure_subject(F.col("job")).alias("subject"),
                    failure_body(F.col("job"), F.col("failed")).alias("message")))


def ingest_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert message per refresh run that had any failed fetch."""
    return failure_alerts(ingest_run_summary(spark, root))


def explode_endpoint_lists(lists: DataFrame) -> DataFrame:
    """One row per endpoint of each list, with its 0-based position and dataset name.

    Splitting keeps spaces and empty elements; a NULL list or one whose
    elements are all empty yields no rows (such a list stops its run).
    """
    parts = split_list(F.col("endpoints"))
    return (lists.where(F.exists(parts, lambda x: x != ""))
            .select("list_id", "source", F.posexplode(parts).alias("position", "url"))
            .select("list_id", "source", F.col("position").cast("int").alias("position"), "url",
                    dataset_from_url(F.col("url")).alias("dataset")))


def empty_endpoint_alerts(lists: DataFrame) -> DataFrame:
    """Alerts for lists with no endpoints: '<job>: Failed' and its body."""
    parts = split_list(F.col("endpoints"))
    job = F.concat(F.lit("data_"), F.col("source"), F.lit("_raw"))
    return (lists.where(~F.coalesce(F.exists(parts, lambda x: x != ""), F.lit(False)))
            .select("list_id", F.concat(job, F.lit(": Failed")).alias("subject"),
                    F.concat(job, F.lit(": No API endpoints returned.")).alias("message")))


def endpoint_list_explode(spark: SparkSession, root: str) -> DataFrame:
    """Each configured endpoint list split into one row per endpoint."""
    return explode_endpoint_lists(read_table(spark, root, "endpoint_lists"))


def payload_fields(fetches: DataFrame) -> DataFrame:
    """Top-level fields of the objects inside accepted array payloads.

    Input has response_id, dataset and payload.  Output has one row per
    (response, element, field) with the field's JSON kind.
    """
    J.allow_repeated_keys(fetches.sparkSession)
    elements = fetches.select(
        "response_id", "dataset",
        F.explode(J.elements("payload")).alias("element"))
    members = elements.select("response_id", "dataset",
                              F.explode(J.as_object(F.col("element"))).alias("field", "value"))
    return members.select("response_id", "dataset", "field", J.kind(F.col("value")).alias("kind"))


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON kinds carried by every accepted payload, per dataset.

    ``records`` counts elements having the field, ``responses`` the accepted
    fetches with such an element, ``kinds`` the sorted distinct JSON kinds.
    The kind set is bounded by the six JSON kinds.
    """
    accepted = accepted_fetches(read_table(spark, root, "api_responses"))
    return (payload_fields(accepted).groupBy("dataset", "field")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_distinct("response_id").cast("bigint").alias("responses"),
                 F.array_sort(F.collect_set("kind")).alias("kinds")))


def endpoint_fetch_live(spark: SparkSession, root: str, timeout: float = 30.0,
                        transport=urllib_get) -> DataFrame:
    """Fetch every configured endpoint over HTTP (30 s timeout, only 200 accepted).

    Endpoints are spread over the cluster's default parallelism; the
    responses are checkpointed once so later use does not repeat the calls.
    """
    endpoints = explode_endpoint_lists(read_table(spark, root, "endpoint_lists"))
    fetched = fetch_json(endpoints, timeout=timeout, transport=transport,
                         partitions=spark.sparkContext.defaultParallelism)
    return materialize(fetched.withColumn("fetched_at", F.localtimestamp()))


def fetch_records(spark: SparkSession, lists: DataFrame, run_id: int, timeout: float = 30.0,
                  transport=urllib_get) -> DataFrame:
    """Fetch every endpoint of the lists once and shape the results as fetch records.

    Columns match the recorded fetches: response_id, run_id, position, url,
    requested_at, status_code, elapsed_ms, payload, error.  The result is
    checkpointed so the calls are made once whatever uses them next.
    """
    endpoints = explode_endpoint_lists(lists)
    fetched = fetch_json(endpoints, timeout=timeout, transport=transport,
                         partitions=spark.sparkContext.defaultParallelism)
    records = fetched.select(
        F.xxhash64(F.lit(run_id).cast("bigint"), "list_id", "position").alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), "position", "url",
        F.localtimestamp().alias("requested_at"), "status_code", "elapsed_ms", "payload", "error")
    return materialize(records)


@dataclass
class IngestResult:
    outcomes: DataFrame
    summary: DataFrame
    alerts: DataFrame
    stopped: DataFrame | None = None


def run_raw_ingest(spark: SparkSession, fetches: DataFrame, raw_path: str,
                   lists: DataFrame | None = None) -> IngestResult:
    """Store the accepted payloads of a set of fetches in the raw layer and report.

    Each dataset's latest accepted payload replaces its previous raw copy
    (other datasets keep theirs); a failed fetch never stops the others.  Given
    the endpoint lists, the result also has an alert in ``stopped`` for each
    list without endpoints, whose run ends before it fetches anything.
    """
    write_raw_payloads(snapshot_of(fetches), raw_path)
    outcomes = classify_fetches(fetches)
    summary = run_summary(outcomes)
    return IngestResult(outcomes, summary, failure_alerts(summary),
                        None if lists is None else empty_endpoint_alerts(lists))
