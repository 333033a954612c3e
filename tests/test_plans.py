"""Jobs on small made-up inputs and on the odd tables, plus plan-shape checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tierline.plans import gold, raw, refresh
from tierline.plans.bronze import bronze_from_snapshot, bronze_outcomes
from tierline.plans.raw import classify_fetches, snapshot_of
from tierline.plans.silver import silver_outcome
from tierline.sources.tables import read_table

RESPONSE_SCHEMA = ("response_id long, run_id long, position int, url string, requested_at timestamp_ntz, "
                   "status_code int, elapsed_ms int, payload string, error string")
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def responses(spark, rows):
    """Recorded fetches made up for the test: (id, run, position, url, minute, status, payload)."""
    full = [(rid, run, pos, url, T0 + dt.timedelta(minutes=m), status, 10, payload, None)
            for rid, run, pos, url, m, status, payload in rows]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


# Fetch records made up for the test: a truncated body, an empty object, a timeout (NULL
# status), a URL without a name, unmapped datasets and an array holding a non-object.
FETCHES = [
    (1, 1, 0, "https://h/api/posts_v1/", 0, 200, '[{"ID": 1, "post_type": "post"}]'),
    (2, 1, 1, "https://h/api/statistics_pages_v1/", 1, 200, '[{"page_id": 1, "id": "1", "count": 3}]'),
    (3, 1, 2, "noslash", 2, 200, "[1]"),
    (4, 1, 3, "https://h/api/terms_v1/", 3, 500, '[{"term_id": 1}]'),
    (5, 1, 4, "https://h/api/terms_v1/", 4, 200, '[{"term_id": 1'),
    (6, 1, 5, "https://h/api/terms_v1/", 5, 200, "{}"),
    (7, 2, 0, "https://h/api/posts_v1/", 60, 200, '[{"ID": 2, "post_type": "post"}]'),
    (8, 2, 1, "https://h/api/posts_all/", 61, 200, '[{"ID": 3, "post_type": "page"}]'),
    (9, 2, 2, "https://h/api/comments_v1/", 62, 200, '[{"comment_ID": 1, "x": 1.5}, {"comment_ID": "2"}]'),
    (10, 2, 3, "https://h/api/users_v1/", 63, 200, '[{"a": 1}, 2]'),
    (11, 2, 4, "https://h/api/nothing_v1/", 64, None, None),
]


def test_fetch_classification(spark):
    out = {r.response_id: (r.dataset, r.ok, r.reason)
           for r in classify_fetches(responses(spark, FETCHES)).collect()}
    assert out[1] == ("posts", True, None)
    assert out[3] == ("", False, "no_name")
    assert out[4] == ("terms", False, "http_status")
    assert out[5] == ("terms", False, "bad_json")
    assert out[6] == ("terms", False, "empty_payload")
    assert out[11] == ("nothing", False, "http_status")


def test_snapshot_latest_position_wins_and_bronze_typing(spark):
    snap = {r.dataset: r for r in snapshot_of(responses(spark, FETCHES)).collect()}
    assert snap["posts"].response_id == 8
    assert "terms" not in snap
    snapshot = snapshot_of(responses(spark, FETCHES))
    report = {r.dataset: (r.rows, r.columns, r.ok, r.reason) for r in bronze_outcomes(snapshot).collect()}
    assert report["comments"] == (2, 2, True, None)
    assert report["users"] == (None, None, False, "not_array")
    comments = bronze_from_snapshot(snapshot, "comments")
    assert dict(comments.dtypes) == {"comment_ID": "string", "x": "double"}
    stats = bronze_from_snapshot(snapshot, "statistics_pages").first()
    assert (stats.page_id, stats.id, stats["count"], stats.uri) == (1, 1, 3, None)


def test_run_summary_and_alerts(spark):
    summary = {r.run_id: r for r in raw.run_summary(classify_fetches(responses(spark, FETCHES))).collect()}
    assert (summary[1].seen, summary[1].succeeded, summary[1].failed) == (6, 2, 4)
    assert summary[1].started_at == T0
    alerts = {r.run_id: r.message for r in raw.failure_alerts(raw.run_summary(
        classify_fetches(responses(spark, FETCHES)))).collect()}
    assert alerts[1] == "data_wordpress_api_raw ran with 4 errors.  Please check logs."


def test_silver_outcome_reasons(spark):
    posts = spark.createDataFrame([(1, "0000-00-00 00:00:00")], "ID long, post_date string")
    assert silver_outcome("comments", posts, strict=True).first().reason == "unmapped"
    assert silver_outcome("posts", posts, strict=True).first().reason == "missing_column"
    empty = spark.createDataFrame([], "object_id long, term_taxonomy_id long, term_order long")
    assert silver_outcome("term_relationship", empty, strict=True).first().reason == "empty"


def test_gold_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    plan = gold.gold_post_statistics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(post_type,post)" in plan
    assert "IsNotNull(id)" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "post_excerpt" not in plan


def test_refresh_stage_failure_raises_without_gold(spark, scratch):
    broken = responses(spark, FETCHES).drop("payload")
    lake = os.path.join(scratch, "lake")
    with pytest.raises(refresh.RefreshFailed, match="data_wordpress_api_raw"):
        refresh.run_full_refresh(spark, broken, lake)
    assert not os.path.exists(os.path.join(lake, "gold"))


def test_refresh_writes_layers_and_reruns_identically(spark, sf001, scratch):
    fetched = read_table(spark, sf001, "api_responses")
    lake = os.path.join(scratch, "lake")
    first = refresh.run_full_refresh(spark, fetched, lake)
    rows = canonical(first.gold.collect())
    for layer in ("raw", "bronze/posts", "silver/posts", "quality/silver_posts", "gold/statistics_postname"):
        assert os.path.isdir(os.path.join(lake, layer)), layer
    assert first.quality["silver_posts"].count() == 27
    assert first.quality["silver_statistics_pages"].count() == 20
    second = refresh.run_full_refresh(spark, fetched, lake)
    assert canonical(second.gold.collect()) == rows
    assert spark.table("silver_posts").count() == spark.read.parquet(f"{lake}/silver/posts").count()
    assert {r.layer for r in second.outcomes.select("layer").distinct().collect()} == {"raw", "bronze", "silver"}
    assert second.outcomes.where(F.col("layer") == "silver").count() > 0


def test_refresh_alerts(spark, sf001):
    outcomes = refresh.refresh_outcomes(spark, sf001)
    alerts = {r.layer: (r.subject, r.message) for r in refresh.layer_alerts(outcomes).collect()}
    assert alerts["raw"][0] == "data_wordpress_api_raw: Ran With Failures"
    assert alerts["raw"][1].startswith("data_wordpress_api_raw ran with ")
    assert alerts["raw"][1].endswith(" errors.  Please check logs.")


def test_strict_silver_stage_keeps_old_copy_of_a_failed_dataset(spark, odd, scratch):
    bronze = {name: read_table(spark, odd, name) for name in ("posts", "terms")}
    silver_root = os.path.join(scratch, "silver")
    report, written = refresh.run_silver_stage(spark, bronze, silver_root, strict=True)
    reasons = {r.dataset: r.reason for r in report.collect()}
    assert reasons == {"posts": "bad_timestamp", "terms": None}
    assert set(written) == {"terms"} and not os.path.exists(os.path.join(silver_root, "posts"))
    lenient, written = refresh.run_silver_stage(spark, bronze, silver_root, strict=False)
    assert {r.dataset for r in lenient.where("ok").collect()} == {"posts", "terms"}
    assert written["posts"].count() == bronze["posts"].count()


def test_stage_alerts_and_quarantine_beside_silver(spark, odd, scratch):
    from tierline.plans.bronze import bronze_alert
    from tierline.plans.silver import bronze_to_silver, silver_alert
    alert = silver_alert(bronze_to_silver(spark, odd)).collect()
    assert [(a.subject, a.message) for a in alert] == [
        ("data_wordpress_api_silver: Ran With Failures",
         "data_wordpress_api_silver ran with 1 errors.  Please check logs.")]
    report = bronze_outcomes(snapshot_of(responses(spark, FETCHES)))
    assert bronze_alert(report).first().message == \
        "data_wordpress_api_bronze ran with 1 errors.  Please check logs."
    assert bronze_alert(report.where("ok")).count() == 0
    bronze = {name: read_table(spark, odd, name) for name in ("posts", "statistics_pages")}
    _, silver = refresh.run_silver_stage(spark, bronze, os.path.join(scratch, "silver"))
    tables = {f"bronze_{k}": v for k, v in bronze.items()}
    tables.update({f"silver_{k}": v for k, v in silver.items()})
    quality = refresh.run_quality_stage(spark, tables, os.path.join(scratch, "quality"))
    assert quality["silver_posts_failing_rows"].count() > 0
    assert quality["silver_statistics_pages_failing_rows"].count() > 0
    assert silver["posts"].count() == bronze["posts"].count()


def test_lists_without_endpoints_raise_an_alert_and_add_no_rows(spark, sf001):
    lists = read_table(spark, sf001, "endpoint_lists")
    alerts = raw.empty_endpoint_alerts(lists).collect()
    exploded = {r.list_id for r in raw.explode_endpoint_lists(lists).select("list_id").collect()}
    assert alerts and not {a.list_id for a in alerts} & exploded
    sources = {r.list_id: r.source for r in lists.collect()}
    for a in alerts:
        job = f"data_{sources[a.list_id]}_raw"
        assert (a.subject, a.message) == (f"{job}: Failed", f"{job}: No API endpoints returned.")
    assert len({a.list_id for a in alerts}) + len(exploded) == lists.count()


EVENT_SCHEMA = ("event_id string, event_time timestamp_ntz, ingested_at timestamp_ntz, source string, "
                "detail_type string, detail struct<version:string, bucket:struct<name:string>, "
                "object:struct<key:string, size:bigint, etag:string, sequencer:string>, reason:string>")


def event(eid, minute, type_, key, size=1, seq="01", ingest_delay=0, bucket="b"):
    """One object event made up for the test."""
    detail = None if key is None and bucket is None else ("0", (bucket,), (key, size, "e", seq), None)
    t = T0 + dt.timedelta(minutes=minute)
    return (eid, t, t + dt.timedelta(minutes=ingest_delay), "storage", type_, detail)


LOOKUP_SCHEMA = ("lookup_id long, registration string, requested_at timestamp_ntz, attempt int, "
                 "function_error string, payload string")


def lookup(lid, payload, error=None, minute=0, registration="ab12cde"):
    """One lookup response made up for the test (no real vehicle)."""
    return (lid, registration, T0 + dt.timedelta(minutes=minute), 1, error, payload)
