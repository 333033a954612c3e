"""Inputs that fail or repeat must not lose, double or keep the wrong data."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tierline.functions import json_values as J
from tierline.functions.timestamps import parse_timestamp
from tierline.plans.bronze import bronze_from_snapshot
from tierline.plans.gold import daily_views
from tierline.plans.raw import classify_fetches
from tierline.plans.refresh import run_full_refresh
from tierline.sources.http import urllib_get


@pytest.mark.parametrize("text, valid", [
    ('[{"a":1}]', True), (' [1] ', True), ("null", True), ('[{"a":1}] <br>Notice', False), ("[1]]", False),
    ('{"a":1,"a":2}', True), ("{'a':1}", False), ("[NaN]", False), ('1],"v":[2', False), ('1},{"end":1', False), (" ", False),
    ('{"b":1}{"c":2}', False), ("[{5:1}]", False), ("[1 2]", False), ("[01]", False), ("[-]", False), ("[1.]", False),
    ('[1],["end"]] x', False), ('["#",-1.5E+3,"a\\\\"]', True), ("-0", True), ("+1", False), ('{"a":[1,{"b":2}],"#":"#1"}', True), ('{"b":1}}', False), ("1,2", False), ('1,"w":2', False), ("", False)])
def test_text_after_a_json_value_is_rejected(spark, text, valid):
    J.allow_repeated_keys(spark)
    row = spark.createDataFrame([(text,)], "t string").select(J.is_json("t").alias("ok"), J.parse("t").isNotNull().alias("parsed"),
                                                              J.elements("t").isNotNull().alias("array")).first()
    assert row.ok is valid and row.parsed is valid and row.array is (valid and text.strip().startswith("["))


def test_a_document_above_the_variant_limit_keeps_all_elements(spark, scratch):
    # 150 MB of records made up for the test; the last one repeats a key.
    record = F.concat(F.lit('{"ID":1,"post_title":"'), F.repeat(F.lit("x"), 10_000), F.lit('"},'))
    payload = F.concat(F.lit("["), F.repeat(record, 15_000 + F.col("id").cast("int")), F.lit('{"ID":2,"ID":3}]'))
    path = os.path.join(scratch, "fetch")
    spark.range(1).select(
        F.lit(1).cast("long").alias("response_id"), F.lit(1).cast("long").alias("run_id"), F.lit(0).alias("position"),
        F.lit("https://h/posts_v1/").alias("url"), F.localtimestamp().alias("requested_at"), F.lit(200).alias("status_code"),
        payload.alias("payload")).write.parquet(path)
    fetch = spark.read.parquet(path)
    assert [(r.dataset, r.ok, r.reason) for r in classify_fetches(fetch).collect()] == [("posts", True, None)]
    posts = bronze_from_snapshot(fetch.select(F.lit("posts").alias("dataset"), "payload"), "posts")
    assert posts.groupBy("ID").count().orderBy("ID").collect() == [(1, 15_000), (3, 1)]
    lake = os.path.join(scratch, "lake")
    run_full_refresh(spark, fetch, lake)
    stored = spark.read.parquet(f"{lake}/bronze/posts")
    assert stored.groupBy("ID").count().orderBy("ID").collect() == [(1, 15_000), (3, 1)]


def test_a_trailing_newline_is_no_date_and_no_number(spark):
    values = spark.createDataFrame([("2024-01-02\n", '{"f": "12\\n"}'), ("2024-01-02", '{"f": "12"}')], "d string, j string")
    rows = values.select(parse_timestamp("d").alias("d"), J.to_bigint(J.field(J.parse("j"), "f")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (dt.datetime(2024, 1, 2), 12)]


def test_views_of_a_repeated_post_count_once(spark):
    posts = spark.createDataFrame([(1, "post"), (1, "post"), (2, "page")], "ID long, post_type string")
    day = dt.datetime(2024, 5, 1)
    views = spark.createDataFrame([(1, 3, day), (1, 4, day), (2, 9, day), (None, 5, day)],
                                  "id long, count long, date_todate timestamp_ntz")
    assert [tuple(r) for r in daily_views(posts, views).collect()] == [(1, day, 7, 2)]


def test_only_web_addresses_are_fetched():
    assert urllib_get("file:///etc/hostname", 1).body is None


def test_a_refresh_without_posts_gives_an_empty_gold_table(spark, scratch):
    # One failed and one successful fetch, made up for the test.
    at = dt.datetime(2024, 1, 1)
    views = json.dumps([{"page_id": 1, "uri": "/", "type": "post", "date": "2024-01-01", "count": 2, "id": 5}])
    responses = spark.createDataFrame(
        [(1, 1, 0, "https://h/posts_v1/", at, 500, 1, None, "status 500"),
         (2, 1, 1, "https://h/statistics_pages_v1/", at, 200, 1, views, None)],
        "response_id long, run_id long, position int, url string, requested_at timestamp_ntz, status_code int, "
        "elapsed_ms int, payload string, error string")
    result = run_full_refresh(spark, responses, os.path.join(scratch, "lake"))
    assert result.gold.count() == 0 and len(result.gold.columns) == 15
    assert result.outcomes.where((F.col("layer") == "raw") & ~F.col("ok")).count() == 1
