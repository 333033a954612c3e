"""Jobs over all recorded refreshes, on fetches made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tierline.operators import quality as Q
from tierline.plans import configured, history
from tierline.plans.bronze import bronze_from_snapshot
from tierline.plans.silver import clean_dataset
from tierline.plans.wordpress import silver_posts_ruleset, silver_statistics_pages_ruleset

FETCH = "response_id long, run_id long, position int, url string, requested_at timestamp_ntz, status_code int, payload string"


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 6)


def fetches(spark, rows):
    """Rows of (response_id, run_id, position, dataset, day, records or payload text[, status])."""
    data = [(r[0], r[1], r[2], f"https://h/api/{r[3]}_v2/", at(r[4]), r[6] if len(r) > 6 else 200,
             r[5] if isinstance(r[5], str) else json.dumps(r[5])) for r in rows]
    return spark.createDataFrame(data, FETCH)


def post(number, title, kind="post", **more):
    return {"ID": number, "post_title": title, "post_type": kind, "post_status": "publish"} | more


def view(number, post_id, count):
    return {"page_id": number, "id": str(post_id), "count": count, "date": "2025-01-01", "type": "post", "uri": "/a"}


RUNS = [
    (1, 1, 0, "posts", 1, [post(1, "one"), post(2, "two"), post(None, "no id")]),
    (2, 1, 1, "statistics_pages", 1, [view(10, 1, 5), view(11, 2, 6), view(12, 9, 7)]),
    (3, 2, 0, "posts", 2, [post(1, "one again"), post(1, "one at last")]),
    (4, 2, 1, "statistics_pages", 2, [view(10, 1, 50)]),
    (5, 3, 0, "posts", 3, [post(2, None, "page")]),
    (6, 3, 1, "statistics_pages", 3, [view(13, 1, 8)], 500),
    (7, 3, 2, "statistics_pages", 3, '[{"page_id": 14, "id": 1}, 5]'),
    (8, 3, 3, "Posts", 3, [post(3, "another dataset")]),
]


def gold_rows(df):
    return sorted((r.statistics_id, r.post_ID, r.post_title, r.statistics_count) for r in df.collect())


def test_records_outlast_later_snapshots(spark, scratch):
    gold = history.run_accumulated_refresh(spark, fetches(spark, RUNS), scratch)
    assert gold_rows(gold) == [(10, 1, "one at last", 50)]  # post 2 became a page with its last sighting
    posts = history.lasting_store(spark, scratch, "posts").read()
    assert sorted((r.ID, r.post_title) for r in posts.collect()) == [(1, "one at last"), (2, None)]


def test_merging_run_by_run_in_any_order_equals_merging_at_once(spark, scratch):
    every = fetches(spark, RUNS[:5])
    whole = gold_rows(history.run_accumulated_refresh(spark, every, f"{scratch}/whole"))
    for run in (2, 1, 2, 3):
        gold = history.run_accumulated_refresh(spark, every.where(f"run_id = {run}"), f"{scratch}/parts")
    assert gold_rows(gold) == whole
    stores = [history.lasting_store(spark, f"{scratch}/{name}", "statistics_pages").read() for name in ("whole", "parts")]
    assert canonical(stores[0].collect()) == canonical(stores[1].collect())


def test_accumulated_refresh_without_any_fetch_is_empty(spark, scratch):
    gold = history.run_accumulated_refresh(spark, fetches(spark, RUNS).where("false"), scratch)
    assert gold.count() == 0 and len(gold.columns) == 15


def test_a_return_to_former_values_is_a_new_version(spark):
    titles = ["a", "a", "b", "a", None, None]
    rows = [(i, i, 0, "posts", i + 1, [post(7, title, comment_count=i)]) for i, title in enumerate(titles)]
    rows.append((9, 9, 0, "posts", 9, [post(8, "elsewhere")]))
    table = fetches(spark, rows)
    expected = [(7, 1, "a", at(1), at(3), 2), (7, 2, "b", at(3), at(4), 1), (7, 3, "a", at(4), at(5), 1), (7, 4, None, at(5), None, 2),
                (8, 1, "elsewhere", at(9), None, 1)]
    for seen in (table, table.unionByName(table.where("response_id in (0, 2)"))):  # reading a response again adds nothing
        found = history.versions_of_posts(history.sightings(seen, "posts", "ID")).orderBy("ID", "version")
        assert [(r.ID, r.version, r.post_title, r.valid_from, r.valid_to, r.sightings) for r in found.collect()] == expected


def test_a_dataset_that_has_not_arrived_reads_as_empty(spark):
    rows = [(1, 5, 0, "terms", 1, [{"term_id": 1}]), (2, 5, 1, "posts", 1, '{"error": "not a table"}'),
            (3, 4, 0, "posts", 2, [post(1, "x"), post(2, "y")]), (4, 4, 1, "posts", 2, "[]"),
            (5, 6, 0, "posts", 2, [post(1, "x")]), (6, 6, 1, "posts", 2, '["last accepted fetch is no table"]'), (7, 7, 0, "users", 4, "[1]")]
    found = history.stored_after_runs(fetches(spark, rows), ("posts", "terms", "term_taxonomy")).orderBy("number", "dataset").collect()
    held = {(r.run_id, r.dataset): (r.refreshed, r.held and (r.held.response_id, r.held.rows, r.number - r.held.number)) for r in found}
    assert held == {
        (5, "posts"): (False, None), (5, "terms"): (True, (1, 1, 0)), (5, "term_taxonomy"): (False, None),
        (4, "posts"): (True, (3, 2, 0)), (4, "terms"): (False, (1, 1, 1)), (4, "term_taxonomy"): (False, None),
        (6, "posts"): (False, (3, 2, 1)), (6, "terms"): (False, (1, 1, 2)), (6, "term_taxonomy"): (False, None),
        (7, "posts"): (False, (3, 2, 2)), (7, "terms"): (False, (1, 1, 3)), (7, "term_taxonomy"): (False, None)}


def test_configured_ingest_answers_each_endpoint_with_its_latest_fetch(spark, scratch):
    responses = fetches(spark, [(1, 1, 0, "posts", 1, [{"ID": 1}]), (2, 2, 0, "posts", 2, [{"ID": 2}]), (3, 1, 1, "terms", 3, "[]"),
                                (4, 1, 2, "users", 1, [{"u": 1}], 500)])
    posts, terms, users = ("https://h/api/posts_v2/", "https://h/api/terms_v2/", "https://h/api/users_v2/")
    lists = spark.createDataFrame([(1, "a", f"{posts}, {posts}"), (2, "b", f"{posts},{terms},{users},https://h/never_v1/,"), (3, "c", ",,"),
                                   (4, "d", None), (5, "e", " ")], "list_id long, source string, endpoints string")
    result = configured.run_configured_ingest(spark, lists, responses, f"{scratch}/raw")
    assert sorted(tuple(r) for r in result.report.collect()) == [
        (1, "a", "data_a_raw", False, 2, 2, 0, None, None),
        (2, "b", "data_b_raw", False, 5, 1, 4, "data_b_raw: Ran With Failures", "data_b_raw ran with 4 errors.  Please check logs."),
        (3, "c", "data_c_raw", True, 0, 0, 0, "data_c_raw: Failed", "data_c_raw: No API endpoints returned."),
        (4, "d", "data_d_raw", True, 0, 0, 0, "data_d_raw: Failed", "data_d_raw: No API endpoints returned."),
        (5, "e", "data_e_raw", False, 1, 0, 1, "data_e_raw: Ran With Failures", "data_e_raw ran with 1 errors.  Please check logs.")]
    assert result.alerts.count() == 4
    raw = spark.read.schema("value string, source string, dataset string").text(f"{scratch}/raw").collect()
    assert sorted(map(tuple, raw)) == [('[{"ID":2}]', "a", "posts"), ('[{"ID":2}]', "b", "posts")]


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "k string, at int, n int, value string")


def test_quality_after_each_run_equals_the_rulesets_on_the_stored_tables(spark):
    dated = lambda number, day, **more: post(number, "x", post_date=f"2025-01-{day:02}", post_modified="2025-01-01", post_parent=0, **more)
    rows = [(1, 1, 0, "posts", 2, [dated(1, 1), dated(2, 3)]), (2, 2, 0, "statistics_pages", 3, [view(1, 1, 5), view(2, 9, 5), view(None, 1, 2000)]),
            (3, 3, 0, "posts", 4, [dated(1, 1), dated(1, 1), dated(9, 4)]), (4, 4, 0, "users", 5, "[1]")]
    responses = fetches(spark, rows)
    found = {}
    for r in history.run_quality_history(responses).collect():
        found.setdefault((r.run_id, r.dataset), {})[r.position] = (r.metric, r.passed)
    held = {1: (1, None), 2: (1, 2), 3: (3, 2), 4: (3, 2)}
    for run, (posts, views) in held.items():
        tables = {}
        for name, response in (("posts", posts), ("statistics_pages", views)):
            snapshot = responses.where(f"response_id = {response or 0}").select(F.lit(name).alias("dataset"), "payload")
            tables[f"bronze_{name}"] = bronze_from_snapshot(snapshot, name)
            tables[f"silver_{name}"] = clean_dataset(name, tables[f"bronze_{name}"])
        for name, ruleset in (("posts", silver_posts_ruleset), ("statistics_pages", silver_statistics_pages_ruleset)):
            expected = Q.evaluate(ruleset(at(run + 1)), tables[f"silver_{name}"], tables).collect()
            assert found[run, name] == {r.position: (r.metric, r.passed) for r in expected}, (run, name)


def test_field_changes_compare_neighbouring_fetches_of_a_dataset(spark):
    rows = [(1, 1, 0, "a", 1, [{"x": 1, "y": None, "z": "s"}]), (2, 1, 1, "b", 1, [{"x": "other dataset"}]), (3, 2, 0, "a", 2, '{"no": "table"}'),
            (4, 3, 0, "a", 3, [{"x": "1", "y": 5}, {"x": 1.5, "w": None}]), (5, 4, 0, "a", 4, [{"x": 2, "y": 6, "w": True}])]
    found = {(r.response_id, r.field): (r.change, r.old_kinds, r.new_kinds) for r in history.field_changes(fetches(spark, rows)).collect()}
    assert found == {
        (1, "x"): ("added", None, ["number"]), (1, "y"): ("added", None, []), (1, "z"): ("added", None, ["string"]), (2, "x"): ("added", None, ["string"]),
        (4, "x"): ("retyped", ["number"], ["number", "string"]), (4, "z"): ("removed", ["string"], None), (4, "w"): ("added", None, []),
        (5, "x"): ("retyped", ["number", "string"], ["number"])}
