"""HTTP fetching and retrying calls with fake transports, and rerunnable sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierline.plans.refresh import read_gold_partitioned, write_gold_partitioned
from tierline.sources.http import CallResult, FetchResult, RetryPolicy, call_with_retry, fetch_json


def fake_site(url: str, timeout: float) -> FetchResult:
    """Answers from the URL alone; made up for the test, no network involved."""
    if "missing" in url:
        return FetchResult(404, "not found", None, 3)
    if "slow" in url:
        return FetchResult(None, None, f"TimeoutError: timed out after {timeout}", int(timeout * 1000))
    return FetchResult(200, '[{"id": 1}]', None, 5)


def test_fetch_keeps_only_accepted_bodies(spark):
    urls = spark.createDataFrame([("https://h/a/posts_v1/",), ("https://h/a/missing_v1/",),
                                  ("https://h/a/slow_v1/",)], "url string")
    out = {r.url: r for r in fetch_json(urls, transport=fake_site, timeout=30.0, partitions=2).collect()}
    assert out["https://h/a/posts_v1/"].payload == '[{"id": 1}]'
    assert out["https://h/a/posts_v1/"].status_code == 200
    assert out["https://h/a/missing_v1/"].payload is None
    assert out["https://h/a/missing_v1/"].error == "status 404"
    assert out["https://h/a/slow_v1/"].status_code is None
    assert "30.0" in out["https://h/a/slow_v1/"].error


class FlakyService:
    """A made-up lookup service: fails transiently ``fails`` times per key, then answers."""

    def __init__(self, error: str, fails: int) -> None:
        self.error, self.fails, self.seen = error, fails, {}

    def __call__(self, row: dict) -> CallResult:
        n = self.seen.get(row["k"], 0) + 1
        self.seen[row["k"]] = n
        if n <= self.fails:
            return CallResult(None, self.error)
        return CallResult('{"statusCode": 200}', None)


@pytest.mark.parametrize("error, fails, attempts, final_error", [
    ("ServiceException", 2, 3, None),
    ("TooManyRequestsException", 3, 4, None),
    ("SdkClientException", 5, 4, "SdkClientException"),
    ("Unhandled", 1, 1, "Unhandled"),
])
def test_retry_policy(spark, error, fails, attempts, final_error):
    requests = spark.createDataFrame([("a",), ("b",)], "k string")
    waits = []
    policy = RetryPolicy(interval_s=1.0, backoff=2.0, seed=3)
    out = call_with_retry(requests, FlakyService(error, fails), policy, sleep=waits.append).collect()
    for r in out:
        assert r.attempts == attempts
        assert r.function_error == final_error
        assert len(r.delays) == attempts - 1
        for n, d in enumerate(r.delays, start=1):
            assert 0.0 <= d <= 1.0 * 2.0 ** (n - 1)


def test_partitioned_gold_round_trip_and_rerun(spark, scratch):
    rows = [(1, 2024, 5, "a"), (2, None, None, "b"), (3, 2024, 6, "c"), (3, 2024, 6, "c")]
    gold = spark.createDataFrame(rows, "statistics_id long, statistics_date_year long, "
                                       "statistics_date_month long, post_title string")
    path = os.path.join(scratch, "gold")
    write_gold_partitioned(gold, path)
    write_gold_partitioned(gold, path)
    back = read_gold_partitioned(spark, path, gold.columns)
    assert back.schema == gold.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert os.path.isdir(os.path.join(path, "statistics_date_year=__HIVE_DEFAULT_PARTITION__"))
    pruned = back.where(F.col("statistics_date_year") == 2024).where(F.col("statistics_date_month") == 5)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and pruned.count() == 1


def test_file_listing_and_recursive_scan(spark, scratch):
    from tierline.sources.tables import list_files, read_recursive
    base = os.path.join(scratch, "landing")
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(os.path.join(base, "a", "b"))
    spark.createDataFrame([(3,)], "x int").write.parquet(os.path.join(base, "c"))
    listed = list_files(spark, base, "parquet").collect()
    assert len(listed) >= 2 and all(r.path.endswith("parquet") and r.length > 0 for r in listed)
    assert sorted(r.x for r in read_recursive(spark, os.path.join(base, "a"), os.path.join(base, "c")).collect()) == [1, 2, 3]


def test_json_documents_and_a_python_predicate(spark, scratch):
    import re
    from tierline.operators.predicates import filter_rows
    from tierline.plans.bronze import bronze_from_snapshot
    from tierline.sources.tables import read_json_documents
    base = os.path.join(scratch, "raw", "wordpress_api")
    os.makedirs(os.path.join(base, "posts"))
    with open(os.path.join(base, "posts", "posts.json"), "w") as handle:
        handle.write('[\n {"ID": 1, "post_type": "post"},\n {"ID": 2, "post_type": "repost"},\n'
                     ' {"ID": 3, "post_type": null}\n]\n')
    docs = read_json_documents(spark, base)
    assert [r.dataset for r in docs.collect()] == ["posts"]
    posts = bronze_from_snapshot(docs, "posts")
    kept = filter_rows(posts, lambda row: re.match("post", row["post_type"] or ""), ["post_type"])
    assert [r.ID for r in kept.collect()] == [1]
    assert "ArrowEvalPython" in kept._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="no_such_column"):
        filter_rows(posts, lambda row: row["no_such_column"], ["post_type"]).count()
    assert read_json_documents(spark, os.path.join(scratch, "nothing-here")).count() == 0


def test_a_table_that_was_never_stored_reads_as_empty_on_request(spark, scratch):
    from pyspark.errors import AnalysisException
    from tierline.sources.tables import read_table
    missing = read_table(spark, scratch, "posts", if_missing="ID bigint, post_title string")
    assert missing.count() == 0 and missing.columns == ["ID", "post_title"]
    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "posts")
    spark.range(2).write.parquet(f"{scratch}/posts.parquet")
    assert read_table(spark, scratch, "posts", if_missing="ID bigint").count() == 2
