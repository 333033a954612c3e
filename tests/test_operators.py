"""Operators on small tables built here, including odd rows (NULLs, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest

from tierline.operators import quality as Q
from tierline.operators.cleaning import clean
from tierline.operators.columns import MissingColumnError, drop_columns
from tierline.plans.wordpress import CleaningRecipe


def test_drop_columns_is_strict(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["b"]).columns == ["a"]
    with pytest.raises(MissingColumnError):
        drop_columns(df, ["B"])


def test_cleaning_never_filters_rows(spark):
    df = spark.createDataFrame([("2024-01-02", 1), ("bad", 1), (None, 2), ("2024-01-02", 1)],
                               "d string, x int")
    out = clean(df, CleaningRecipe(drop=("x",), timestamps=(("d", "d"),)))
    assert out.columns == ["d", "d_todate", "d_year", "d_month", "d_day"]
    assert out.count() == 4
    assert sorted((r.d_year or 0) for r in out.collect()) == [0, 0, 2024, 2024]


# Object keys and the expected (k1, k2, k3, first failed check).
KEY_CASES = [
    ("in/iTunes-2025-02-17.txt", True, True, True, None),
    ("in/iTunes-2025-02-17.TXT", True, True, True, None),
    ("iTunes-9999-99-99.txt", True, True, True, None),
    ("in/iTunes-2025-02-17.csv", False, True, True, "K1"),
    ("in/iTunes-2025-02-17.txt.gz", False, True, True, "K1"),
    ("in/itunes-2025-02-17.txt", True, False, True, "K2"),
    ("iTunes/2025-02-17/a.txt", True, False, False, "K2"),
    ("txt", True, False, False, "K2"),
    ("in/iTunes-20250217.txt", True, True, False, "K3"),
    ("in/", False, False, False, "K1"),
    ("in/iTunes-2025-02-17.txt ", False, True, True, "K1"),
    (None, None, None, None, "K1"),
]


def rule_result(spark, rules, rows, schema, tables=None):
    df = spark.createDataFrame(rows, schema)
    ruleset = Q.Ruleset("t", tuple(rules))
    return {r.position: r for r in Q.evaluate(ruleset, df, tables or {}).collect()}


def test_primary_key_rule(spark):
    assert rule_result(spark, [Q.IsPrimaryKey(1, column="k")], [(1,), (2,)], "k int")[1].passed
    assert not rule_result(spark, [Q.IsPrimaryKey(1, column="k")], [(1,), (1,)], "k int")[1].passed
    res = rule_result(spark, [Q.IsPrimaryKey(1, column="k")], [(1,), (None,)], "k int")[1]
    assert not res.passed and res.metric == 0.5


def test_exclusive_between_rule(spark):
    values = [(0,), (1,), (12,), (13,), (None,)]
    res = rule_result(spark, [Q.Between(1, column="m", low=0, high=13)], values, "m int")[1]
    assert res.metric == pytest.approx(2 / 5) and not res.passed
    ok = rule_result(spark, [Q.Between(1, column="m", low=0, high=13)], [(1,), (12,)], "m int")[1]
    assert ok.passed


def test_not_in_future_and_completeness(spark):
    as_of = dt.datetime(2026, 1, 1)
    rows = [(dt.datetime(2025, 1, 1), ""), (dt.datetime(2026, 1, 1), None)]
    res = rule_result(spark, [Q.AtMost(1, column="t", bound=as_of), Q.IsComplete(2, column="s")],
                      rows, "t timestamp_ntz, s string")
    assert res[1].passed
    assert res[2].metric == 0.5 and not res[2].passed


def test_referential_integrity_threshold(spark):
    parent = spark.createDataFrame([(i,) for i in range(10)], "id int")
    nine = [(i,) for i in range(9)] + [(99,)]
    eight = [(i,) for i in range(8)] + [(99,), (None,)]
    rule = Q.ReferentialIntegrity(1, column="ref", parent="p", parent_column="id", threshold=0.9)
    assert rule_result(spark, [rule], nine, "ref int", {"p": parent})[1].passed
    res = rule_result(spark, [rule], eight, "ref int", {"p": parent})[1]
    assert res.metric == pytest.approx(0.8) and not res.passed


def test_empty_table_fails_rules_about_counts_and_references(spark):
    rules = [Q.ColumnCount(1, expected=1), Q.RowCount(2), Q.RowCountMatch(3, reference="ref"),
             Q.IsPrimaryKey(4, column="k"), Q.IsComplete(5, column="k"),
             Q.ReferentialIntegrity(6, column="k", parent="ref", parent_column="k"), Q.ColumnCount(7, expected=2)]
    ref = spark.createDataFrame([], "k int")
    res = rule_result(spark, rules, [], "k int", {"ref": ref})
    assert [res[p].passed for p in range(1, 8)] == [True, False, False, True, True, False, False]
    assert res[3].metric is None and res[6].metric is None


def test_row_count_match_and_missing_column(spark):
    ref = spark.createDataFrame([(1,), (2,)], "k int")
    res = rule_result(spark, [Q.RowCountMatch(1, reference="ref"), Q.IsComplete(2, column="nope")],
                      [(1,), (2,)], "k int", {"ref": ref})
    assert res[1].metric == 1.0 and res[1].passed
    assert not res[2].passed


def test_failing_rows_lists_positions(spark):
    df = spark.createDataFrame([(1, 5), (None, 20), (3, 5), (3, 5)], "a int, m int")
    ruleset = Q.Ruleset("t", (Q.IsComplete(1, column="a"), Q.Between(2, column="m", low=0, high=13)))
    out = sorted((r.a, r.failed_positions) for r in Q.failing_rows(ruleset, df, {}, keep=["a"]).collect())
    assert out == [(None, [1, 2])]


def test_one_scan_for_many_rules_and_a_narrow_one_for_the_key(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(i, i % 3) for i in range(20)], "a int, b int").write.parquet(path)
    df = spark.read.parquet(path)
    rules = [Q.IsComplete(i, column="b") for i in range(1, 30)]
    plan = lambda rules: Q.evaluate(Q.Ruleset("t", tuple(rules)), df, {})._jdf.queryExecution().executedPlan().toString()
    assert plan(rules).count("FileScan parquet") == 1
    both = plan(rules + [Q.IsPrimaryKey(30, column="a")])
    assert both.count("FileScan parquet") == 2 and "ReadSchema: struct<a:int>" in both


def test_salted_join_deals_out_frequent_and_null_keys(spark):
    from tierline.operators.joins import salted_join
    # One key holds most of the large side; many NULL keys and a missing key included.
    large = spark.createDataFrame([(7, i) for i in range(300)] + [(None, i) for i in range(200)] + [(1, 1), (2, 2), (9, 4)],
                                  "lk int, v int")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (3, "d")], "sk int, w string")
    for how, rows in (("inner", 601), ("left", 803)):
        plain = large.join(small, large.lk == small.sk, how)
        salted = salted_join(large, small, "lk", "sk", how)
        assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
        assert salted.count() == rows


def test_apply_mapping_selects_renames_and_casts(spark):
    from tierline.operators.columns import Mapping, apply_mapping
    df = spark.createDataFrame([("7", "x", 1.0)], "a string, b string, c double")
    out = apply_mapping(df, [Mapping("a", "id", "bigint"), Mapping("c", "value", "int")])
    assert out.dtypes == [("id", "bigint"), ("value", "int")]
    assert tuple(out.first()) == (7, 1)


def test_frequent_keys_get_tasks_by_their_share_and_rare_keys_none(spark):
    from tierline.operators.joins import frequent_keys
    rows = [(7,)] * 1000 + [(None,)] * 500 + [(i,) for i in range(100, 8600)]
    found = {r.key: r.tasks for r in frequent_keys(spark.createDataFrame(rows, "k long"), "k").collect()}
    assert found == {7: 13, None: 7}  # a tenth of the rows is shared by more than eight tasks


@pytest.mark.parametrize("keys, kind", [
    ([1, 2, 2, None, 32768, 32769, 0, -1, -32768, -32769], "long"), ([5, 5, 5], "int"), ([1, 2 ** 62, -2 ** 62, 1], "long"),
    (["a", "A", "a", None, ""], "string"), ([], "long"), ([None, None], "long"), (list(range(70_000)) + [3], "int")])
def test_key_counts_with_and_without_bitmaps(spark, keys, kind):
    from tierline.operators.distinct import key_counts
    row = key_counts(spark.createDataFrame([(k,) for k in keys], f"k {kind}"), "k").first()
    assert tuple(row) == (len(keys), keys.count(None), len(set(keys) - {None}))
