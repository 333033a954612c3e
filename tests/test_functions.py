"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tierline.functions import json_values as J
from tierline.functions.encoding import encode_item
from tierline.functions.naming import dataset_from_path, dataset_from_url, is_blank, layer_path
from tierline.functions.text import split_list, unescape_amp
from tierline.functions.timestamps import parse_timestamp, timestamp_outcome


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def evaluate(spark, values, expr, type_name="string"):
    rows = one_column(spark, values, type_name).select(expr(F.col("v")).alias("r")).collect()
    return [r.r for r in rows]


@pytest.mark.parametrize("url, expected", [
    ("https://h/api/posts_v1/", "posts"),
    ("https://h/api/statistics_pages_9/", "statistics_pages"),
    ("https://h/api/posts/", "post"),
    ("https://h/api/posts_v1", "ap"),
    ("noslash", ""),
    ("https://h/_x/", ""),
    ("https://h/a_b_c/", "a_b"),
    ("/", ""),
])
def test_dataset_from_url(spark, url, expected):
    assert evaluate(spark, [url], dataset_from_url) == [expected]


def test_dataset_from_url_null(spark):
    assert evaluate(spark, [None], dataset_from_url) == [None]


@pytest.mark.parametrize("path, expected", [
    ("b/p/posts.json", "posts"), ("b/a.b.json", "a.b"), ("b/postsjson", "postsjso"),
    ("b/.json", ""), ("", ""), ("dir/", ""), ("x.TXT", "x"),
])
def test_dataset_from_path(spark, path, expected):
    assert evaluate(spark, [path], dataset_from_path) == [expected]


def test_blank_names(spark):
    assert evaluate(spark, ["", "  ", "\t", "a", " a "], is_blank) == [True, True, True, False, False]


def test_layer_path(spark):
    out = evaluate(spark, ["posts"], lambda c: layer_path("s3://bronze/wordpress_api", c, "parquet"))
    assert out == ["s3://bronze/wordpress_api/posts/posts.parquet"]


@pytest.mark.parametrize("text, parsed, outcome", [
    ("2024-02-29", dt.datetime(2024, 2, 29), "ok"),
    ("2024-02-29 10:11:12", dt.datetime(2024, 2, 29, 10, 11, 12), "ok"),
    ("2024-02-29T10:11:12", dt.datetime(2024, 2, 29, 10, 11, 12), "ok"),
    ("2024-02-29 10:11:12.5", dt.datetime(2024, 2, 29, 10, 11, 12, 500000), "ok"),
    ("", None, "null"),
    (None, None, "null"),
    ("0000-00-00 00:00:00", None, "error"),
    ("0000-01-01", None, "error"),
    ("2023-02-29", None, "error"),
    ("2024-01-01 24:00:00", None, "error"),
    (" 2024-01-01", None, "error"),
    ("2024-1-1", None, "error"),
    ("2024-01-01 10:11:12Z", None, "error"),
    ("2024", None, "error"),
])
def test_timestamps(spark, text, parsed, outcome):
    assert evaluate(spark, [text], parse_timestamp) == [parsed]
    assert evaluate(spark, [text], timestamp_outcome) == [outcome]


@pytest.mark.parametrize("text, expected", [
    ("a &amp; b", "a & b"), ("&amp;amp;", "&amp;"), ("&lt;", "&lt;"), ("&AMP;", "&AMP;"),
    ("&#8217;", "&#8217;"), (None, None), (" x ", " x "),
])
def test_unescape_amp(spark, text, expected):
    assert evaluate(spark, [text], unescape_amp) == [expected]


def test_split_list_keeps_spaces_and_trailing_empty(spark):
    assert evaluate(spark, ["a, b,"], split_list) == [["a", " b", ""]]


@pytest.mark.parametrize("text, kind, falsy", [
    ("[]", "array", True), ("{}", "object", True), ("null", "null", True), ("0", "number", True),
    ("0.0", "number", True), ("false", "boolean", True), ('""', "string", True),
    ("[0]", "array", False), ('{"a": null}', "object", False), ("1", "number", False),
    ("true", "boolean", False), ('"x"', "string", False), ("[1,", None, None), (None, None, None),
])
def test_json_kinds_and_falsiness(spark, text, kind, falsy):
    assert evaluate(spark, [text], lambda c: J.kind(J.parse(c))) == [kind]
    assert evaluate(spark, [text], lambda c: J.is_falsy(J.parse(c))) == [falsy]


@pytest.mark.parametrize("member, as_bigint, as_text", [
    ('7', 7, "7"), ('"55283"', 55283, "55283"), ('"-3"', -3, "-3"), ('"+4"', 4, "+4"),
    ('" 5"', None, " 5"), ('"5.0"', None, "5.0"), ('2.0', 2, "2.0"), ('2.50', None, "2.50"),
    ('1e5', 100000, "1e5"), ('-0.0', 0, "-0.0"), ('1e-30', None, "1e-30"), ('9007199254740993', 9007199254740993, "9007199254740993"),
    ('"#5"', None, "#5"), ('"##"', None, "##"), ('"#"', None, "#"), (r'"\"#1"', None, '"#1'), (r'"a\\"', None, "a\\"),
    ('[2.0, "#3", {"#k": 1e2, "q": "\\"#4"}]', None, '[2.0,"#3",{"#k":1e2,"q":"\\"#4"}]'),
    ('true', None, "true"), ('null', None, None), ('"abc"', None, "abc"),
    ('{"x": 1}', None, '{"x":1}'), ('99999999999999999999', None, "99999999999999999999"),
])
def test_member_conversions(spark, member, as_bigint, as_text):
    text = '{"f": %s}' % member
    assert evaluate(spark, [text], lambda c: J.to_bigint(J.field(J.parse(c), "f"))) == [as_bigint]
    assert evaluate(spark, [text], lambda c: J.to_text(J.field(J.parse(c), "f"))) == [as_text]


def test_compact_json_keeps_strings_and_numbers(spark):
    text = ' [ 1.50 ,\r\n {"a b" : "x  \\" y" , "c":[ ] } ] \n'
    assert evaluate(spark, [text, "", "7", None], J.compact) == ['[1.50,{"a b":"x  \\" y","c":[]}]', "", "7", None]


def test_missing_member_and_case_sensitive_names(spark):
    text = '{"ID": 1, "id": 2}'
    assert evaluate(spark, [text], lambda c: J.to_bigint(J.field(J.parse(c), "ID"))) == [1]
    assert evaluate(spark, [text], lambda c: J.to_bigint(J.field(J.parse(c), "id"))) == [2]
    assert evaluate(spark, [text], lambda c: J.to_bigint(J.field(J.parse(c), "Id"))) == [None]


def test_item_encoding_leaves_out_nulls(spark):
    df = spark.createDataFrame([("VORTA", 1598, None, True)], "make string, cap long, colour string, exp boolean")
    item = df.select(encode_item([("make", "S", F.col("make")), ("engineCapacity", "N", F.col("cap")),
                                  ("colour", "S", F.col("colour")),
                                  ("markedForExport", "BOOL", F.col("exp"))])).first()[0]
    assert json.loads(item) == {"make": {"S": "VORTA"}, "engineCapacity": {"N": "1598"},
                                "markedForExport": {"BOOL": True}}


def test_members_with_awkward_names(spark):
    from tierline.functions.json_values import typed_sql, with_members
    quote, backslash = "a'b", "c" + chr(92) + "d"
    payload = json.dumps({quote: 1, backslash: "x", "body": {"make": True}})
    df = spark.createDataFrame([(payload,)], "p string").select(J.parse(F.col("p")).alias("v"))
    out = with_members(df, "v", {"q": (quote,), "s": (backslash,), "m": ("body", "make")})
    row = out.select(F.expr(typed_sql("_j_q", "bigint", "_j_q_kind")).alias("q"),
                     F.expr(typed_sql("_j_s", "string", "_j_s_kind")).alias("s"),
                     F.expr(typed_sql("_j_m", "boolean", "_j_m_kind")).alias("m")).first()
    assert (row.q, row.s, row.m) == (1, "x", True)
