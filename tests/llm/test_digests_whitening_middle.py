"""Fingerprints of likeness, whitened embeddings and fill-in-the-middle texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierline.llm import bucket_digest, fill_in_middle, queries, row_order, whitening
from tierline.operators.prefilter import likely_in

ODD_TEXTS = [None, "", "a", " \n\t", "é€😀" * 5, "holds <S> already", "ends with <", "P>", "<", "one\ntwo\n\nthree ",
             "word " * 30_000, "same text", "same text"]


def save(df, scratch, name):
    df.write.parquet(f"{scratch}/{name}.parquet")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("ab <é\n") for _ in range(rng.randrange(40))) for _ in range(150)]
    return spark.createDataFrame([(7 * i - 30, text, "x", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, output string, n int")


def expected_middle(doc_id: int, text: str) -> tuple:
    digest = sha(f"1:{doc_id}")
    a, b, plain, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(mark in text for mark in fill_in_middle.MARKS) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    if order % 100 < 20:
        return len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_slicing_each_text(documents):
    moved = fill_in_middle.fill_in_middle(documents)
    back = moved.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    assert len(back) == len(texts) and {row.form for row in back} == {"plain", "psm", "spm"}
    for row in back:
        assert tuple(row)[1:6] == expected_middle(row.doc_id, texts[row.doc_id])
        assert row.back == texts[row.doc_id]


@pytest.mark.parametrize("unit, pattern", [("word", r"\s+\S"), ("line", r"\n")])
def test_other_units_are_never_cut(documents, unit, pattern):
    moved = fill_in_middle.fill_in_middle(documents, unit=unit, plain_percent=0, suffix_first_percent=0)
    rows = moved.join(documents.select("doc_id", "text"), "doc_id").where("form = 'psm'").collect()
    assert rows
    for row in rows:
        assert fill_in_middle.MARKS[0] in row.output
        prefix = row.output[3:row.output.index("<S>")]
        rest = row.text[len(prefix):]
        if prefix and rest:
            assert prefix.endswith("\n") if unit == "line" else prefix[-1].isspace() and not rest[0].isspace()


def test_middle_of_an_empty_table_and_null_ids(spark, documents):
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0
    rows = fill_in_middle.fill_in_middle(spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string"))
    assert rows.distinct().count() == 1
    with pytest.raises(ValueError):
        fill_in_middle.units_of(pa.array(["x"]), "page")


def plain_codes(text: str, buckets: int) -> list[int]:
    data, counts = text.encode(), [0] * buckets
    for a, b, c in zip(data, data[3:], data[6:]):
        counts[((a | b << 8 | c << 16) * 0x9E3779B97F4A7C15 % 2 ** 64) >> (64 - buckets.bit_length() + 1)] += 1
    ordered = sorted(counts)
    return [sum(n > ordered[q * buckets // 4] for q in (1, 2, 3)) for n in counts]


def test_digests_match_counting_each_triplet(documents):
    for row in documents.select("text", bucket_digest.fingerprint(F.col("text"), 64).alias("mark")).collect():
        codes = [byte >> shift & 3 for byte in row.mark[1:] for shift in (0, 2, 4, 6)]
        assert codes == plain_codes(row.text or "", 64)


def test_likeness_tells_edits_from_other_texts(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    text = lambda: " ".join(rng.choice(words) for _ in range(200))
    rows = [(a, a[:len(a) * 2 // 3] + text()[:len(a) // 3], text()) for a in (text() for _ in range(40))] + [("", "", "x"), (None, None, "")]
    mark = lambda name: bucket_digest.fingerprint(F.col(name))
    likeness = bucket_digest.likeness
    found = spark.createDataFrame(rows, "a string, b string, c string").select(
        "a", likeness(mark("a"), mark("b")).alias("edit"), likeness(mark("a"), mark("c")).alias("other"),
        likeness(mark("a"), mark("a")).alias("own"), likeness(mark("a"), F.lit(None).cast("binary")).alias("none")).collect()
    assert all(row.own == 1 and row.none is None and 0 <= row.other <= 1 for row in found)
    assert min(row.edit for row in found if row.a) > max(row.other for row in found if row.a)


@pytest.mark.parametrize("size", [0, 1, 2, 500])
def test_next_row_follows_the_order_of_the_key(spark, size):
    rng = random.Random(size)
    keys = sorted({rng.randrange(-2 ** 63, 2 ** 63) for _ in range(size)})
    rows = [(key, str(key)) for key in keys]
    rng.shuffle(rows)
    found = row_order.with_next(spark.createDataFrame(rows, "id long, text string"), "id", ["text"]).collect()
    assert {row.id: int(row.next.text) for row in found} == dict(zip(keys, keys[1:] + keys[:1]))
    assert len(found) == size


def test_next_row_with_repeated_and_missing_keys(spark):
    rows = [(None, "a"), (5, "c"), (5, "b"), (5, "c"), (9, None)]
    found = row_order.with_next(spark.createDataFrame(rows, "id long, text string"), "id", ["text"]).collect()
    assert sorted((str(row.text), str(row.next.text)) for row in found) == [("None", "a"), ("a", "b"), ("b", "c"), ("c", "None"), ("c", "c")]


def test_fingerprint_query_edits_with_the_next_document(spark, documents, scratch):
    save(documents, scratch, "documents")
    texts = [row.text or "" for row in documents.orderBy("doc_id").collect()]
    rows = queries.document_fingerprints(spark, scratch).orderBy("doc_id").collect()
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(text[:len(text) - half] + following[:half]))


def test_updates_of_rank_one_match_a_full_decomposition():
    rng = np.random.default_rng(4)
    for vectors in (rng.normal(size=(300, 9)), rng.integers(0, 2, (200, 6)).astype(float), np.ones((5, 4)), np.eye(7),
                    np.repeat(rng.normal(size=(3, 6)), 40, 0), rng.normal(size=(50, 1)), rng.normal(size=(200, 8)) * np.logspace(0, 6, 8)):
        parts = [whitening.Spectrum.empty(vectors.shape[1]) for _ in range(2)]
        for at, vector in enumerate(vectors):
            parts[at % 2].add(vector)
        parts[0].combine(parts[1])
        centred = vectors - vectors.mean(0)
        exact, values, basis = centred.T @ centred, parts[0].values, parts[0].vectors
        assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-11)
        assert np.allclose(basis * values @ basis.T, exact, atol=1e-10 * max(1, np.abs(exact).max()))


def embeddings(spark, scratch, rows):
    save(spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, whitened string"),
         scratch, "embeddings")
    return queries.whitened_embeddings(spark, scratch).orderBy("vec_id", "component").collect()


def test_whitened_embeddings_match_numpy(spark, scratch):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(400, 20)) * np.linspace(1, 4, 20)).astype(np.float32)
    good[300:] = good[0]
    odd = [None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [float("-inf")] * 20, [1.0, 2.0]]
    rows = embeddings(spark, scratch, good.tolist() + odd)
    steps = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    expected = (steps - sums / n) @ basis / np.sqrt(values)
    assert len(rows) == 400 * 16 and {row.n for row in rows} == {n} and rows[0].identity_error < 1e-9
    assert [row.deviation for row in rows[::16]] == ((n * steps - sums) ** 2).sum(1).tolist()
    found = np.array([row.whitened for row in rows]).reshape(-1, 16)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-7)


@pytest.mark.parametrize("rows, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_components_without_variance_are_left_out(spark, scratch, rows, components):
    assert len(embeddings(spark, scratch, rows)) == len(rows) * components


def test_prefilter_keeps_every_wanted_row_and_few_others(spark):
    table = spark.range(-20_000, 20_000).withColumnRenamed("id", "line")
    wanted = spark.range(0, 20_000, 20).withColumnRenamed("id", "wanted")
    found = {row.line for row in likely_in(table, "line", wanted).collect()}
    assert {row.wanted for row in wanted.collect()} <= found and len(found) < 8_000
    assert likely_in(table, "line", wanted.limit(0)).count() == 0
