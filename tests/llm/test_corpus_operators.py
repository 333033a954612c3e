"""Corpus operators on small tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tierline.llm import (decontamination, html_text, language, line_dedup, masked_lm, near_duplicates, packing, repetition,
                          secret_scan, toxicity)
from tierline.llm.components import connected_components

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("na", "ro", "ti") for c in ("s", "m", "", "x")]


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary, null, empty, blank, repeated and very long texts, and a null id."""
    texts = [(1, prose(1, 80)), (2, prose(1, 80)), (3, None), (4, ""), (5, " \n\t"), (6, prose(6, 30_000)), (7, "one"),
             (7, "one"), (None, prose(9, 60))]
    return spark.createDataFrame([(i, t, "x", 0.5, 1) for i, t in texts],
                                 "doc_id long, text string, lang string, score double, removed_lines int")


def test_every_operator_takes_odd_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, prose(1, 80)), (2, None), (3, "")], "item_id long, text string")
    model = masked_lm.fit_masked_model(documents)
    toxic = toxicity.fit_toxicity(documents, documents.select("doc_id", F.lit(0).alias("toxic")))
    known = language.fit_languages(documents)
    tables = [documents, documents.limit(0)]
    for table in tables:
        size = table.count()
        assert repetition.repetition_rules(table).count() == size
        assert toxicity.with_toxicity(table, toxic).where("toxicity between 0 and 1").count() == size
        assert language.predict_language(table, known).count() == size
        assert near_duplicates.near_duplicate_groups(table).count() == size
        assert masked_lm.score_texts(table, model).count() == size
        edited = line_dedup.drop_repeated_lines(table)
        assert edited.count() == size and edited.schema == table.schema
        matched = decontamination.benchmark_matches(table, benchmark).select("doc_id", "item_id").collect()
        assert sorted(map(tuple, matched)) == ([(1, 1), (2, 1)] if size else [])
        assert decontamination.without_benchmark(table, benchmark.limit(0)).count() == size
        if "TOKENIZER_DIR" in os.environ:
            assert secret_scan.find_secrets(table).count() == size
            packed = packing.pack_sequences(table)
            assert packed.where("first_token = 0").count() == size
            full = packing.token_counts(table).agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
            assert packed.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] == full
    assert {r.lang_pred for r in language.predict_language(documents.where("doc_id in (3, 4, 5)"), known).collect()} == {"und"}


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_comparing_every_pair(spark):
    rng = random.Random(5)
    texts = [prose(seed, 90) for seed in range(6)]
    for text in list(texts):
        for _ in range(6):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in rows} == {
        i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_crowded_segments_give_the_same_groups(spark):
    rng = random.Random(6)
    values, value = set(), rng.getrandbits(62)
    for _ in range(120):
        for _ in range(rng.choice([1, 2, 3])):
            value ^= 1 << rng.randrange(62)
        values.add(value)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = [{(r.node, r.component) for r in connected_components(near_duplicates.fingerprint_links(table, most_in_bucket=most)).collect()}
              for most in (1000, 2)]
    assert groups[0] == groups[1] and groups[0]


def test_lines_that_nearly_repeat_are_removed_once(spark):
    line = "The committee met on Monday. It agreed on the new budget for the coming year. Nobody objected to the plan."
    other = "A quite different sentence stands here alone. It shares nothing with the first passage of text."
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"short\n{line.replace('Monday', 'Tuesday')}"), (3, line.upper()), (4, "Unique words only, kept as they are.")]
    cleaned = dict(map(tuple, line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert cleaned == {1: rows[0][1], 2: "short", 3: "", 4: rows[3][1]}


def test_a_one_sentence_line_with_an_edited_word_is_removed(spark):
    line = "the committee agreed on a new budget for the coming year without any objection"
    rows = [(1, line), (2, line.replace("budget", "charter")), (3, "nothing in this other line looks like the first one at all")]
    cleaned = dict(map(tuple, line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert cleaned == {1: line, 2: "", 3: rows[2][1]}


def test_alike_lines_are_linked_in_crowded_blocks_and_at_any_length(spark):
    # Made-up lines: two families share half of their words, so each is unlike the other's first line.
    rng = random.Random(21)
    shared, *own = [" ".join(f"{rng.getrandbits(40):010x}" for _ in range(12)) for _ in range(3)]
    family = lambda words: [f"{shared} {words} n{n}" for n in range(50)]
    long_line = [f"{rng.getrandbits(40):010x}" for _ in range(600)]
    edited = [word if i % 8 else f"{rng.getrandbits(40):010x}" for i, word in enumerate(long_line)]
    lines = [*family(own[0]), *family(own[1]), " ".join(long_line), " ".join(edited)]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(table).where("text <> ''").collect()} == {0, 50, 100}


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (word != other))
    return row[-1]


def test_all_lines_alike_in_words_are_linked(spark, monkeypatch):
    # Made-up lines of 5 to 60 words, with as many edits as are allowed spread over the line, and a passage that many share.
    rng = random.Random(33)
    word = lambda: f"{rng.getrandbits(32):08x}"
    passage, lines = [word() for _ in range(12)], []
    for size in [*range(5, 31), 44, 60]:
        line = [word() for _ in range(size)]
        lines.append(line)
        for kind in range(3):
            edited, edits = list(line), size // 5
            for at in sorted(range(edits), reverse=True):
                place = at * 5 + rng.randrange(5)
                edited[place:place + 1] = [[word()], [], [word()]][kind]
            lines.append(edited)
    # Longer words, so that lines unlike in words are unlike in characters too.
    lines += [[*passage, *(f"{rng.getrandbits(56):014x}" for _ in range(rng.randrange(2, 9)))] for _ in range(40)]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            most = max(len(a), len(b)) // 5
            if min(len(a), len(b)) >= 5 and abs(len(a) - len(b)) <= most and word_edits(a, b) <= most:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    table = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    monkeypatch.setattr(line_dedup, "CROWDED", 2)
    kept = {r.doc_id for r in line_dedup.drop_repeated_lines(table).where("text <> ''").collect()}
    assert kept == set(group)


def test_an_item_that_repeats_a_phrase_is_found(spark):
    item = " ".join(["one two three four five six seven eight nine ten"] * 10)
    documents = spark.createDataFrame([(1, f"before it {item} after it"), (2, item[:200])], "doc_id long, text string")
    found = decontamination.benchmark_matches(documents, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 5, 1.0)]


def test_a_rare_language_is_learned_from_a_bounded_sample(spark):
    # Made-up labels: 400 texts of one language, four of the other.
    rows = [(i, prose(i, 30), "aa") for i in range(400)] + [(1000 + i, "zgrovy plekt nuvish " * 5, "bb") for i in range(4)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_texts=40)
    found = language.predict_language(spark.createDataFrame([(1, "plekt nuvish zgrovy"), (2, prose(7, 20))], "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "bb", 2: "aa"}


def test_crowded_segments_are_exact_at_distance_one(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(62) for _ in range(20)]
    table = spark.createDataFrame([(v,) for v in {*base, *(v ^ (1 << rng.randrange(62)) for v in base)}], "fingerprint long")
    links = [{(r.a, r.b) for r in near_duplicates.fingerprint_links(table, distance=1, most_in_bucket=most).collect()} for most in (1000, 1)]
    assert links[0] == links[1] and len(links[0]) == 20


def test_toxicity_learns_a_pair_that_is_toxic_only_together():
    rng = np.random.default_rng(7)
    texts, labels = [], []
    for _ in range(1200):
        a, b = rng.random(2) < 0.5
        texts.append([0] * bool(a) + [1] * bool(b) + sorted(set(rng.integers(2, 12, 3).tolist())))
        labels.append(int(a and b))
    terms, counts = np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])
    model = toxicity.train(terms, np.ones(len(terms)), counts, np.array(labels), bits=4, epochs=30)
    assert ((model.margins(terms, np.ones(len(terms)), counts) > 0) == np.array(labels, bool)).mean() > 0.97
    assert model.vectors[0] @ model.vectors[1] > 0.1


def test_toxicity_learns_terms_that_are_neutral_alone_from_text_to_score(spark):
    # Texts made up for the test: toxic if they hold both marked words or neither.
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = ["zuvexa"] * a + ["quolmi"] * b + [rng.choice(WORDS) for _ in range(3)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a == b)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts.select("doc_id", "text"), texts.where("doc_id < 900").select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(texts.where("doc_id >= 900"), model)
    assert scored.where("(toxicity >= 0.5) = (toxic = 1)").count() > 0.95 * 300


def test_a_repeated_id_counts_once_in_the_toxicity_sample(spark):
    texts = spark.range(400).selectExpr("if(id < 300, 7, id) doc_id", "concat('word', id) text")
    twice = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    once = toxicity.fit_toxicity(texts.where("doc_id <> 7"), twice, most_texts=40)
    assert np.isfinite(once.bias) and np.isfinite(toxicity.fit_toxicity(texts, twice, most_texts=40).bias)


def test_context_makes_words_more_probable(spark):
    text = " ".join("one two three four" for _ in range(600))
    table = spark.createDataFrame([(1, text), (2, " ".join(sorted(text.split())))], "doc_id long, text string")
    model = masked_lm.fit_masked_model(table.where("doc_id = 1"), every=1, rate=0.02, batch=32, bits=10)
    by_id = {r.doc_id: r.per_word for r in masked_lm.score_texts(table, model).collect()}
    assert by_id[1] > max(np.log(0.25) + 0.5, by_id[2])


def test_the_network_learns_from_every_word(spark):
    table = spark.createDataFrame([(1, " ".join("one two three four" for _ in range(600)))], "doc_id long, text string")
    model = masked_lm.fit_masked_model(table, rate=0.02, batch=32, bits=10)
    assert masked_lm.score_texts(table, model).first().per_word > np.log(0.25) + 0.5


def test_main_text_leaves_extras_out():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>This is the story of a man who went to the sea and was never seen again by the people.</p>
      <p>Short.</p><div class=ad>Buy it now</div><section id="comments"><p>I like this and that is all.</p></section></article>
      <form><p>Sign up</p></form><footer>&copy; all</footer></body></html>"""
    assert html_text.main_text(page) == ("A & B This is the story of a man who went to the sea and was never seen again by the people. Short.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x</script>") == ""


STORY = "This is the story of a man who went to the sea and was never seen again by the people."


@pytest.mark.parametrize("page, text", [
    # Pages made up for the test: an advert that is never closed must not hide what later elements are.
    (f'<body><article><div class="ad">Buy now<p>{STORY}</p><div class="sidebar"><p>{STORY}</p></div><div class="comments">{STORY}</div></article>', STORY),
    (f'<article><p>{STORY}</p><ul><li><a href="/x">The first voyage</a></li><li>Home</li></ul><p>{STORY}</p></article>',
     f"{STORY} The first voyage Home {STORY}"),
    (f'<article><p class="share-price">The share price fell.</p><p>{STORY}</p><p class="share">Tell your friends</p></article>', f"The share price fell. {STORY}"),
    (f"<p>{STORY}<p>{STORY}", f"{STORY} {STORY}"), ("</div></p><p", "<p"), ("<div class=ad>only an advert", "")])
def test_main_text_of_untidy_pages(page, text):
    assert html_text.main_text(page) == text


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", f"<article><p>{STORY}</p></article>", "x"), (1, "u", f"<article><p>{STORY}</p></article>", "x"), (2, None, None, None),
            (None, "v", "", "y"), (3, "w", "<p>" + STORY * 20_000, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages).collect()
    assert sorted((str(r.page_id), r.n_chars) for r in found) == [("1", len(STORY)), ("1", len(STORY)), ("2", 0), ("3", 20_000 * len(STORY)), ("None", 0)]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0
