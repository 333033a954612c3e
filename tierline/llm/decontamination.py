"""Benchmark passages in documents, found by greedy string tiling.

Word n-grams that a document shares with a benchmark item are seeds. For each such
pair the longest common passage is marked in both texts, then the longest among what
is left, and so on; the marked share of the item shows how much of it the document
holds, in whatever order its parts appear. Passages are looked up by rolling
(Karp-Rabin) hashes of windows whose length is halved from the item's to the seeds'.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import hash_strings, slices, split_words, starts_of

BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
MATCHES = """doc_id long, item_id long, coverage double, matched_words int, item_words int,
             tiles array<struct<doc_start: int, item_start: int, words: int>>"""


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case without marks, and their number.

    Words of marks alone are left out, so changed punctuation hides no passage.
    """
    words, codes, counts = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    hashed = hash_strings(plain)
    used = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[codes]
    owner = np.repeat(np.arange(len(counts)), counts)
    return hashed[codes[used]], np.bincount(owner[used], minlength=len(counts))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every ``length`` consecutive words."""
    size = len(words) - length + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        total = np.zeros(size, np.uint64)
        for i in range(length):
            total = total * BASE + words[i:i + size]
        return total
    half = length // 2  # a longer window is joined from two overlapping or adjoining ones
    short = windows(words, half)
    power = np.uint64(pow(int(BASE), 7, 1 << 64))
    return short[:size] * power + short[length - half:length - half + size] * BASE + (
        words[half:half + size] if length % 2 else np.uint64(0))


def unmarked(free: np.ndarray, length: int) -> np.ndarray:
    """Whether each window of ``length`` words is wholly free."""
    total = starts_of(free)
    return total[length:] - total[:-length] == length


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Common passages of two word sequences as (start in text, start in item, words).

    The longest passage of words not yet marked comes first; passages have at least
    ``least`` words and do not overlap.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []

    def common(i: int, j: int) -> int:
        size = min(len(text) - i, len(item) - j)
        same = (text[i:i + size] == item[j:j + size]) & free_text[i:i + size] & free_item[j:j + size]
        return size if same.all() else int(same.argmin())

    length = min(len(text), len(item))
    while length >= least:
        in_text, in_item = windows(text, length), windows(item, length)
        open_item = np.flatnonzero(unmarked(free_item, length))
        places = np.flatnonzero(np.isin(in_text, in_item[open_item]) & unmarked(free_text, length))
        by_hash: dict[int, list[int]] = {}
        for j, value in zip(open_item.tolist(), in_item[open_item].tolist()):
            by_hash.setdefault(value, []).append(j)
        pairs = [(i, j) for i, value in zip(places.tolist(), in_text[places].tolist()) for j in by_hash[value]]
        while pairs:
            # Marking a passage shortens those it overlaps, so lengths are taken anew.
            sized = sorted(((-common(i, j), i, j) for i, j in pairs))
            pairs = []
            for size, i, j in sized:
                if -size < length:
                    break
                if free_text[i:i - size].all() and free_item[j:j - size].all():
                    free_text[i:i - size] = free_item[j:j - size] = False
                    tiles.append((i, j, -size))
                else:
                    pairs.append((i, j))
        if length == least:
            break
        length = max(least, length // 2)
    return tiles


@dataclass
class BenchmarkIndex:
    """The words of some benchmark items and the sorted seeds that occur in them."""
    item_ids: list[int | None]
    words: list[np.ndarray]
    least: int
    seeds: np.ndarray
    seed_items: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, least: int) -> BenchmarkIndex:
        hashed, counts = plain_words(items.column("text").combine_chunks())
        words = np.split(hashed, starts_of(counts)[1:-1]) if len(counts) else []
        grams = [windows(item, least) for item in words]  # a repeated seed counts each time
        seeds = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(words)), [len(gram) for gram in grams]).astype(np.int64)
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[seeds >> np.uint64(64 - FILTER_BITS)] = True
        return cls(items.column("item_id").to_pylist(), words, least, seeds[order], owner[order], present)

    def matches(self, texts: pa.Array, least_coverage: float) -> Iterator[tuple[int, int, list]]:
        """Row, item and tiles of every text that covers enough of an item."""
        words, counts = plain_words(texts)
        edges = starts_of(counts)
        grams = windows(words, self.least)
        maybe = np.flatnonzero(self.present[grams >> np.uint64(64 - FILTER_BITS)])
        maybe = maybe[np.isin(grams[maybe], self.seeds)]
        row = np.searchsorted(edges, maybe, side="right") - 1
        inside = maybe + self.least <= edges[row + 1]
        maybe, row = maybe[inside], row[inside]
        for at in np.unique(row):
            found = np.unique(grams[maybe[row == at]])
            first, last = np.searchsorted(self.seeds, found), np.searchsorted(self.seeds, found, side="right")
            shared = np.bincount(np.concatenate([self.seed_items[a:b] for a, b in zip(first, last)]))
            for item in np.flatnonzero(shared):
                # Each occurrence of a seed in the item covers at most ``least`` of its words.
                if shared[item] * self.least >= least_coverage * len(self.words[item]):
                    tiles = greedy_tiles(words[edges[at]:edges[at + 1]], self.words[item], self.least)
                    if sum(size for *_, size in tiles) >= least_coverage * len(self.words[item]):
                        yield int(at), int(item), tiles


def _indexes(benchmark: DataFrame, least_match: int, block_mb: int) -> Iterator[BenchmarkIndex]:
    """Index the benchmark in blocks of about ``block_mb`` MB of text each.

    One block is held by the driver and every task at a time, whatever the
    benchmark's size; a usual benchmark is one block.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // (block_mb << 20) + 1
    for block in range(blocks):
        yield BenchmarkIndex.build(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                                   .toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")]), least_match)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, least_match: int = 5,
                      least_coverage: float = 0.6, block_mb: int = 16) -> DataFrame:
    """Return a row for every document that holds a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. A document holds an item if common passages of ``least_match`` words or
    more cover at least ``least_coverage`` of the item's words. ``tiles`` lists the
    passages by word positions. Items of fewer than ``least_match`` words, and null or
    empty texts on either side, match nothing. Repeated rows match one by one.
    """
    result = None
    for index in _indexes(benchmark, least_match, block_mb):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, "text")):
                ids = batch.column("doc_id")
                rows = [{"doc_id": ids[row].as_py(), "item_id": shared.value.item_ids[item],
                         "coverage": sum(t[2] for t in tiles) / len(shared.value.words[item]),
                         "matched_words": sum(t[2] for t in tiles), "item_words": len(shared.value.words[item]),
                         "tiles": [dict(zip(("doc_start", "item_start", "words"), t)) for t in sorted(tiles)]}
                        for row, item, tiles in shared.value.matches(batch.column("text"), least_coverage)]
                if rows:
                    tile = pa.struct([("doc_start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())])
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                        ("matched_words", pa.int32()), ("item_words", pa.int32()), ("tiles", pa.list_(tile))]))

        found = documents.select("doc_id", "text").mapInArrow(find, MATCHES)
        result = found if result is None else result.unionByName(found)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, *, least_match: int = 5,
                      least_coverage: float = 0.6, block_mb: int = 16) -> DataFrame:
    """Drop the rows of ``documents`` that hold a benchmark item; keep all columns.

    What counts as holding one is said at :func:`benchmark_matches`.
    """
    for index in _indexes(benchmark, least_match, block_mb):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, "text")):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in shared.value.matches(batch.column("text"), least_coverage)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
