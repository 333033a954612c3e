"""Quality rules on text that repeats itself, found with a suffix array.

The suffixes of a text's word sequence are sorted by prefix doubling. Suffixes
that share a prefix are neighbours in that order and form a longest-common-prefix
interval; the deepest interval around a suffix is the longest passage that starts
there and occurs again in the same text. The union of those passages gives the
covered share of the text, and the deepest interval of all its longest repeat.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierline.llm.batches import map_slices, split_words, starts_of

SYMBOLS = "#*$%&|<>"
SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
            n_repeat_words long, longest_repeat long, covered_words long,
            repeat_spans array<struct<start: int, end: int>>, base_failed boolean, kept boolean"""
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]")


def longest_repeats(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage starting there that
    also starts at another position of the same text.

    ``symbols`` holds the word codes of all texts one after another, ``counts``
    the length of each text. Copies may overlap each other.
    """
    size = len(symbols)
    best = np.zeros(size + 1, np.int64)
    if not size:
        return best[:0]
    owner = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    end = np.repeat(starts_of(counts)[1:], counts)
    keys = owner * (int(symbols.max()) + 1) + symbols
    order = np.argsort(keys, kind="stable")
    slots = np.arange(size)
    ranks: list[np.ndarray] = []
    rank, width, sorted_keys = np.empty(size, np.int64), 1, keys[order]
    while True:
        # A group of equal prefixes is named by the slot of its first member.
        head = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
        group = np.maximum.accumulate(np.where(head, slots, 0))
        rank = rank.copy()
        rank[order[slots]] = group
        ranks.append(rank)
        alone = head & np.concatenate((head[1:], [True]))
        slots = slots[~alone]
        if not len(slots):
            break
        suffixes = order[slots]
        after = suffixes + width
        follow = np.where(after < end[suffixes], rank[np.minimum(after, size - 1)] + 1, 0)
        pair = rank[suffixes] * (size + 1) + follow
        by_pair = np.argsort(pair, kind="stable")
        order[slots] = suffixes[by_pair]
        sorted_keys = pair[by_pair]
        width *= 2
    left = np.flatnonzero(ranks[0][order[:-1]] == ranks[0][order[1:]])
    first, second = order[left], order[left + 1]
    common = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = first + common, second + common
        inside = (a < end[first]) & (b < end[second])
        same = inside & (ranks[level][np.minimum(a, size - 1)] == ranks[level][np.minimum(b, size - 1)])
        common += same * (1 << level)
    best = np.zeros(size, np.int64)
    np.maximum.at(best, first, common)
    np.maximum.at(best, second, common)
    return best


def covered(best: np.ndarray, least: int, window: int | None = None) -> np.ndarray:
    """Marks the positions inside a passage of ``least`` words or more that occurs
    twice, or only the first ``window`` words of each such passage."""
    begin = np.flatnonzero(best >= least)
    edges = np.zeros(len(best) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + (best[begin] if window is None else window), -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if HAS_WORD.search(line)]
    return len(lines) - len(set(lines))


def repetition_rules(documents: DataFrame, *, least_repeat: int = 10, most_covered: float = 0.4,
                     most_repeat: int = 200) -> DataFrame:
    """Judge every text of ``documents`` (``doc_id``, ``text``) by its repetition.

    A text is kept if it passes the base rules (50 words or more, at most half of
    them in 3-word windows that occur twice), if passages of ``least_repeat``
    words or more that occur again cover at most ``most_covered`` of its words,
    and if its longest repeat has at most ``most_repeat`` words. ``repeat_spans``
    lists the united passages as word positions, end exclusive. A null or blank
    text has no words and fails. Repeated rows are judged one by one; other
    columns are ignored.
    """
    def make():
        def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text")
            distinct, codes, counts = split_words(texts)
            edges = starts_of(counts)
            letters = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes]
            best = longest_repeats(codes, counts)
            passages = covered(best, least_repeat)
            total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[edges])
            deepest = np.array([best[a:b].max(initial=0) for a, b in zip(edges, edges[1:])], np.int64)
            windows, inside = total(covered(best, 3, 3)), total(passages)
            turns = np.flatnonzero(np.diff(np.concatenate(([0], passages.view(np.int8), [0]))))
            # A passage never runs over the end of its text, but two may touch there.
            begin, stop = turns[::2], turns[1::2]
            cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(best))]
            cuts = np.unique(cuts[passages[cuts - 1] & passages[np.minimum(cuts, len(best) - 1)]]) if len(best) else cuts
            begin, stop = np.sort(np.concatenate((begin, cuts))), np.sort(np.concatenate((stop, cuts)))
            owner = np.searchsorted(edges, begin, side="right") - 1
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((begin - edges[owner]).astype(np.int32)),
                                            pa.array((stop - edges[owner]).astype(np.int32))], ["start", "end"]))
            failed = (counts < 50) | (100 * windows > 50 * counts)
            kept = ~failed & (inside <= most_covered * counts) & (deepest <= most_repeat)
            values = texts.to_pylist()
            symbols = [sum(map((text or "").count, SYMBOLS)) for text in values]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(total(letters)),
                 pa.array(symbols, pa.int64()), pa.array([_repeated_lines(text) for text in values], pa.int64()),
                 pa.array(windows), pa.array(deepest), pa.array(inside), spans, pa.array(failed), pa.array(kept)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "longest_repeat", "covered_words", "repeat_spans", "base_failed", "kept"])
        return judge

    return map_slices(documents.select("doc_id", "text"), "text", make, SCHEMA)
