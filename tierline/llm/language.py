"""Language identification with a bit-sliced Bloom filter of character n-grams.

One array serves all languages: every slot holds a bitmask with a bit for each
language. An n-gram is looked up at a few slots, and the AND of their masks names
all languages that contain it. For each language the n-grams of a text that hit
its bit are counted, and the count is corrected by the hits that the filter's fill
would give by chance. The language with the highest corrected share is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import map_slices, starts_of

UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageFilter:
    """``masks[slot]`` has bit ``i`` set if an n-gram of ``languages[i]`` fell there."""
    languages: list[str]
    masks: np.ndarray
    fill: np.ndarray
    hashes: int = 2

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        bits = np.uint64(len(self.masks).bit_length() - 1)
        return [(grams * (MIX + np.uint64(2 * i))) >> (np.uint64(64) - bits) for i in range(self.hashes)]

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Bitmask of the languages that contain each n-gram."""
        found = None
        for slot in self.slots(grams):
            mask = self.masks[slot]
            found = mask if found is None else found & mask
        return found


def letter_grams(texts: pa.Array, size: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of ``size`` characters and their number per text.

    Texts are lower-cased and every run of characters that are not letters counts
    as one blank, so n-grams also hold the beginnings and ends of words. N-grams
    that run over the end of a text are left out. A text without letters has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    plain = pc.binary_join_element_wise("", pc.utf8_trim(plain, " "), "", " ")
    length = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    grams = np.zeros(max(0, len(points) - size + 1), np.uint64)
    for i in range(size):
        grams = grams * np.uint64(1_000_003) + points[i:i + len(grams)]
    grams *= np.uint64(0xFF51AFD7ED558CCD)
    grams ^= grams >> np.uint64(32)
    counts = np.where(length > 2, np.maximum(length - size + 1, 0), 0)
    starts = starts_of(length)[:-1]
    inside = np.repeat(starts - starts_of(counts)[:-1], counts) + np.arange(counts.sum())
    return grams[inside], counts


def _sample(known: DataFrame, most_texts: int) -> DataFrame:
    """Ids of at most ``most_texts`` rows, dealt evenly over the languages."""
    sizes = sorted((row["n"], row["lang"]) for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect())
    left, excess = most_texts, [F.lit(""), F.lit(0.0)]
    for done, (size, lang) in enumerate(sizes):
        share = min(size, left / (len(sizes) - done))
        left -= share
        excess += [F.lit(lang), F.lit(size / share if size > share else 0.0)] if lang else []
    # Rows of a language that fits come first, those of others by their place in its share.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / F.lit(2.0 ** 63)
    order = place * F.coalesce(F.create_map(*excess)[F.col("lang")], F.lit(0.0))
    return known.select("doc_id", order.alias("order")).orderBy("order", "doc_id").limit(most_texts).select("doc_id").distinct()


def fit_languages(labelled: DataFrame, *, most_texts: int = 6_000, slots: int = 1 << 20,
                  least_texts: int = 3, least_ratio: float = 0.25) -> LanguageFilter:
    """Build the filter from ``labelled`` (``doc_id``, ``text``, ``lang``).

    At most ``most_texts`` rows with a language are used. Every language has an equal
    share of them, and what small languages leave goes to the others; within a language
    the rows whose hashed ``doc_id`` is least are taken. An n-gram belongs to a language if at least
    ``least_texts`` of its texts hold it and its share of those texts is at least
    ``least_ratio`` of the highest share among all languages. Up to 64 languages.
    """
    known = labelled.where("lang is not null").select("doc_id", "lang", "text")
    chosen = _sample(known, most_texts)

    def make():
        def grams(batch: pa.RecordBatch) -> pa.RecordBatch:
            hashed, counts = letter_grams(batch.column("text"))
            owner = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((hashed, owner))
            hashed, owner = hashed[order], owner[order]
            first = np.ones(len(hashed), bool)
            first[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
            return pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner[first])),
                                               pa.array(hashed[first].view(np.int64))], ["lang", "gram"])
        return grams

    sample = known.join(F.broadcast(chosen), "doc_id")
    sizes = {row["lang"]: row["n"] for row in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if len(sizes) > 64:
        raise ValueError(f"{len(sizes)} languages; a mask has 64 bits")
    counts = (map_slices(sample, "text", make, "lang string, gram long").groupBy("lang", "gram")
              .agg(F.count("*").alias("n")).where(F.col("n") >= least_texts).toArrow())
    return build_filter(sizes, counts, slots, least_ratio)


def build_filter(sizes: dict[str, int], counts: pa.Table, slots: int, least_ratio: float) -> LanguageFilter:
    """Set each language's bit for the n-grams that are typical enough of it."""
    languages = sorted(sizes)
    grams, row = np.unique(counts.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    share = np.zeros((len(grams), len(languages)))
    column = np.array([languages.index(x) for x in counts.column("lang").to_pylist()], np.int64)
    share[row, column] = counts.column("n").to_numpy() / np.array([sizes[x] for x in languages])[column] if len(row) else 0
    model = LanguageFilter(languages, np.zeros(slots, np.uint64), np.zeros(len(languages)))
    typical = share >= np.maximum(least_ratio * share.max(1, initial=0, keepdims=True), 1e-12)
    for i in range(len(languages)):
        for slot in model.slots(grams[typical[:, i]]):
            model.masks[slot] |= np.uint64(1 << i)
        model.fill[i] = np.count_nonzero(model.masks & np.uint64(1 << i)) / slots
    return model


def predict_language(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row of ``documents``.

    ``score`` is the corrected share of the text's n-grams found in the predicted
    language. A text that is null or has no letter gets ``und`` and 0; ties go to
    the language that sorts first. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)

        def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
            model, texts = shared.value, batch.column("text")
            hashed, counts = letter_grams(texts)
            found, edges = model.containing(hashed), starts_of(counts)
            chance = np.minimum(model.fill ** model.hashes, 0.99)
            share = np.zeros((len(counts), len(model.languages) + 1))
            for i in range(len(model.languages)):
                hits = np.cumsum(np.concatenate(([0], (found >> np.uint64(i)).astype(np.uint8) & 1)), dtype=np.int64)
                raw = (hits[edges[1:]] - hits[edges[:-1]]) / np.maximum(counts, 1)
                share[:, i] = np.clip((raw - chance[i]) / (1 - chance[i]), 0, 1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            best = np.where(lettered & (len(model.languages) > 0), share[:, :-1].argmax(1) if len(model.languages) else 0,
                            len(model.languages))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                               pa.array(share[np.arange(len(best)), best])], ["doc_id", "lang_pred", "score"])
        return predict

    return map_slices(documents.select("doc_id", "text"), "text", make, "doc_id long, lang_pred string, score double")
