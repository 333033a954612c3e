"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

A fingerprint's bits are cut into segments on a ring. If two fingerprints differ in
at most ``d`` bits, then some segment starts a chain in which the first ``l`` segments
together differ in at most ``l * d / segments`` bits, for every ``l``. The first link
of the chain is an equality join; the next ones discard most candidates before the
whole fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import join_strings, map_slices, split_words, starts_of
from tierline.llm.components import connected_components, dealt, stored

BITS = 64
SEED = 42
#: Bits 0, 16, 32 and 48: four counters of 16 bits in one word.
LANES = np.uint64(0x0001_0001_0001_0001)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits set in more than half of them."""
    if not len(hashes):
        return np.zeros(len(counts), np.uint64)
    # A counter holds 65,535; longer groups are added up in parts.
    edges = starts_of(counts)
    parts = np.unique(np.concatenate((edges[:-1][counts > 0], *(np.arange(a, b, 65_535) for a, b in
                                                               zip(edges, edges[1:]) if b - a > 65_535))))
    owner = np.searchsorted(edges, parts, side="right") - 1
    result = np.zeros(len(counts), np.uint64)
    for shift in range(16):
        packed = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, parts)
        for lane in range(0, 64, 16):
            ones = np.bincount(owner, (packed >> np.uint64(lane)) & np.uint64(0xFFFF), len(counts))
            result |= (2 * ones > counts).astype(np.uint64) << np.uint64(shift + lane)
    return result


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text from the hashes of its word shingles.

    A-Z are lower-cased; a text of fewer than ``shingle`` words is one shingle,
    and a text without words has fingerprint 0.
    """
    words, codes, counts = split_words(pc.ascii_lower(texts))
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
    line = join_strings(words.take(pa.array(codes)))
    ends = np.cumsum(size + 1) - 1
    begins = ends - size
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.repeat(starts_of(counts)[:-1] - starts_of(shingles)[:-1], shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(counts, shingle) - 1, shingles)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(begins[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    return majority_bits(hashes, shingles)


def fingerprints(documents: DataFrame, *, shingle: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (a signed long) for every row."""
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = simhash(pc.fill_null(batch.column("text"), ""), shingle).view(np.int64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])
        return apply

    return map_slices(documents.select("doc_id", "text"), "text", make, "doc_id long, fingerprint long")


def _segments(value: Column, count: int) -> list[Column]:
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]


def _chain(difference: Column, count: int, distance: int) -> Column:
    """Whether a chain of segments that stays within its budgets starts at ``start``."""
    counts = F.array(*[F.bit_count(segment) for segment in _segments(difference, count)])
    total, within = F.lit(0), F.lit(True)
    for length in range(1, count + 1):
        total = total + F.get(counts, (F.col("start") + length - 1) % count)
        within = within & (total <= length * distance // count)
    return within


def fingerprint_links(prints: DataFrame, *, distance: int = 2, most_in_bucket: int = 64) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row for each ``fingerprint``. The result has columns ``a`` and
    ``b``; it links everything that belongs together, though not every such pair.
    Fingerprints that share a segment with more than ``most_in_bucket`` others are not
    compared in pairs: two of them that differ in at most 2 bits both lie within one
    bit of some third value, so each is listed under its 65 values within one bit and
    those under one value are tied to the least of them. For a distance of 1 they are
    looked up among their one-bit neighbours. The segment index is exact either way.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distances of 0 to 2 bits are supported")
    count = distance + 1
    placed = prints.select("fingerprint", F.posexplode(F.array(*_segments(F.col("fingerprint"), count))).alias("start", "segment"))
    buckets = placed.groupBy("start", "segment").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(dealt(placed.join(buckets, ["start", "segment"]), count * prints.count()), "segments")
    small = members.where(F.col("n") <= most_in_bucket)
    pairs = (small.select("start", "segment", F.col("fingerprint").alias("a"))
             .join(small.select("start", "segment", F.col("fingerprint").alias("b")), ["start", "segment"])
             .where("a < b").where(_chain(F.col("a").bitwiseXOR(F.col("b")), count, distance))
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))
    flips = [F.lit(0).cast("long"), *[F.lit((1 << bit) - (1 << 64 if bit == 63 else 0)) for bit in range(BITS)]]
    crowded = members.where(F.col("n") > most_in_bucket).select("fingerprint").distinct()
    near = (crowded.select("fingerprint", F.explode(F.array(*flips)).alias("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")))
    if distance < 2:  # at distance 0 no two distinct fingerprints are linked
        direct = (near.join(crowded.select(F.col("fingerprint").alias("middle")), "middle").where("fingerprint < middle")
                  .select(F.col("fingerprint").alias("a"), F.col("middle").alias("b")))
        return pairs.unionByName(direct) if distance else pairs
    crowded = (near.groupBy("middle")
               .agg(F.collect_list("fingerprint").alias("near"))  # at most 65, one for each flip
               .where(F.size("near") > 1)
               .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))
    return pairs.unionByName(crowded)


def near_duplicate_groups(documents: DataFrame, *, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the least ``doc_id`` reachable through fingerprints that
    differ in at most ``distance`` bits. Texts without words share fingerprint 0 and
    are linked like others. A row without ``doc_id`` gets the component of its
    fingerprint, or null if no row with an id has that fingerprint; it links nothing.
    Repeated rows are returned as often as they come. Other columns are ignored.
    """
    rows = stored(fingerprints(documents, shingle=shingle), "fingerprints")
    distinct = stored(dealt(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                            rows.count()), "classes")
    links = fingerprint_links(distinct, distance=distance)
    name = lambda side: distinct.select(F.col("fingerprint").alias(side), F.col("first").alias(f"{side}_id"))
    tied = connected_components(links.join(name("a"), "a").join(name("b"), "b")
                                .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    groups = (distinct.join(tied, distinct["first"] == tied["node"], "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return rows.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(documents: DataFrame, *, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    All columns are kept. Documents without an id stay, since no group can name them.
    """
    groups = near_duplicate_groups(documents, shingle=shingle, distance=distance)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)
