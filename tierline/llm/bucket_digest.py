"""Fingerprints that tell how alike two documents are: quartile digests of byte triplets.

The triplets of a text are hashed and counted in buckets. The digest says in which
quarter of the counts each bucket lies, with two bits, and how long the text is. Texts
that share passages have many buckets in the same quarter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.batches import slices, starts_of

#: Distances between the three bytes of a triplet. Bytes apart depend on the wording, while
#: neighbours mostly show the language.
APART = (3, 6)
BUCKETS = 512
#: Steps of the length code for each doubling of the length.
LENGTH_STEPS = 8
#: Share of the likeness lost for each doubling of the length, and how many doublings count.
LENGTH_WEIGHT, MOST_DOUBLINGS = 0.1, 4


def digests(texts: pa.Array, buckets: int = BUCKETS) -> np.ndarray:
    """A row of bytes for each text: the code of its length, then four buckets to a byte."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    size = np.diff(offsets)
    counts = np.maximum(size - APART[1], 0)
    begins = np.arange(counts.sum()) + np.repeat(offsets[:-1] - offsets[0] - starts_of(counts)[:-1], counts)
    triplets = data[begins] | data[begins + APART[0]] << np.uint32(8) | data[begins + APART[1]] << np.uint32(16)
    bits = buckets.bit_length() - 1
    hashed = (triplets.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    owner = np.repeat(np.arange(len(size), dtype=np.int64) << bits, counts)
    table = np.bincount(owner + hashed.astype(np.int64), minlength=len(size) << bits).reshape(len(size), buckets)
    quartiles = np.sort(table, 1)[:, [buckets // 4, buckets // 2, 3 * buckets // 4]]
    codes = sum((table > quartiles[:, [q]]).astype(np.uint8) for q in range(3))
    packed = codes[:, 0::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    return np.column_stack((np.round(LENGTH_STEPS * np.log2(size + 1)).astype(np.uint8), packed))


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of the digests in the rows of ``a`` and ``b``, from 0 to 1.

    The codes' total difference is divided by the difference to be expected if the codes
    of both digests stood in random order, and the length adds its part. The sum counts
    up to 1. So unlike texts of any length have a likeness near 0, equal ones have 1.
    """
    codes = [np.stack([digest[:, 1:] >> shift & 3 for shift in (0, 2, 4, 6)], 2).reshape(len(digest), -1).astype(np.int16)
             for digest in (a, b)]
    difference = np.abs(codes[0] - codes[1]).sum(1)
    above = [np.stack([(code >= level).mean(1) for level in (1, 2, 3)], 1) for code in codes]
    expected = (above[0] * (1 - above[1]) + above[1] * (1 - above[0])).sum(1) * codes[0].shape[1]
    doublings = np.abs(a[:, 0].astype(float) - b[:, 0]) / LENGTH_STEPS
    score = np.where(difference == 0, 0, difference / np.maximum(expected, 1e-9)) + LENGTH_WEIGHT * np.minimum(doublings, MOST_DOUBLINGS)
    return 1 - np.minimum(score, 1)


def _rows_of(digest: pa.Array) -> np.ndarray:
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(digest)], pa.int32()), digest.cast(pa.binary())), b"")[0]
    return np.frombuffer(whole.as_py(), np.uint8).reshape(len(digest), -1)


def fingerprint(text: Column, buckets: int = BUCKETS) -> Column:
    """Digest of a text as binary; equal texts have equal digests, and null counts as empty.

    ``buckets`` is a power of two. A text of fewer than seven bytes has no triplets, so only
    its length tells it from others.
    """
    if buckets < 4 or buckets & (buckets - 1):
        raise ValueError("the number of buckets is a power of two, at least 4")

    @F.arrow_udf("binary")
    def make(texts: pa.Array) -> pa.Array:
        found = [digests(part.column("text"), buckets) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.array([row.tobytes() for part in found for row in part], pa.binary())
    return make(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints with equally many buckets, 0 to 1; null if either is null."""
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        both = pc.and_(pc.is_valid(left), pc.is_valid(right))
        found = np.full(len(left), np.nan)
        if pc.any(both).as_py():
            found[np.asarray(both)] = likeness_of(_rows_of(left.filter(both)), _rows_of(right.filter(both)))
        return pa.array(found, mask=~np.asarray(both))
    return compare(a, b)
