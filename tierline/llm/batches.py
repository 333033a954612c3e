"""Helpers for operators that read texts as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_slices(df: DataFrame, column: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply a batch function to every row of ``df``.

    ``make`` runs once in each task and returns the function, so that models and
    encoders are built once and not shipped with every batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = None
        for batch in batches:
            apply = apply or make()
            for part in slices(batch, column):
                result = apply(part)
                if result is not None and result.num_rows:
                    yield result

    return df.mapInArrow(run, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of each text: runs of characters other than space and \\t to \\r.

    Returns the distinct words, the index into them of every word in reading
    order, and the number of words of each text (0 for null).
    """
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[\x09-\x0D]", " ")
    lists = pc.split_pattern(spaced, " ")
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    words = flat.filter(pa.array(full)).dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return words.dictionary, codes, np.bincount(owner[full], minlength=len(texts))


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offset of each group's first element, with the total at the end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of the given lengths; 0 for an empty group."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.float64),
                            np.cumsum(values, axis=0, dtype=np.float64)))
    edges = starts_of(counts)
    return total[edges[1:]] - total[edges[:-1]]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: a polynomial over its bytes, then mixed.

    The terms of all strings are computed at once with the powers of an odd base,
    and each string's sum is divided by the power at which the string begins.
    """
    strings = strings.cast(pa.string())
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    if not len(strings) or offsets[0] == offsets[-1]:
        return np.zeros(len(strings), np.uint64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(data), base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)))
    value = (total[offsets[1:]] - total[offsets[:-1]]) * inverse[offsets[:-1]]
    value = (value ^ (value >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return value ^ (value >> np.uint64(32))


def join_strings(strings: pa.Array) -> bytes:
    """All strings as one UTF-8 text, with a space between them."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(strings)], pa.int32()), strings.cast(pa.string()))
    return pc.binary_join(whole, " ")[0].as_buffer().to_pybytes()
