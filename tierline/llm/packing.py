"""Training sequences of several lengths, packed by variable-capacity best fit.

Documents are cut into pieces no longer than the longest sequence. The longest
pieces are placed first, each into the open sequence that it fills best. If none
has room, a sequence is opened in the length that costs least for each token it
can be expected to hold. Long sequences cost more for each token, since attention grows
with the square of the length; short ones can leave room that nothing fits. At the end each
sequence shrinks to the least length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import join_strings, map_slices, sum_by_group
from tierline.llm.components import stored
from tierline.llm.secret_scan import load_encoding, vocabulary_path

PACKED = "sequence_id long, capacity int, position int, doc_id long, piece int, first_token long, tokens int"


def _tokens_of_parts(parts: pa.Array, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each part with a space before it, all encoded in one call.

    ``sizes`` holds the bytes of every token; a token belongs to the part it begins in.
    """
    tokens = encoding.encode_to_numpy(" " + join_strings(parts).decode(), disallowed_special=())
    begins = np.cumsum(sizes[tokens]) - sizes[tokens]
    ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    return np.diff(np.searchsorted(begins, ends), prepend=0)


def count_tokens(texts: pa.Array, encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of each text, given the bytes of every token.

    The encoding joins no characters across a single space before a visible character,
    so each distinct part between spaces is encoded once, with the space before it.
    Texts with other white space around such a space are encoded whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, r"^[\s\p{Z}\x0B\x1C-\x1F\x85]|[\s\p{Z}\x0B\x1C-\x1F\x85] | [\s\p{Z}\x0B\x1C-\x1F\x85]|^$| $").to_numpy(zero_copy_only=False)
    totals = np.zeros(len(texts), np.int64)
    simple = texts.filter(pa.array(~whole))
    if len(simple):
        parts = pc.split_pattern(simple, " ")
        lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        each = _tokens_of_parts(coded.dictionary, encoding, sizes)[codes]
        opening = np.cumsum(lengths) - lengths
        each[opening] = [len(encoding.encode_ordinary(part)) for part in coded.dictionary.take(pa.array(codes[opening])).to_pylist()]
        totals[~whole] = sum_by_group(each, lengths).astype(np.int64)
    totals[whole] = [len(encoding.encode_ordinary(text)) for text in texts.filter(pa.array(whole)).to_pylist()]
    return totals


def token_sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes of every token of the encoding."""
    sizes = np.zeros(encoding.max_token_value + 1, np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``tokens``, the text's tokens and one that ends it."""
    def make():
        encoding = load_encoding(vocabulary or vocabulary_path())
        sizes = token_sizes(encoding)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens = count_tokens(batch.column("text"), encoding, sizes) + 1
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens)], ["doc_id", "tokens"])
        return count

    return map_slices(documents.select("doc_id", "text"), "text", make, "doc_id long, tokens long")


def sequence_cost(length: int, overhead: int, attention: float) -> float:
    """Cost of training on a sequence, in tokens: a part for each token, each pair of tokens, and the sequence itself."""
    return length + attention * length ** 2 + overhead


def best_fit(sizes: Sequence[int], capacities: Sequence[int], overhead: int, attention: float = 0.0) -> tuple[list[int], list[int]]:
    """Sequence of each piece, and the length of each sequence.

    ``sizes`` must fall. The length of a new sequence is the one with the least cost for
    each token of the piece and of those pieces still to come that fit beside it.
    """
    capacities = sorted(capacities)
    falling, total = [-size for size in sizes], [0, *accumulate(sizes)]

    def cost_per_token(length: int, at: int) -> tuple[float, int]:
        left = length - sizes[at]
        fitting = total[-1] - total[max(at + 1, bisect_left(falling, -left))]
        return sequence_cost(length, overhead, attention) / (sizes[at] + min(left, fitting)), length

    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if an open sequence has room for exactly r tokens
    placed, used = [], []
    for at, size in enumerate(sizes):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost_per_token(c, at))
            chosen = len(used)
            used.append(0)
        placed.append(chosen)
        used[chosen] += size
        if room > size:
            with_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return placed, [next(c for c in capacities if c >= content) for content in used]


def pack_sequences(documents: DataFrame, *, capacities: Sequence[int] = (1024, 2048, 4096, 8192), overhead: int = 64,
                   attention: float = 1 / 16384, vocabulary: str | None = None, pieces_per_group: int = 20_000) -> DataFrame:
    """Pack the tokens of ``documents`` (``doc_id``, ``text``) into sequences.

    Each row of the result places a piece of a document: ``tokens`` tokens from
    ``first_token`` on stand at ``position`` of the sequence ``sequence_id``, which is
    ``capacity`` long. Every token of every row is placed once; each document ends with
    one separator token, so empty and null texts have a place too. Pieces are dealt at
    random into groups of about ``pieces_per_group`` that are packed apart, so the work
    of a task does not grow with the input. ``overhead`` is the fixed cost of a sequence in
    tokens, and ``attention`` the cost of a pair of tokens. Other columns are ignored.
    """
    longest = max(capacities)
    pieces = stored(token_counts(documents, vocabulary)
                    .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / longest))).alias("piece"))
                    .select("doc_id", F.col("piece").cast("int").alias("piece"), (F.col("piece") * longest).alias("first_token"),
                            F.least(F.lit(longest), F.col("tokens") - F.col("piece") * longest).cast("int").alias("tokens"),
                            F.monotonically_increasing_id().alias("number")), "pieces")
    groups = pieces.count() // pieces_per_group + 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("tokens", "descending"), ("number", "ascending")])
        tokens = group.column("tokens").to_numpy().astype(np.int64)
        placed, lengths = (np.array(values, np.int64) for values in best_fit(tokens.tolist(), capacities, overhead, attention))
        order = np.argsort(placed, kind="stable")
        before = np.cumsum(tokens[order]) - tokens[order]
        position = np.empty(len(tokens), np.int64)
        position[order] = before - before[np.searchsorted(placed[order], placed[order])]
        sequence = (group.column("packing_group").to_numpy() << 32) + placed
        columns = [sequence, lengths[placed].astype(np.int32), position.astype(np.int32)]
        return pa.table([*map(pa.array, columns), *(group.column(name) for name in ("doc_id", "piece", "first_token", "tokens"))],
                        names=["sequence_id", "capacity", "position", "doc_id", "piece", "first_token", "tokens"])

    return (pieces.withColumn("packing_group", F.pmod(F.xxhash64("number"), F.lit(groups)))
            .groupBy("packing_group").applyInArrow(pack, PACKED))
