"""Secrets in texts: fixed patterns, and random strings found by token efficiency.

A subword vocabulary packs ordinary text into few tokens. A random string is not in
the vocabulary, so it falls into many short tokens: its characters per token are
few. Digests and identifiers look alike but hold no secret, and are left out.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tierline.llm.batches import map_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
#: Every hex run of 24 characters or more and every random string lies in such a run.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Hex digests of the usual lengths, identifiers in the 8-4-4-4-12 form, and names
#: made of words or numbers joined by one of the marks _ - /.
KNOWN = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
                   r"|=*/?(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[_/-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[/=-]*")
KINDS = ("assign", "access", "hex", "random")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level encoding from a file of ``<base64 token> <rank>`` lines."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns match, leftmost first per kind."""
    spans, lowered = [], text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return spans


def secret_spans(text: str, encoding: tiktoken.Encoding, most_per_token: float) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in ``text``, in order of start and kind."""
    spans, runs = pattern_spans(text), list(RUN.finditer(text))
    for run in runs:
        spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text, run.start(), run.end())]
    taken = list(spans)
    for run in runs:
        value = run[0]
        mixed = any(c.isdigit() for c in value) + any(c.islower() for c in value) + any(c.isupper() for c in value)
        if (mixed > 1 and not KNOWN.fullmatch(value)
                and all(run.end() <= start or end <= run.start() for start, end, _ in taken)
                and len(value) <= most_per_token * len(encoding.encode_ordinary(value))):
            spans.append((run.start(), run.end(), "random"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(documents: DataFrame, *, vocabulary: str | None = None, most_per_token: float = 2.2) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row of ``documents``.

    ``secrets`` lists each secret with its kind and its start and end in code
    points. Kinds: ``assign`` (a password or key given a value), ``access`` (an
    access key id), ``hex`` (24 or more hex digits) and ``random`` (20 or more
    characters with at most ``most_per_token`` characters per token, outside the
    other kinds). Null and empty texts have none. ``vocabulary`` is the path of a
    rank file on every machine, by default one in TOKENIZER_DIR.
    """
    def make():
        encoding = load_encoding(vocabulary or vocabulary_path())

        def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"kind": kind, "start": start, "end": end} for start, end, kind in
                      secret_spans(text, encoding, most_per_token)] if text else []
                     for text in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])
        return scan

    return map_slices(documents.select("doc_id", "text"), "text", make,
                      "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")
