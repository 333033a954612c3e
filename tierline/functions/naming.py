"""Dataset names derived from endpoint URLs and object paths, and layer paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cut_before_last(piece: Column, sep: str) -> Column:
    """Text before the last ``sep``; without one, the text minus its last character.

    The second rule mirrors slicing at ``rfind(sep) == -1``, so ``posts`` becomes
    ``post`` and an empty piece stays empty.
    """
    before = F.regexp_extract(piece, r"(?s)^(.*)" + "\\" + sep, 1)
    minus_last = piece.substr(F.lit(1), F.greatest(F.length(piece) - 1, F.lit(0)))
    return F.when(F.instr(piece, sep) > 0, before).otherwise(minus_last)


def dataset_from_url(url: Column | str) -> Column:
    """Dataset name of an endpoint URL.

    Split on ``/``, take the second-to-last piece and keep the text before its
    last ``_``; a piece without ``_`` loses its last character.  Fewer than two
    pieces give ``''``.  Nothing is trimmed and case is kept.
    """
    url = F.col(url) if isinstance(url, str) else url
    parts = F.split(url, "/", -1)
    piece = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    return F.when(url.isNull(), F.lit(None)).otherwise(
        F.coalesce(_cut_before_last(piece, "_"), F.lit("")))


def base_name(key: Column | str) -> Column:
    """Text after the last ``/`` of a path (all of it when there is none)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring_index(key, "/", -1)


def dataset_from_path(path: Column | str) -> Column:
    """Dataset name of an object path: the last segment cut before its last dot.

    Without a dot the segment loses its last character (``b/postsjson`` gives
    ``postsjso``); ``b/.json`` gives ``''``.
    """
    return _cut_before_last(base_name(path), ".")


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming whitespace (Unicode-aware)."""
    return text.rlike(r"(?U)^\s*$")


def layer_path(prefix: str, name: Column, extension: str) -> Column:
    """``<prefix>/<name>/<name>.<extension>``, the per-dataset object layout."""
    return F.format_string(f"{prefix.rstrip('/')}/%s/%s.{extension}", name, name)
