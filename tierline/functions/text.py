"""Text clean-up and list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unescape_amp(text: Column | str) -> Column:
    """Replace each exact, case-sensitive ``&amp;`` by ``&`` in one left-to-right pass.

    ``&amp;amp;`` becomes ``&amp;``; ``&AMP;``, ``&lt;`` and other entities stay.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def split_list(text: Column | str, sep: str = ",") -> Column:
    """Split a delimited list without trimming; a trailing separator yields ''."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)
