"""Fill-in-the-middle texts: the middle of a text moves to its end.

A model trained on such texts learns to write what fits between two given parts.
Each text is cut at two places that depend on its id alone, so a repeated run cuts it
alike. The pieces follow marks for prefix, suffix and middle, in this order or with the
suffix first. Some texts stay plain.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import slices, starts_of

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Units that a text can be cut between.
UNITS = ("character", "word", "line")
#: Bytes of text cut at once; the lists of their units take some fifty times as much.
PART_BYTES = 1 << 20


def units_of(texts: pa.Array, unit: str = "character") -> pa.ListArray:
    """The units of each text, which joined give the text again.

    A word comes with the blanks before the next one, a line with its line break. The
    units are views of the texts' own bytes.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    if unit == "character":
        begins = (data & 0xC0) != 0x80
    elif unit == "word":
        blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        begins = ~blank & np.concatenate((blank[:1], blank[:-1]))
    elif unit == "line":
        begins = np.concatenate((np.zeros(min(1, len(data)), bool), data[:-1] == 0x0A))
    else:
        raise ValueError(f"units are {', '.join(UNITS)}, not {unit!r}")
    begins[edges[:-1][np.diff(edges) > 0]] = True
    at = np.flatnonzero(begins)
    units = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, edges).astype(np.int32)), units)


def rearranged(batch: pa.RecordBatch, unit: str, marks: tuple[str, str, str]) -> pa.StructArray:
    """Cut ``text`` of every row and join its pieces anew.

    ``cut_a`` and ``cut_b`` choose the places: their remainders by the number of units
    plus one. ``suffix_first`` chooses the order.
    """
    lists = units_of(batch.column("text"), unit)
    units, owner, count = lists.flatten(), pc.list_parent_indices(lists), pc.list_value_length(lists).cast(pa.int64())
    places = [np.asarray(batch.column(cut)) % (np.asarray(count) + 1) for cut in ("cut_a", "cut_b")]
    first, second = pa.array(np.minimum(*places)), pa.array(np.maximum(*places))
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pa.array(starts_of(np.asarray(count))[:-1]).take(owner))
    in_prefix, in_suffix = pc.less(ordinal, first.take(owner)), pc.greater_equal(ordinal, second.take(owner))
    pieces = []
    for role in (in_prefix, in_suffix, pc.invert(pc.or_(in_prefix, in_suffix))):
        sizes = np.bincount(np.asarray(owner.filter(role)), minlength=len(lists))
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(starts_of(sizes).astype(np.int32)), units.filter(role)), ""))
    prefix, suffix, middle = [pc.binary_join_element_wise(mark, piece, "") for mark, piece in zip(marks, pieces)]
    output = pc.if_else(batch.column("suffix_first"), pc.binary_join_element_wise(suffix, prefix, middle, ""),
                        pc.binary_join_element_wise(prefix, suffix, middle, ""))
    return pa.StructArray.from_arrays([output, count, first, pc.subtract(second, first)], ["output", "n", "prefix", "middle"])


def fill_in_middle(documents: DataFrame, *, salt: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = "character", marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Return ``doc_id``, ``n``, ``form``, ``prefix_units``, ``middle_units`` and ``output``.

    ``n`` counts the units of the text. ``form`` is 'psm' (prefix, suffix, middle), 'spm'
    (suffix first) or 'plain'. A text stays plain if it is empty, holds one of the marks
    or is one of ``plain_percent`` in a hundred; the two numbers of units are null then.
    The choices follow from the SHA-256 of ``salt``, a colon and the ``doc_id``, so rows
    that repeat an id with the same text give the same output. A null text counts as
    empty, a null id as an empty one. Other columns are ignored.
    """
    @F.arrow_udf("output string, n long, prefix long, middle long")
    def cut(text: pa.Array, cut_a: pa.Array, cut_b: pa.Array, suffix_first: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, cut_a, cut_b, suffix_first], ["text", "cut_a", "cut_b", "suffix_first"])
        parts = [rearranged(part, unit, marks) for part in slices(batch, "text", PART_BYTES)]
        return pa.concat_arrays(parts) if parts else rearranged(batch, unit, marks)

    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda group: F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")
    text, has_mark = F.coalesce("text", F.lit("")), F.lit(False)
    for mark in marks:
        has_mark = has_mark | text.contains(mark)
    form = (F.when((text == "") | has_mark | (number(2) % 100 >= 100 - plain_percent), "plain")
            .when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = documents.select("doc_id", text.alias("text"), form.alias("form"), number(0).alias("cut_a"), number(1).alias("cut_b"))
    moved = F.col("form") != "plain"
    return (rows.withColumn("cut", cut("text", "cut_a", "cut_b", F.col("form") == "spm"))
            .select("doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix")).alias("prefix_units"),
                    F.when(moved, F.col("cut.middle")).alias("middle_units"),
                    F.when(moved, F.col("cut.output")).otherwise(F.col("text")).alias("output")))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from.

    This is exact, since no text that holds a mark is rearranged.
    """
    pieces = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    joined = lambda *order: F.concat(*[F.get(pieces, F.lit(at)) for at in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
