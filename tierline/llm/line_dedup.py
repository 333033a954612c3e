"""Repeated and nearly repeated lines, removed from all documents but one.

Equal lines are found by hash. For lines that differ a little, edits of words are counted.
A line is cut into more runs of neighbouring words than it may have edits, so every shorter
line that is alike holds at least one of the runs unchanged. Only lines that share a run are
compared. A line may leave out its most frequent runs as long as more are left than edits
are allowed; most lines then need no comparison at all. Of every connected group of lines the
first occurrence stays. Everything runs as DataFrame operations.

Fingerprints don't serve as blocks here: SimHash of lines with an edit similarity of 0.8
differs in up to 11 of 64 bits, and twelve segments of five bits would put all lines in few blocks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.components import connected_components, stored
from tierline.operators.prefilter import MOST_VALUES, likely_in
from tierline.operators.projection import with_columns_once

#: Longest run of words that is looked up.
LONGEST_RUN = 8
#: In runs that more lines share than this, lines are compared with one of them first.
CROWDED = 64


def normalised(line: Column) -> Column:
    """A line in lower case without spaces around it."""
    return F.lower(F.trim(line))


def _by_character(line: Column, similarity: float) -> Column:
    """Whether edits of characters count: in lines with few spaces, or too few words for an edit."""
    words = F.size(F.split(line, " "))
    return (words * 12 < F.length(line)) | (words * (1 - similarity) + 1e-9 < 1)


def run_sizes(similarity: float) -> tuple[list[int], list[list[int]]]:
    """Words in a run of a line of n words, and in the runs of all alike lines of n words or more.

    Both lists go up to the n from which on the sizes stay the same.
    """
    share = 1 - similarity
    longest = max(1, min(LONGEST_RUN, math.ceil(1 / share - 1e-9) - 1)) if share > 1e-9 else LONGEST_RUN
    own = lambda n: max(1, min(longest, n // (math.floor(n * share + 1e-9) + 1)))
    steady = math.ceil(longest / max(1 - share * longest, 1e-3)) + 1
    return [own(n) for n in range(steady + 1)], [sorted({own(m) for m in range(n, int(n / similarity + 1e-9) + 1)}) for n in range(steady + 1)]


def _runs(lines: DataFrame, similarity: float, between: bool) -> DataFrame:
    """Hashes (``key``) of runs of every ``line`` of ``n`` words.

    These are the runs that a line is cut into, with their ``place``, or, if ``between``, all
    others that an alike line may be cut into, with a place of -1.
    """
    own, heard = run_sizes(similarity)
    text = F.col("line_text")
    units = F.when(_by_character(text, similarity), F.split(text, "")).otherwise(F.split(text, " "))
    hashed = with_columns_once(lines.select("line", "line_text"), {"units": F.transform(units, lambda unit: F.xxhash64(unit))})
    at = F.least(F.size("units"), F.lit(len(own) - 1))
    hashed = hashed.select("line", "units", F.size("units").alias("n"), F.get(F.lit(own), at).alias("own"), at.alias("at"))
    size, step = (F.col("size"), F.lit(1)) if between else (F.col("own"), F.col("own"))
    if between:
        hashed = hashed.select("line", "units", "n", "own", F.explode(F.get(F.array(*map(F.lit, heard)), F.col("at"))).alias("size"))
    starts = F.sequence(F.lit(0), F.col("n") - size, step)
    run = lambda count: F.transform(starts, lambda start: F.xxhash64(*[F.get("units", start + at) for at in range(count)]))
    keys = reduce(lambda rest, count: F.when(size == count, run(count)).otherwise(rest), range(2, max(own) + 1), run(1))
    found = hashed.select(*[name for name in hashed.columns if name != "units"], F.posexplode(keys).alias("place", "key"))
    if between:
        found = found.where("size <> own or place % own <> 0").withColumn("place", F.lit(-1))
    return found.select("key", "line", "n", "place")


def _lines(documents: DataFrame, least_length: int) -> DataFrame:
    """Lines of the documents with their hash, those of fewer characters left out."""
    return (documents.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line_text"))
            .select("doc_id", "position", normalised(F.col("line_text")).alias("line_text"))
            .where(F.length("line_text") >= least_length).withColumn("line", F.xxhash64("line_text")))


def word_codes(line: Column, similarity: float) -> Column:
    """A line with one character for each word, so that edits of words can be counted; lines of few words as they are.

    Words get one of 20,000 characters by their hash.
    """
    words = F.split(line, " ")
    codes = F.array_join(F.transform(words, lambda word: F.hex(F.pmod(F.hash(word), F.lit(20_000)) + 0x4E00)), "")
    return F.when(_by_character(line, similarity), line).otherwise(F.decode(F.unhex(codes), "UTF-16BE"))


def _sides(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Pairs with ``column`` of both lines as ``text_a`` and ``text_b``."""
    text = lambda side: texts.select(F.col("line").alias(side), F.col(column).alias(f"text_{side}"))
    return pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b")


def _most_edits(share: float) -> Column:
    return F.floor(F.greatest(F.length("text_a"), F.length("text_b")) * share + 1e-9).cast("int")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines ``a`` and ``b`` whose edit similarity is high enough, in words or in characters.

    Edits of words are counted first, which is much less work. Only pairs that miss the mark
    by up to half are compared character by character.
    """
    coded = (_sides(pairs, texts, "codes").withColumns({"edits": _most_edits(1 - similarity), "most": _most_edits(1.5 * (1 - similarity))})
             .where(F.abs(F.length("text_a") - F.length("text_b")) <= F.col("most")))
    by_word = stored(coded.select("a", "b", "edits", F.expr("levenshtein(text_a, text_b, most)").alias("found")).where("found >= 0")
                     .select("a", "b", (F.col("found") <= F.col("edits")).alias("alike")), "word-edits")
    open_pairs = (_sides(by_word.where("not alike"), texts, "line_text").withColumn("edits", _most_edits(1 - similarity))
                  .where(F.abs(F.length("text_a") - F.length("text_b")) <= F.col("edits")))
    # The cost grows with the limit: small limits are tried first.
    close = [f"levenshtein(text_a, text_b, {limit}) >= 0" for limit in ("least(edits, 40)", "edits")]
    close = _without_common_ends(open_pairs).where(" or ".join(close)).select("a", "b")
    return by_word.where("alike").select("a", "b").unionByName(close)


def _without_common_ends(pairs: DataFrame) -> DataFrame:
    """Cut an equal beginning and an equal end off ``text_a`` and ``text_b``.

    This leaves their edit distance as it is. Beginnings and ends of a half, a quarter
    and an eighth of the shorter text are tried.
    """
    for end in (F.left, F.right):
        size = F.least(F.length("text_a"), F.length("text_b"))
        same = F.lit(0)
        for share in (8, 4, 2):
            part = F.floor(size / share).cast("int")
            same = F.when(end("text_a", part) == end("text_b", part), part).otherwise(same)
        pairs = with_columns_once(pairs, {"same": same})
        rest = lambda text: (F.right if end is F.left else F.left)(F.col(text), F.length(text) - F.col("same"))
        pairs = with_columns_once(pairs, {"rest_a": rest("text_a"), "rest_b": rest("text_b")}).select(
            "a", "b", "edits", F.col("rest_a").alias("text_a"), F.col("rest_b").alias("text_b"))
    return pairs


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` that are alike, without pairs that others link already.

    First each line is compared with its least partner only. Pairs of lines that are linked
    to the same partner need no comparison.
    """
    least = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    first = stored(_alike(least, texts, similarity), "line-links")
    root = lambda side: first.select(F.col("b").alias(side), F.col("a").alias(f"root_{side}"))
    further = (pairs.join(least, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
               .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")))
    return stored(first.unionByName(_alike(further, texts, similarity)), "line-links")


def shared_runs(documents: DataFrame, least_length: int, similarity: float) -> DataFrame:
    """Runs (``key``, ``line``, ``n``, ``place``) that stand in two lines or more, and in how many (``lines``)."""
    lines = _lines(documents, least_length)
    own = _runs(lines, similarity, between=False)
    between = likely_in(_runs(lines, similarity, between=True), "key", own.select("key"), MOST_VALUES)
    same = Window.partitionBy("key")
    shared = (own.unionByName(between)
              .withColumns({"least": F.min("line").over(same), "most": F.max("line").over(same)})
              .where("least <> most").select("key", "line", "n", "place").distinct())
    return stored(shared.withColumn("lines", F.count("*").over(same)), "line-runs")


def _partners(runs: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines from ``runs`` and ``others`` that share a run, the second no longer than the first."""
    left = runs.select("key", "sizes", F.col("line").alias("x"), F.col("n").alias("nx"), F.col("group").alias("gx"))
    right = others.select("key", "sizes", F.col("line").alias("y"), F.col("n").alias("ny"), F.col("group").alias("gy"))
    fits = (F.col("ny") <= F.col("nx")) & (F.col("ny") >= F.col("nx") - F.floor(F.col("nx") * (1 - similarity) + 1e-9))
    return (left.join(right, ["key", "sizes"]).where(fits & (F.col("x") != F.col("y")) & (F.col("gx") != F.col("gy")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))


def similar_lines(documents: DataFrame, least_length: int, similarity: float) -> DataFrame:
    """Link distinct lines whose texts are alike; linked groups are complete, though not every pair.

    Lines that share a run with few others are compared with all of them. Those of a crowded
    run are first compared with one line of it; after that, only lines that are not in one
    group with it are compared with all others.
    """
    shared = shared_runs(documents, least_length, similarity)
    own, _ = run_sizes(similarity)
    cut = F.floor(F.col("n") / F.get(F.lit(own), F.least("n", F.lit(len(own) - 1))))
    spare = cut - F.floor(F.col("n") * (1 - similarity) + 1e-9) - 1
    # The most frequent runs are left out, as long as more runs are left than edits are allowed.
    rank = F.row_number().over(Window.partitionBy("line").orderBy(F.desc("lines"), "key", "place"))
    needed = shared.where("place >= 0").withColumn("rank", rank).where(F.col("rank") > spare)
    # Lines of a crowded run are kept apart by length; the shorter line of a pair is at most one class below.
    length = F.floor(F.log("n") / math.log(1 / similarity) + 1e-9).cast("int") if similarity < 1 else F.col("n")
    crowded = F.col("lines") > CROWDED
    runs = stored(needed.select("key", "line", "n", F.when(crowded, length).otherwise(-1).alias("sizes")).distinct(), "needed-runs")
    sizes = F.when(crowded, F.array(length, length + 1)).otherwise(F.array(F.lit(-1)))
    others = stored(shared.select("key", "line", "n", F.explode(sizes).alias("sizes")).distinct()
                    .join(runs.select("key", "sizes").distinct(), ["key", "sizes"], "left_semi"), "other-runs")

    alone = lambda rows: rows.where("sizes < 0").withColumn("group", F.col("line"))
    first = runs.where("sizes >= 0").groupBy("key", "sizes").agg(F.min("line").alias("first"))
    led = (others.join(first, ["key", "sizes"]).where("line <> first")
           .select(F.least("line", "first").alias("a"), F.greatest("line", "first").alias("b")))
    pairs = stored(_partners(alone(runs), alone(others), similarity).unionByName(led).distinct(), "line-pairs")
    links = _links(pairs, _texts(documents, pairs, least_length, similarity), similarity)
    if first.isEmpty():
        return links
    groups = connected_components(links)
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    placed = lambda rows: (rows.where("sizes >= 0").join(first, ["key", "sizes"]).join(group("line"), "line", "left").join(group("first"), "first", "left")
                           .select("key", "sizes", "line", "n", F.coalesce("line_group", "line").alias("group"),
                                   (F.coalesce("line_group", "line") == F.coalesce("first_group", "first")).alias("led")))
    runs, others = stored(placed(runs), "needed-runs"), stored(placed(others), "other-runs")
    rest = stored(_partners(runs.where("not led"), others, similarity)
                  .unionByName(_partners(runs.where("led"), others.where("not led"), similarity)).distinct(), "line-pairs")
    return links.unionByName(_links(rest, _texts(documents, rest, least_length, similarity), similarity))


def _texts(documents: DataFrame, pairs: DataFrame, least_length: int, similarity: float) -> DataFrame:
    """``line_text`` and word ``codes`` of every line in ``pairs``."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "wanted-lines")
    # An inner join, since a semi-join would be moved before the filter.
    lines = likely_in(_lines(documents, least_length), "line", wanted).join(wanted, "line")
    return stored(lines.groupBy("line").agg(F.min("line_text").alias("line_text"))
                  .withColumn("codes", word_codes(F.col("line_text"), similarity)), "lines")


def repeated_lines(documents: DataFrame, *, least_length: int = 25, similarity: float = 0.8) -> DataFrame:
    """Return ``doc_id`` and ``positions`` of the lines to remove, for documents that have any."""
    rows = stored(_lines(documents, least_length).select("doc_id", "position", "line"), "line-hashes")
    classes = stored(rows.groupBy("line").agg(F.min(F.struct("doc_id", "position")).alias("first"), F.count("*").alias("n")), "line-classes")
    groups = connected_components(similar_lines(documents, least_length, similarity))
    joined = classes.select("line", "first", "n").join(groups, classes["line"] == groups["node"], "left")
    kept = joined.where("component is not null").groupBy("component").agg(F.min("first").alias("kept"))
    stays = stored(joined.where("component is not null").join(kept, "component").select("line", "kept")
                   .unionByName(joined.where("component is null and n > 1").select("line", F.col("first").alias("kept"))), "kept-lines")
    repeats = likely_in(rows.select("doc_id", "position", "line"), "line", stays.select("line"))
    return (repeats.join(stays, "line").where(F.struct("doc_id", "position") != F.col("kept"))
            .groupBy("doc_id").agg(F.collect_set("position").alias("positions")))


def drop_repeated_lines(documents: DataFrame, *, least_length: int = 25, similarity: float = 0.8) -> DataFrame:
    """Remove lines that occur earlier, in the same or another document.

    Lines count as one if their normalised texts are equal or linked, directly or
    through others, by an edit similarity of ``similarity`` or more. The occurrence
    with the least ``doc_id`` and position stays. Lines of fewer than ``least_length``
    characters are never removed. All rows and columns are kept; a document whose lines
    all occur earlier keeps an empty text. Null texts, and rows without ``doc_id``, stay
    as they are. Rows that repeat a ``doc_id`` are edited alike.
    """
    extra = "removed_lines"
    while extra in documents.columns:
        extra += "_"
    removed = stored(repeated_lines(documents, least_length=least_length, similarity=similarity).withColumnRenamed("positions", extra), "removed-lines")
    joined = with_columns_once(documents.join(removed, "doc_id", "left"), {f"{extra}_all": F.split("text", "\n")})
    lines = F.col(f"{extra}_all")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(extra))
    text = F.when(F.col(extra).isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n"))
    return joined.select(*[text.alias(name) if name == "text" else F.col(name) for name in documents.columns])
