"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block
by link density, length and stop-word density; short blocks, and blocks with few stop
words, stay open. The second pass gives open blocks the label of their nearest
decided neighbours, so that a short line inside an article stays with it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierline.llm.batches import map_slices

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have in is it not of on or that the this to was were which with you
aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nicht sich sie
sind und von war wie zu
au aux avec ce cette dans de des du elle en est et il la le les leur mais ne nous ou par pas plus pour que qui
se son sur un une vous
al como con del el ella ellos era esta este ha las lo los más muy no para pero por se si sin su sus una y
""".split())

#: Elements whose whole content is never article text.
RAW = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|title|head"
SKIP = frozenset("nav footer aside form button dialog menu label".split())
BLOCK = frozenset("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead
tr ul""".split())
#: Words in a class, id or role that mark menus, adverts, notices, forms and comments.
NAMED = r"""(?:ads?|adverts?|advertisements?|adsense|adbox|banner|breadcrumbs?|captcha|comments?|commentlist|
    complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|
    popup|promo|promoted|promotion|related|replies|respond|search|share|sharing|sidebar|signup|skip-link|social|sponsored|
    sponsor|subscribe|toolbar|widget|hidden)"""
MARKS = re.compile(rf"(?:^|[^a-z]){NAMED}(?:$|[^a-z])", re.VERBOSE)
WHOLE_MARKS = re.compile(rf"(?:^|\s){NAMED}(?:$|\s)", re.VERBOSE)
#: Elements of running text. Inside an article only a whole name, not a part of one, makes them extras.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption span em strong b i a".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""",
                    re.VERBOSE | re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")


def _is_extra(tag: str, rest: str, in_article: bool) -> bool:
    """Whether an element stands outside the article by its tag or its names."""
    if tag in SKIP or (tag == "header" and not in_article):
        return True
    if not rest or tag in ("html", "body", "article", "main") and not HIDDEN.search(rest):
        return tag == "article" and any(MARKS.search("".join(m).lower()) for m in NAMES.findall(rest))
    marks = WHOLE_MARKS if in_article and tag in TEXT else MARKS
    return bool(HIDDEN.search(rest)) or any(marks.search("".join(m).lower()) for m in NAMES.findall(rest))


def closing_marks(marks: list[re.Match]) -> list[int]:
    """For each opening tag the number of the tag that closes it; -1 if an outer element ends first."""
    ends, tags, opened, count = [-1] * len(marks), [(mark["tag"] or "").lower() for mark in marks], [], Counter()
    for at, (mark, tag) in enumerate(zip(marks, tags)):
        if not tag or tag in VOID or mark["rest"].endswith("/"):
            continue
        if not mark["close"]:
            opened.append(at)
            count[tag] += 1
        elif count[tag]:
            while tags[inner := opened.pop()] != tag:
                count[tags[inner]] -= 1
            count[tag] -= 1
            ends[inner] = at
    return ends


def page_blocks(source: str) -> list[tuple[str, float, bool]]:
    """Text, link density and 'inside an article element' of each block in order.

    Comments, scripts and elements outside the article by tag or name are left out
    with all they hold. If such an element is never closed, only its text up to the next
    block is, since what follows may be the article.
    """
    marks = list(MARKUP.finditer(source))
    ends = closing_marks(marks)
    blocks: list[tuple[str, float, bool]] = []
    pieces: list[str] = []
    linked = article = link = 0
    dropping = False

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text)), article > 0))
        pieces.clear()
        linked = 0

    at = position = 0
    while at < len(marks):
        mark = marks[at]
        plain = source[position:mark.start()]
        if plain and not dropping:
            pieces.append(plain)
            linked += len(plain.strip()) if link else 0
        position, at = mark.end(), at + 1
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        opens = not mark["close"]
        if tag in BLOCK:
            finish()
            dropping = False
        if opens and tag not in VOID and not mark["rest"].endswith("/") and _is_extra(tag, mark["rest"], article > 0):
            end = ends[at - 1]
            if end >= 0:
                finish()
                position, at = marks[end].end(), end + 1
                continue
            dropping = tag in BLOCK
        if tag in ("article", "main"):
            article = max(0, article + (1 if opens else -1))
        elif tag == "a":
            link = int(opens)
    if not dropping:
        pieces.append(source[position:])
    finish()
    return blocks


def first_pass(text: str, link_density: float, in_article: bool) -> bool | None:
    """True for article text, False for extras, None for a block left open.

    Links make a block an extra, but inside an article element only its neighbours can.
    """
    if link_density > 0.5:
        return None if in_article else False
    words = LETTERS.findall(text.lower())
    density = sum(map(STOP_WORDS.__contains__, words)) / len(words) if words else 0.0
    if len(text) < 70 or density < 0.1:
        return None
    return True


def main_text(source: str | None) -> str:
    """The article text of a page: its blocks in order, joined by one space."""
    if not source:
        return ""
    blocks = page_blocks(source)
    if any(inside for _, _, inside in blocks):
        blocks = [block for block in blocks if block[2]]
    labels = [first_pass(*block) for block in blocks]
    before: list[bool | None] = []
    after: list[bool | None] = []
    for known, order in ((before, labels), (after, labels[::-1])):
        last = None
        for label in order:
            last = label if label is not None else last
            known.append(last)
    after.reverse()
    # An open block is dropped only if no decided neighbour on either side is article text.
    return " ".join(text for (text, _, _), label, a, b in zip(blocks, labels, before, after)
                    if label or label is None and (a or b or a is b is None))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``text`` is the article from the whole ``html``, with character references
    decoded and white space reduced to single spaces; null and empty pages give an
    empty text. Repeated rows are handled one by one; other columns are ignored.
    """
    def make():
        def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = pa.array([main_text(source) for source in batch.column("html").to_pylist()], pa.string())
            return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts,
                                               pc.utf8_length(texts).cast(pa.int64())], ["page_id", "url", "text", "n_chars"])
        return extract

    return map_slices(pages.select("page_id", "url", "html"), "html", make,
                      "page_id long, url string, text string, n_chars long")
