"""Main text of web pages.

A page is a row of words and tags. Words score by where they stand and tags cost a little, with
weights learned from pages that mark their own main text. One pass finds the run of the row with the
highest sum: the main text. It then grows to the outermost ``article`` or ``main`` element around it, or
on pages without one to the nearest container, and what is known not to be text of the article, such as
adverts or forms inside it, is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import bounded_sample, slices
from tradeflow.sources.tables import read_table

# Elements whose content is never shown as text of the page.
UNSEEN = "script style head title noscript template svg canvas iframe object"
# Elements that hold something other than the article.
BESIDE = "nav header footer aside form menu dialog button select textarea fieldset"
# Words in class and id names that mark the same.
BESIDE_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent discussion disqus footer form header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related replies respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# Words that turn such a name into the state of an element that may hold anything, as in "has-sidebar" or "comments-open".
STATES = "has no with without open closed enabled disabled"
MAIN = "article main"
# Elements that hold the parts of a text, rather than a part of it.
CONTAINERS = "html body div section article main center td"
BLOCKS = (
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
VOID = "area base br col embed hr img input link meta source track wbr"
_BESIDE, _BESIDE_NAMES, _STATES, _MAIN, _CONTAINERS, _BLOCKS, _VOID = (
    frozenset(x.split()) for x in (BESIDE, BESIDE_NAMES, STATES, MAIN, CONTAINERS, BLOCKS, VOID)
)
_RAW = "script|style|noscript|template|svg|canvas|iframe|object|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Element(NamedTuple):
    """An open element: its tag, its number on the page, and where its text belongs."""

    tag: str
    number: int
    place: str


class Piece(NamedTuple):
    """A run of text: the text, its place, the open elements around it and the tags before it."""

    text: str
    place: str
    around: tuple[int, ...]
    block: int
    tags: int


def _named_beside(attributes: str) -> bool:
    """True if a class, id or role says that an element holds something other than the article."""
    for name in "\n".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if not _BESIDE_NAMES.isdisjoint(words) and _STATES.isdisjoint(words):
            return True
    return False


def _place(outer: str, tag: str, named: bool) -> str:
    """What an element's text is: ``beside`` by its tag, ``named`` so by its class alone, ``main`` or ``plain``."""
    if outer == "beside" or (tag == "header" and outer == "main"):  # a header in an article holds the article's title
        return outer
    if tag in _BESIDE:
        return "beside"
    if outer == "named" or named:
        return "named"
    return "main" if tag in _MAIN else outer


def read_pieces(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[Piece], list[str]]:
    """The texts of a page in order, and the tags of its elements by number.

    Unclosed and misplaced tags are tolerated, as browsers do. If a page has no main text but elements
    whose class speaks against them hold a ``main`` element or an article with the page's title, then the
    page is read again with these ``spared``.
    """
    pieces, stack, at, block, tags, elements = [], [Element("", 0, "plain")], 0, 0, 0, [""]
    holders: set[int] = set()

    def text(upto: int) -> None:
        nonlocal tags
        if upto > at:
            top = stack[-1]
            linked = top.place == "plain" and any(e.tag in ("a", "li") for e in stack)
            place = "linked" if linked else "beside" if top.place == "named" else top.place
            pieces.append(Piece(page[at:upto], place, tuple(e.number for e in stack), block, tags))
            tags = 0

    for found in _MARKUP.finditer(page):
        text(found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        tags += 1
        if tag in _BLOCKS:
            block += 1
        elif tag == "br":
            pieces.append(Piece(" ", "beside" if stack[-1].place == "named" else stack[-1].place, (), block, 0))
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in _VOID and not found["more"].endswith("/"):
            if tag in ("p", "li") or tag in _BLOCKS:
                while len(stack) > 1 and stack[-1].tag in ("p", "b", "i", "a", "em", "strong", "span", "u", tag if tag == "li" else "p"):
                    stack.pop()
            number, outer = len(elements), stack[-1].place
            named = number not in spared and tag not in ("html", "body") and _named_beside(found["more"])
            if outer == "named" and not named and (tag == "main" or (tag == "h1" and any(e.tag in _MAIN for e in stack))):
                holders.update(e.number for e in stack if e.place == "named")
            elements.append(tag)
            stack.append(Element(tag, number, _place(outer, tag, named)))
    text(len(page))
    if not holders <= spared and not any(p.place == "main" and p.text.strip() for p in pieces):
        return read_pieces(page, spared | holders)
    return pieces, elements


def word_weights(pages: DataFrame, page: str) -> dict[str, float]:
    """Weights of a word by place, and the cost of a tag, from pages that mark their main text.

    Words of the main text score 1. Words beside it score below 0, the more so the larger the part of
    the pages' other words that stands in such a place. A tag costs a quarter of the number of words a
    tag that lies midway between main text and the rest, one word at most. The counts are summed over
    all pages, so only a few numbers reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                pieces, _ = read_pieces(text or "")
                if any(p.place == "main" for p in pieces):
                    for p in pieces:
                        sums["words", p.place] += len(p.text.split())
                        sums["tags", p.place] += p.tags
        if sums:
            yield pa.RecordBatch.from_pylist([{"kind": k, "place": p, "n": n} for (k, p), n in sums.items()], schema=layout)

    layout = pa.schema([("kind", pa.string()), ("place", pa.string()), ("n", pa.int64())])
    totals = pages.select(page).mapInArrow(count, "kind string, place string, n long").groupBy("kind", "place").agg(F.sum("n").alias("n"))
    sums = Counter({(r.kind, r.place): r.n for r in totals.collect()})
    weights = {"main": 1.0, "plain": 1.0, "linked": -1.0, "beside": -1.0, "tag": 0.5}
    words = sum(n for (kind, _), n in sums.items() if kind == "words")
    main = sums["words", "main"]
    if not 0 < main < words:
        return weights
    for place in ("linked", "beside"):  # the fewer of the other words stand there, the less one says
        weights[place] *= 0.5 + 0.5 * sums["words", place] / (words - main)
    density = lambda place: (sums["words", place] + 1) / (sums["tags", place] + 1)
    return weights | {"tag": min(1.0, math.sqrt(density("main") * density("beside")) / 4)}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of one page: its blocks in page order, one a line; empty if there is none."""
    pieces, elements = read_pieces(page)
    best = total = 0.0
    start, span = 0, None
    for i, piece in enumerate(pieces):
        total -= weights["tag"] * piece.tags
        if total <= 0:
            total, start = 0.0, i
        total += weights[piece.place] * len(piece.text.split())
        if total > best:
            best, span = total, (start, i)
    if span is None:
        return ""
    inside = [p.around for p in pieces[span[0] : span[1] + 1] if p.around and p.place != "beside"]
    shared = set(inside[0]).intersection(*inside[1:])
    main = [n for n in shared if elements[n] in _MAIN]
    holder = min(main) if main else max(n for n in shared if n == 0 or elements[n] in _CONTAINERS)
    first = next(i for i, p in enumerate(pieces) if holder in p.around)
    last = next(i for i in range(len(pieces) - 1, -1, -1) if holder in pieces[i].around)
    blocks: dict[int, list[str]] = {}
    for piece in pieces[first : last + 1]:
        if piece.place != "beside":
            blocks.setdefault(piece.block, []).append(piece.text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, key: str, url: str, page: str, labelled_pages: int = 2000) -> DataFrame:
    """Per row of ``pages``: ``key``, ``url``, ``text`` and ``n_chars``, its length in code points.

    Weights are learned from at most ``labelled_pages`` of the pages. A null or empty page, and one
    without text of its own, gives an empty text. Repeated rows give repeated rows, an empty table
    none; other columns are left out.
    """
    weights = word_weights(bounded_sample(pages, key, labelled_pages), page)
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(page).cast("string").alias("_page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            texts = [main_text(p or "", weights) for p in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[key, url, "text", "n_chars"]
            )

    schema = T.StructType(
        [T.StructField(key, rows.schema[0].dataType), T.StructField(url, rows.schema[1].dataType), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), "page_id", "url", "html")
