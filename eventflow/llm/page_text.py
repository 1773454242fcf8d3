"""Main text of web pages.

A page is cut into text lines, one per block of markup. Lines inside the
article are its main text. Menus, headers, footers, sidebars, notices, adverts,
forms and comments are left out by their tags and class names.

What stands outside both is told apart by page differencing: pages of a host
are put in URL order, each is aligned with its neighbour by the longest common
subsequence of lines, and the shared lines are the site's template. Pages
without a marked article keep their unshared lines.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType
from pyspark.sql.window import Window

from eventflow.llm.frames import fields, stored
from eventflow.llm.url_filter import url_host, url_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S
)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody
    td tfoot th thead title tr ul""".split()
)
RAW_TAGS = frozenset("script style textarea noscript template iframe svg object".split())
#: Of these, the ones that run to the end of the page if they are never closed.
ENDLESS_TAGS = frozenset("script style textarea".split())
ARTICLE_TAGS = frozenset(("article", "main"))
LEFT_OUT_TAGS = frozenset("nav menu footer aside form head dialog button select".split())
#: Words of class names, ids and roles that mark what is not main text.
LEFT_OUT_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup
    promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

LEFT_OUT, PLAIN, ARTICLE = 0, 1, 2


def _zone_of(tag: str, rest: str, outer: int) -> int:
    """The kind of text inside an element, given the kind around it."""
    if outer == LEFT_OUT or tag in LEFT_OUT_TAGS or (tag == "header" and outer != ARTICLE):
        return LEFT_OUT
    if "=" in rest:
        for match in _NAMES.finditer(rest):
            words = re.split(r"[\s_-]+", (match[1] or match[2] or match[3] or "").lower())
            if not LEFT_OUT_NAMES.isdisjoint(words) and tag not in ("body", "html", "article", "main"):
                return LEFT_OUT
    return ARTICLE if tag in ARTICLE_TAGS else outer


def page_lines(source: str) -> list[tuple[str, int]]:
    """The page's text lines in order, each with its kind.

    White space inside a block is one space. Elements that are never closed
    end with the element around them.
    """
    lines, pieces, unclosed = [], [], set()
    stack = [("", PLAIN)]
    at, end = 0, len(source)

    def flush() -> None:
        if pieces:
            line = " ".join(html.unescape("".join(pieces)).split())
            if line:
                lines.append((line, stack[-1][1]))
            pieces.clear()

    while at < end:
        start = source.find("<", at)
        if start < 0:
            start = end
        if start > at:
            pieces.append(source[at:start])
        if start == end:
            break
        match = _MARKUP.match(source, start)
        if not match:
            pieces.append("<")
            at = start + 1
            continue
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in RAW_TAGS and not match["close"]:
            if tag in unclosed or (tag == "svg" and match["rest"].endswith("/")):
                continue
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            if closing:
                at = closing.end()
            elif tag in ENDLESS_TAGS:
                at = end
            else:
                unclosed.add(tag)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            if match["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag != "hr":
                if stack[-1][0] == "p" or (tag == "li" and stack[-1][0] == "li"):
                    stack.pop()
                stack.append((tag, _zone_of(tag, match["rest"], stack[-1][1])))
        elif tag and not match["close"] and "=" in match["rest"] and _zone_of(tag, match["rest"], PLAIN) == LEFT_OUT:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = closing.end() if closing else at
    flush()
    return lines


def shared_lines(first: list, second: list) -> tuple[list[int], list[int]]:
    """Positions in both lists of a longest common subsequence."""
    begin = 0
    while begin < min(len(first), len(second)) and first[begin] == second[begin]:
        begin += 1
    stop = 0
    while stop < min(len(first), len(second)) - begin and first[-1 - stop] == second[-1 - stop]:
        stop += 1
    places = defaultdict(list)
    for j in range(len(second) - stop - 1, begin - 1, -1):
        places[second[j]].append(j)
    # The lowest last position of a common subsequence of each length so far,
    # with the way back to the pairs before it.
    lows, chains = [], []
    for i in range(begin, len(first) - stop):
        for j in places.get(first[i], ()):
            k = bisect_left(lows, j)
            chain = (i, j, chains[k - 1] if k else None)
            lows[k : k + 1], chains[k : k + 1] = [j], [chain]
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        pairs.append(chain[:2])
        chain = chain[2]
    tail = [(len(first) - i, len(second) - i) for i in range(stop, 0, -1)]
    pairs = [(i, i) for i in range(begin)] + pairs[::-1] + tail
    return [i for i, _ in pairs], [j for _, j in pairs]


def _line_key(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "big", signed=True)


OUTSIDE = fields(page_id=LongType(), host=StringType(), path=StringType(), lines=ArrayType(LongType()))
SHARED = fields(page_id=LongType(), lines=ArrayType(LongType()))
TEXT = fields(page_id=LongType(), url=StringType(), text=StringType(), n_chars=LongType(), n_template_lines=LongType())


def _lines_outside(pages: DataFrame) -> DataFrame:
    """Keys of each page's lines that stand outside its article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[_line_key(line) for line, kind in page_lines(source or "") if kind != ARTICLE] for source in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(lines, pa.list_(pa.int64()))], names=OUTSIDE.names)

    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    return named.where("host <> '' and page_id is not null").mapInArrow(run, OUTSIDE)


def _neighbours(outside: DataFrame) -> DataFrame:
    """Each page beside the one before it in its host's URL order: ``page_id``, ``lines``, ``before``.

    Pages are dealt over tasks by ranges of URLs, so a large host is spread;
    the first page of a host in each range gets its neighbour from the range
    before.
    """
    place = ["host", "path", "page_id"]
    ranged = outside.repartitionByRange(*place).select("*", F.spark_partition_id().alias("range"))
    ranged = stored(outside.sparkSession, ranged, "ranges")
    page = F.struct("path", "page_id", "lines")
    inside = F.lag(page).over(Window.partitionBy("range", "host").orderBy("path", "page_id"))
    lasts = ranged.groupBy("host", "range").agg(F.max(page).alias("last"))
    across = lasts.select("host", "range", F.lag("last").over(Window.partitionBy("host").orderBy("range")).alias("across"))
    return (
        ranged.withColumn("inside", inside)
        .join(across, ["host", "range"])
        .select("page_id", "lines", F.coalesce("inside", "across").alias("before"))
        .where("before is not null")
    )


def template_lines(pages: DataFrame) -> DataFrame:
    """Keys of the lines that each page shares with the page before or after it in URL order.

    Two pages that share all their lines are copies and tell nothing about the
    template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shared = [], []
            for page, lines, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                here, there = shared_lines(lines, before["lines"])
                if here and (len(here) < len(lines) or len(there) < len(before["lines"])):
                    ids += [page, before["page_id"]]
                    shared += [[lines[i] for i in here]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shared, pa.list_(pa.int64()))], names=SHARED.names)

    found = _neighbours(_lines_outside(pages)).mapInArrow(run, SHARED)
    return found.groupBy("page_id").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("template"))


def main_text(source: str, template: frozenset[int] | set[int]) -> tuple[str, int]:
    """A page's main text, and how many of its lines outside the article are template."""
    lines = page_lines(source)
    outside = [(line, kind, _line_key(line) in template) for line, kind in lines if kind != ARTICLE] if template else []
    kept = [line for line, kind in lines if kind == ARTICLE]
    if not kept:
        kept = [line for line, kind in lines if kind == PLAIN and not (template and _line_key(line) in template)]
    return "\n".join(kept), sum(known for _, _, known in outside)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_lines``.

    Blocks are joined by line breaks in page order. Null and empty pages have
    an empty text. Pages without an id or a host have no neighbours, so only
    their markup decides.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html_column).alias("html"))
    template = stored(pages.sparkSession, template_lines(pages), "template").withColumnRenamed("page_id", "template_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(source or "", set(known or ())) for source, known in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            texts = [text for text, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                names=TEXT.names,
            )

    joined = pages.join(template, F.col("page_id") == F.col("template_id"), "left")
    return joined.select("page_id", "url", "html", "template").mapInArrow(run, TEXT)
