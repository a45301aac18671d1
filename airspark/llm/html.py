"""Main text of web pages, found by comparing each page with its neighbour on the same host."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import ordered_slices
from airspark.llm.urls import url_host, url_path

#: Elements whose content is no text.
RAW = "script|style|noscript|template|title|svg|iframe|object|textarea"
#: A tag's attributes. Outside quotes a tag ends at the next "<" at the latest, so unclosed tags are read only once.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<({RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})(?:>|(?=<)|\Z)|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements around the main text, and around what is never part of it.
MAIN = frozenset(["article", "main"])
CHROME = frozenset("nav header footer aside form menu dialog button select".split())
_MARKED = re.compile(
    r"\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|menu"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
#: Marked elements inside each other that are told apart; broken pages may open any number.
MOST_NESTED = 30
#: What the markup says of a line.
OPEN, BODY, OUTSIDE = "?", "+", "-"
#: Share of common text from which pages are near copies.
SAME_TEXT = 0.8
#: Pages of different texts that each slice of pages gets from before and after it.
CONTEXTS = 4
#: Stands between host, path and id where pages are put in order.
SEPARATOR = "\u0001"


def page_lines(page: str | None) -> tuple[list[str], str]:
    """The page's blocks of text, and for each a mark: BODY in an article, OUTSIDE in menus and the like, else OPEN.

    An article inside marked elements counts if they turn out to be the page's layout: see ``_settle``.
    Character references are decoded and white space is reduced to single spaces.
    """
    lines, marks, levels, parts = [], [], [], []
    # Marked elements open here, each with the number of open elements of its tag; those around each open article, and their number.
    skips: list[list] = []
    around: list[tuple] = []
    level = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            lines.append(text)
            marks.append(OUTSIDE if skips else BODY if around else OPEN)
            levels.append(level)

    for token in _TOKEN.finditer(page or ""):
        tag = (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(html.unescape(token[0]))
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag in VOID:
            continue
        if token[2]:
            for at, skip in enumerate(skips):
                skip[1] -= skip[0] == tag
                if not skip[1]:
                    del skips[at:]
                    break
            if tag in MAIN and around:
                skips, level = around.pop()
            continue
        if skips and skips[-1][0] == "p" and tag in BLOCKS:
            skips.pop()
        for skip in skips:
            skip[1] += skip[0] == tag
        if tag in CHROME or (tag not in ("html", "body", *MAIN) and token[4] and _MARKED.search(token[4])):
            if tag not in BLOCKS:
                end_block()
            if len(skips) < MOST_NESTED:
                skips.append([tag, 1])
        if tag in MAIN:
            around.append((skips, level))
            skips, level = [], level + len(skips)
    end_block()
    return lines, "".join(_settle(lines, marks, levels))


def _settle(lines: list[str], marks: list[str], levels: list[int]) -> list[str]:
    """Marks articles inside marked elements as OUTSIDE, unless they hold the page's text.

    ``levels`` counts the marked elements around each line's article. Teasers and comments are articles too, so
    those with more elements around them count only if there is less unmarked text, and hardly any in other articles.
    """
    if any(levels):
        size: Counter = Counter()
        for line, mark, level in zip(lines, marks, levels, strict=True):
            size[mark, level] += len(line)
        unmarked, body, kept = size[OPEN, 0], size[BODY, 0], {0}
        for level, here in sorted((n, chars) for (mark, n), chars in size.items() if mark == BODY and n):
            if here > max(unmarked, 10 * body):
                kept.add(level)
                body += here
        marks = [OUTSIDE if m == BODY and n not in kept else m for m, n in zip(marks, levels, strict=True)]
    return marks


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``other``."""
    head = 0
    while head < min(len(one), len(other)) and one[head] == other[head]:
        head += 1
    tail = 0
    while tail < min(len(one), len(other)) - head and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    found = {*range(head), *range(len(one) - tail, len(one))}
    theirs = other[head : len(other) - tail]
    both = set(one[head : len(one) - tail]) & set(theirs)
    mine = [i for i in range(head, len(one) - tail) if one[i] in both]
    theirs = [x for x in theirs if x in both]
    # Each row is an integer with a bit for each line of ``other``; clear bits count the subsequence's length.
    where: dict[str, int] = {}
    for at, line in enumerate(theirs):
        where[line] = where.get(line, 0) | 1 << at
    full = (1 << len(theirs)) - 1
    rows = [full]
    for i in mine:
        kept = rows[-1] & where[one[i]]
        rows.append(((rows[-1] + kept) | (rows[-1] - kept)) & full)
    end = len(theirs)
    for n in range(len(mine), 0, -1):
        now, before = (~row & ((1 << end) - 1) for row in (rows[n], rows[n - 1]))
        if now.bit_count() > before.bit_count():
            found.add(mine[n - 1])
            end = now.bit_length() - 1
    return found


def near_copies(one: list[str], other: list[str]) -> bool:
    """Whether two pages hold the same text: the same lines, or 0.8 of all runs of five words in lines of both.

    Menus hardly have such runs, so pages with the same menu and different texts are no copies.
    """
    runs = lambda lines: sum(max(0, line.count(" ") - 3) for line in lines)
    mine, theirs = set(one), set(other)
    return one == other or runs(mine & theirs) > 0 and runs(mine & theirs) >= SAME_TEXT * runs(mine | theirs)


class Behind:
    """The pages behind a sweep through a host's pages: the last one, copies left out, and the last that is no near copy of it."""

    def __init__(self) -> None:
        self.last = self.earlier = None

    def compare(self, place: str, lines: list[str], marks: str) -> tuple[int, list[int]]:
        """Length of the common start of the URLs and places of the shared lines, for the nearest page that is no near copy; or -1."""
        host = place.partition(SEPARATOR)[0]
        if not host or self.last and self.last[0].partition(SEPARATOR)[0] != host:
            self.last = self.earlier = None
        copy = self.last and near_copies(self.last[1], lines)
        other = self.earlier if copy else self.last
        if not copy and host:
            self.earlier, self.last = self.last, (place, lines)
        if not other or copy and near_copies(other[1], lines):
            return -1, []
        return len(commonprefix([other[0], place])), sorted(shared_lines(lines, other[1])) if OPEN in marks else []


def main_text(lines: list[str], marks: str, shared: Collection[int]) -> str:
    """The lines that are text of this page alone, joined by line feeds.

    Lines at the places ``shared``, which another page has too, belong to the site, unless the markup puts them into an
    article: articles may quote the same passage. Menus and the like that change from page to page go by their marks.
    """
    return "\n".join(x for i, (x, mark) in enumerate(zip(lines, marks, strict=True)) if mark == BODY or mark == OPEN and i not in shared)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text) for every page: its text without what it shares with the nearest page of its host.

    Pages are ordered by host, path and id, and swept once in each direction. Of the pages before and after, that with the longer
    common path is the nearest; copies and near copies, such as print versions, are passed over, as they share the text
    too. Pages without a URL, or without any other text near them on their host, are judged by their markup only. A null or
    empty page gives an empty text; repeated rows come back as often as they occur.
    """
    page_id = F.col(id_column).cast("bigint")
    place = F.concat_ws(SEPARATOR, url_host(F.col(url_column)), url_path(F.col(url_column)), page_id.cast("string"))
    rows = pages.select(place.alias("place"), page_id.alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(page) for page in batch.column(3).to_pylist()]
            lines, marks = pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([m for _, m in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lines, marks], names=["place", "page_id", "url", "lines", "marks"])

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        behind = Behind()
        for batch in batches:
            found = [behind.compare(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("place", "lines", "marks")), strict=True)]
            near, shared = pa.array([n for n, _ in found], pa.int32()), pa.array([x for _, x in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], near, shared], names=[*batch.schema.names[1:], "near", "shared"])

    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        behind = Behind()
        for batch in batches:
            texts = []
            for place, lines, marks, near, shared in zip(*(batch.column(c).to_pylist() for c in ("place", "lines", "marks", "near", "shared")), strict=True):
                after, shared_after = behind.compare(place, lines, marks)
                texts.append(main_text(lines, marks, set(shared_after if after > near else shared)))
            found = pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])
            yield found.filter(batch.column("own"))

    parsed = rows.mapInArrow(parse, "place string, page_id bigint, url string, lines array<string>, marks string")
    # Copies have the same longest piece of text. So a slice that holds nothing but copies still gets another page to compare with.
    longest = F.array_max(F.transform(F.split("html", "<"), lambda x: F.struct(F.length(x), x)))
    keys = rows.select("place", F.pmod(F.xxhash64(longest), F.lit(CONTEXTS)).alias("text_group"))
    swept = ordered_slices(parsed, keys, ["marks"]).mapInArrow(
        forward, "own boolean, place string, page_id bigint, url string, lines array<string>, marks string, near int, shared array<int>"
    )
    return swept.sortWithinPartitions(F.desc("place"), F.desc("marks")).mapInArrow(backward, "page_id bigint, url string, text string")
