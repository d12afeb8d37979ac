"""Main text of web pages by differencing pages with near URLs.

Pages are sorted by host and URL path, and each is paired with the neighbour whose path shares the longest beginning.
The lines of the two are aligned by their longest common subsequence; lines that both have are the site's template and
are deleted. Markup that says what a part is (menus, footers, adverts, forms, comments) decides before that. In what a page
marks as its article, only lines made of links alone are deleted as template: sentences also recur between articles.
"""

from __future__ import annotations

import os.path
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strata.llm.common import written
from strata.session import read_table, ship_package

#: ``ARTICLE_LINKS`` are lines of an article that hold nothing but links. ``NAMED`` is furniture by its class or id only,
#: which an article inside it disproves.
ARTICLE_LINKS, ARTICLE, LOOSE, FURNITURE, NAMED = 3, 2, 1, 0, -1

#: Elements whose text is never main text.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu".split()
)
#: Names of parts that hold other people's texts, which may be marked as articles too.
_OTHERS = r"(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|related|recommended)"
_WORD = (
    rf"(?:{_OTHERS}|banner|cookies?|consent|notices?|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead"
    r"|share|sharing|social|newsletter|subscribe|popup|modal|toolbar|widget)"
)
_PLACE = r"(?:site|main|top|bottom|primary|secondary|list|box|bar|area|links|items|buttons|slot|unit|posts)"
#: Whole names in a class or id that mark a part as furniture: ``site-header``, but not ``no-sidebar`` or ``entry-header``.
FURNITURE_NAME = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PLACE}))*(?!\S)", re.IGNORECASE)
OTHERS_NAME = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_OTHERS}(?:[_-]+(?:{_WORD}|{_PLACE}))*(?!\S)", re.IGNORECASE)
FURNITURE_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
#: A tag that the end of the page cuts short.
_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, unless one of the enclosing kinds lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_PARAGRAPH = ({"p"}, {"td", "th", "li", "div", "article", "section", "main", "body", "aside", "blockquote", "button"})


class _Lines(HTMLParser):
    """Blocks of text in page order, each with its region. White space inside a block becomes one space."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.only_links = True
        self.open: list[tuple[str, int]] = []
        #: Open elements that are furniture by name: place in ``open``, first line, whether it holds others' texts.
        self.named: list[tuple[int, int, bool]] = []

    def region(self) -> int:
        return self.open[-1][1] if self.open else LOOSE

    def flush(self) -> None:
        if self.parts:
            line = " ".join("".join(self.parts).split())
            if line:
                region = self.region()
                self.lines.append((line, ARTICLE_LINKS if region == ARTICLE and self.only_links else region))
            self.parts = []
            self.only_links = True

    def close_from(self, i: int) -> None:
        """End the open elements from place ``i`` on; those that held no article are furniture for good."""
        for at, start, _ in self.named:
            if at >= i and self.open[at][1] == NAMED:
                self.flush()
                self.lines[start:] = [(line, FURNITURE if region == NAMED else region) for line, region in self.lines[start:]]
        self.named = [n for n in self.named if n[0] < i]
        del self.open[i:]

    def close_open(self, ended: set[str], walls: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                self.close_from(i)
                return
            if self.open[i][0] in walls:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in BLOCKS:
            self.flush()
            self.close_open(*ENDS.get(tag, _PARAGRAPH))
        if tag in VOID:
            return
        region = self.region()
        if region != FURNITURE:
            if tag in SKIPPED or tag == "header" and region != ARTICLE:
                region = FURNITURE
            elif tag not in ("html", "body") and attrs and self.is_furniture(attrs):
                region = FURNITURE
            elif tag in ("article", "main") or attrs and ("role", "main") in attrs:
                if region != NAMED or self.restore():
                    region = ARTICLE
            elif tag not in ("html", "body") and attrs:
                names = " ".join(value for name, value in attrs if name in ("class", "id") and value)
                if names and FURNITURE_NAME.search(names):
                    self.flush()
                    self.named.append((len(self.open), len(self.lines), bool(OTHERS_NAME.search(names))))
                    region = NAMED
        if region != self.region():
            self.flush()
        self.open.append((tag, region))

    def restore(self) -> bool:
        """Take the open elements out of the furniture that only their names made them, since they hold an article.

        Comments and the like stay furniture once the page has had an article of its own.
        """
        first = next(i for i, (_, region) in enumerate(self.open) if region == NAMED)
        named = [n for n in self.named if first <= n[0] < len(self.open)]
        if any(others for *_, others in named) and any(region >= ARTICLE for _, region in self.lines):
            return False
        self.flush()
        outer = self.open[first - 1][1] if first else LOOSE
        self.open[first:] = [(tag, outer) for tag, _ in self.open[first:]]
        start = named[0][1]
        self.lines[start:] = [(line, outer if region == NAMED else region) for line, region in self.lines[start:]]
        return True

    @staticmethod
    def is_furniture(attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            if name == "role":
                if value in FURNITURE_ROLE:
                    return True
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                before = self.open[i - 1][1] if i else LOOSE
                if tag in BLOCKS or before != self.region():
                    self.flush()
                self.close_from(i)
                return
        if tag in BLOCKS:
            self.flush()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.only_links and not data.isspace():
            self.only_links = any(tag == "a" for tag, _ in self.open)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Text blocks of a page with their regions: ``ARTICLE``, ``ARTICLE_LINKS``, ``LOOSE`` (of no marked kind), ``FURNITURE``."""
    parser = _Lines()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    return [(line, FURNITURE if region == NAMED else region) for line, region in parser.lines]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Positions in ``lines`` that a longest common subsequence with ``others`` runs through."""
    places: dict[str, list[int]] = defaultdict(list)
    for at, line in enumerate(others):
        places[line].append(at)
    ends: list[int] = []
    tails: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for at in reversed(places.get(line, ())):
            k = bisect_left(ends, at)
            step = (i, tails[k - 1] if k else None)
            if k == len(ends):
                ends.append(at)
                tails.append(step)
            else:
                ends[k], tails[k] = at, step
    found: set[int] = set()
    step = tails[-1] if tails else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def main_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """Main text of a page, given the lines of its nearest page.

    Marked article lines are the text where there are any, otherwise the loose lines. Lines that the nearest page shares
    are template and go, except for an article's sentences. If the two pages share all lines, or most of an article's
    sentences, they are copies of one page and all lines stay.
    """
    text = [part for part in lines if part[1] >= ARTICLE]
    others = neighbour or []
    if not text:
        text = [part for part in lines if part[1] == LOOSE]
        others = [part for part in others if part[1] < ARTICLE]
    shared = shared_lines([line for line, _ in text], [line for line, _ in others])
    template = {i for i in shared if text[i][1] != ARTICLE}
    sentences = sum(region == ARTICLE for _, region in text)
    if len(template) == len(text) or 2 * len(shared - template) > sentences:
        template = set()
    return "\n".join(line for i, (line, _) in enumerate(text) if i not in template)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    html: bytes | None
    host: str | None
    path: str | None
    lines: list[tuple[str, int]]


def _text_beside(page: _Page, before: _Page | None, after: _Page | None) -> str:
    """Main text of a page by comparison with the nearer of its neighbours; with the one before if both are as near."""

    def nearness(other: _Page | None) -> int:
        if other is None or page.host is None or page.host != other.host:
            return -1
        return len(os.path.commonprefix([page.path or "", other.path or ""]))

    near = max((before, after), key=nearness)
    return main_text(page.lines, near.lines if near is not None and nearness(near) >= 0 else None)


#: Rows of a sorted range. The first and last page have a neighbour in another range, so their texts stay open: they keep
#: their html, and that of the neighbour in their own range.
_RANGE_ROWS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("range", pa.int32()), ("is_first", pa.bool_()),
    ("is_last", pa.bool_()), ("html", pa.binary()), ("host", pa.string()), ("path", pa.string()),
    ("inner_html", pa.binary()), ("inner_host", pa.string()), ("inner_path", pa.string()),
])


def _batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 500)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, 200).columns])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their html compressed one by one, which sorting them moves in less space than Spark's own compression."""
    for batch in batches:
        html = [page and zlib.compress(page) for page in batch.column("html").cast(pa.binary()).to_pylist()]
        at = batch.schema.get_field_index("html")
        yield batch.set_column(at, pa.field("html", pa.binary()), pa.array(html, pa.binary()))


def _packed_lines(html: bytes | None) -> list[tuple[str, int]]:
    return page_lines(zlib.decompress(html).decode() if html else None)


def _range_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one range of pages sorted by host and path; three pages are held at a time."""
    number = TaskContext.get().partitionId()

    def rows() -> Iterator[tuple]:
        before = page = None
        for row in chain(_rows_of(batches), [None]):
            after = row and _Page(*row, _packed_lines(row[2]))
            if page is not None:
                if before is None or after is None:
                    inner = before or after
                    others = (inner.html, inner.host, inner.path) if inner else (None, None, None)
                    yield (*page[:2], None, number, before is None, after is None, *page[2:5], *others)
                else:
                    yield (*page[:2], _text_beside(page, before, after), number, *[None] * 8)
            before, page = page, after

    return _batches_of(rows(), _RANGE_ROWS)


def _edge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the first and last pages of all ranges, given in order."""

    def rows() -> Iterator[tuple]:
        before = page = None
        is_first = is_last = False
        inner = None
        for row in chain(_rows_of(batches), [None]):
            after = row and _Page(*row[:2], *row[6:9], _packed_lines(row[6]))
            if page is not None:
                sides = (before if is_first else inner, after if is_last else inner)
                yield (*page[:2], _text_beside(page, *sides))
            before, page = page, after
            if row:
                is_first, is_last = row[4:6]
                inner = None if is_first and is_last else _Page(None, None, *row[9:12], _packed_lines(row[9]))

    return _batches_of(rows(), pa.schema(list(_RANGE_ROWS)[:3]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text`` (empty if none).

    Character references are decoded, and blocks are joined by line breaks. Null html counts as empty. Pages without a
    url or host are not compared with others. A range of the sorted pages is one task, so a host of any size is spread.
    The two pages at the ends of each range are compared afterwards, so texts don't depend on where ranges begin. Repeated
    rows are kept.
    """
    ship_package(pages.sparkSession)
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    parts = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        F.nullif(F.lower(F.regexp_extract(address, r"//([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.regexp_extract(address, r"//[^/?#]*(.*)$", 1).alias("path"),
    )
    order = ["host", "path", "page_id"]
    parts = parts.mapInArrow(_packed, "page_id long, url string, html binary, host string, path string")
    ranges = parts.repartitionByRange(*order).sortWithinPartitions(*order, F.xxhash64("html"))
    found = written(ranges.mapInArrow(_range_texts, from_arrow_schema(_RANGE_ROWS)), "page-texts", "zstd")
    edges = found.where("is_first is not null").repartition(1).sortWithinPartitions("range", F.desc("is_first"))
    return found.where("is_first is null").select("page_id", "url", "text").unionByName(
        edges.mapInArrow(_edge_texts, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
