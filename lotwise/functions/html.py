"""Select the raw text fragments that the loads need from result pages.

This is the only per-page Python in the ingest path.  It runs as an
Arrow UDF on executors, lists the elements of a page (entities decoded, class
lists split into tokens, unclosed elements closed by their parent's end tag)
and returns a struct of plain strings and string lists, a few pages at a time.
Regular markup is cut into tags by one pattern; a page that the pattern does
not cover whole goes through the standard library's `html.parser`, which gives
the same elements several times slower.  It makes no decisions: trimming,
validation, date parsing, amount cleaning, label translation and row
selection are Spark column expressions in `lotwise.operators.pages`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.session import ship_package

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Document:
    """Elements and texts of a page in document order.

    An element is a number.  What lies within it has the numbers after it up to
    `ends`, and its texts are a range too, so nothing has to walk a tree.
    """

    __slots__ = ("tags", "ends", "texts", "first_text", "end_text", "styled", "open")

    def __init__(self):
        self.tags = ["#document"]
        self.ends = [0]
        self.texts = []
        self.first_text = [0]
        self.end_text = [0]
        self.styled = []   # (element, classes) of all elements with a class
        self.open = [0]

    def start(self, tag, classes, empty):
        element = len(self.tags)
        self.tags.append(tag)
        self.ends.append(element + 1)
        self.first_text.append(len(self.texts))
        self.end_text.append(len(self.texts))
        if classes:
            self.styled.append((element, classes))
        if not empty:
            self.open.append(element)

    def end(self, tag):
        """Close the innermost open element named `tag` with all within it; ignored if there is none."""
        tags, open = self.tags, self.open
        for k in range(len(open) - 1, 0, -1):
            if tags[open[k]] == tag:
                self._close(k)
                return

    def _close(self, k):
        for element in self.open[k:]:
            self.ends[element] = len(self.tags)
            self.end_text[element] = len(self.texts)
        del self.open[k:]

    def close(self):
        self._close(0)
        return self

    def find_all(self, tag, within=0):
        found, at, end = [], self.find(tag, within), self.ends[within]
        while at is not None:
            found.append(at)
            at = self._next(tag, at + 1, end)
        return found

    def find(self, tag, within=0):
        return self._next(tag, within + 1, self.ends[within])

    def _next(self, tag, begin, end):
        try:
            return self.tags.index(tag, begin, end)
        except ValueError:
            return None

    def text(self, element):
        """All text within, joined as it is."""
        return "".join(self.texts[self.first_text[element]:self.end_text[element]])

    def text_nodes_stripped(self, element):
        """Each text node within stripped, then joined with nothing."""
        return "".join(map(str.strip, self.texts[self.first_text[element]:self.end_text[element]]))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.document = _Document()

    def _start(self, tag, attrs, empty):
        classes = ()
        for key, value in attrs:
            if key == "class" and value:
                classes = tuple(value.split())
        self.document.start(tag, classes, empty)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag in _VOID)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        self.document.end(tag)

    def handle_data(self, data):
        self.document.texts.append(data)


_TAG = re.compile(
    r"""<(?:!--.*?-->|![a-zA-Z][^>]*>|(/?)([a-zA-Z][^\s/>]*)([^<>"']*(?:(?:"[^"]*"|'[^']*')[^<>"']*)*)>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
#: Elements whose content is text up to their end tag.
_RAW = frozenset("script style title textarea".split())


def _classes(attributes: str) -> tuple[str, ...]:
    classes = ()
    if "class" in attributes.lower():
        for name, value in _ATTRIBUTE.findall(attributes):
            if value and name.lower() == "class":
                classes = tuple(unescape(value.strip("\"'")).split())
    return classes


def _regular_document(html: str) -> _Document | None:
    """A page whose markup `_TAG` covers; None for any other page."""
    document = _Document()
    texts, tags, open = document.texts, document.tags, document.open
    parts, raw = _TAG.split(html), None
    for text, end, tag, attributes in zip(parts[::4], parts[1::4], parts[2::4], parts[3::4]):
        if text:
            if "<" in text:
                return None
            texts.append(unescape(text) if "&" in text and raw not in ("script", "style") else text)
        if tag is not None:
            tag = tag.lower()
        if raw is not None:
            if not end or tag != raw:
                return None
            raw = None
        if tag is None:
            continue
        if end:
            if tags[open[-1]] == tag:   # nearly always
                element = open.pop()
                document.ends[element] = len(tags)
                document.end_text[element] = len(texts)
            else:
                document.end(tag)
            continue
        if attributes and (attributes[-1] == "/" or "<" in attributes):
            return None
        document.start(tag, _classes(attributes) if attributes else (), tag in _VOID)
        if tag in _RAW:
            raw = tag
    if parts[-1]:
        if "<" in parts[-1]:
            return None
        texts.append(unescape(parts[-1]))
    return None if raw else document.close()


def _document(html: str) -> _Document:
    document = _regular_document(html)
    if document is None:
        reader = _Reader()
        reader.feed(html)
        reader.close()
        document = reader.document.close()
    return document


_STRINGS = T.ArrayType(T.StringType())
FRAGMENTS = T.StructType([
    T.StructField("title_date", T.StringType()),
    T.StructField("ball_text", T.StringType()),
    T.StructField("has_prize_table", T.BooleanType()),
    T.StructField("prize_headers", _STRINGS),
    T.StructField("prize_rows", T.ArrayType(_STRINGS)),
    T.StructField("digit_rows", T.ArrayType(T.StructType([
        T.StructField("cells", _STRINGS),
        T.StructField("result_text", T.StringType()),
        T.StructField("spans", _STRINGS),
        T.StructField("red_spans", _STRINGS),
    ]))),
    T.StructField("first_link", T.StringType()),
])
_ARROW_STRINGS = pa.list_(pa.string())
_ARROW_FRAGMENTS = pa.struct({
    "title_date": pa.string(), "ball_text": pa.string(), "has_prize_table": pa.bool_(),
    "prize_headers": _ARROW_STRINGS, "prize_rows": pa.list_(_ARROW_STRINGS),
    "digit_rows": pa.list_(pa.struct({
        "cells": _ARROW_STRINGS, "result_text": pa.string(), "spans": _ARROW_STRINGS, "red_spans": _ARROW_STRINGS,
    })),
    "first_link": pa.string(),
})
#: Pages whose fragments a task holds as Python objects at a time.
PIECE = 128


def detail_fragments(html: str | None) -> dict | None:
    """Raw fragments of one result page; None for a missing page."""
    if html is None:
        return None
    page = _document(html)
    find, find_all, text, stripped = page.find, page.find_all, page.text, page.text_nodes_stripped

    def divs(name):
        return [n for n, classes in page.styled if name in classes and page.tags[n] == "div"]

    out = {
        "title_date": None, "ball_text": None, "has_prize_table": False,
        "prize_headers": None, "prize_rows": None, "digit_rows": [], "first_link": None,
    }
    titles = divs("chitietketqua_title")
    if titles:
        h5 = find("h5", titles[0])
        if h5 is not None:
            bolds = find_all("b", h5)
            if bolds:
                out["title_date"] = text(bolds[-1])
    ball_divs = divs("day_so_ket_qua_v2")
    if ball_divs:
        out["ball_text"] = text(ball_divs[-1])
    wrappers = divs("table-responsive")
    table = find("table", wrappers[0]) if wrappers else None
    if table is not None:
        out["has_prize_table"] = True
        thead = find("thead", table)
        out["prize_headers"] = [text(th) for th in find_all("th", thead)] if thead is not None else []
        tbody = find("tbody", table)
        out["prize_rows"] = (
            [[text(td) for td in find_all("td", tr)] for tr in find_all("tr", tbody)]
            if tbody is not None else []
        )
    holders = [n for n, classes in page.styled if "chitietketqua_table" in classes]
    rows = list(dict.fromkeys(tr for holder in holders for tr in find_all("tr", holder)))
    styles = dict(page.styled) if rows else {}
    for tr in rows[1:]:
        tds = find_all("td", tr)
        if not tds:
            continue
        result_cell = tds[1] if len(tds) > 1 else None
        spans = find_all("span", result_cell) if result_cell is not None else []
        out["digit_rows"].append({
            "cells": [stripped(td) for td in tds],
            "result_text": text(result_cell) if result_cell is not None else None,
            "spans": [stripped(s) for s in spans],
            "red_spans": [stripped(s) for s in spans if "red" in styles.get(s, ())],
        })
    return out


def listing_first_link(html: str | None) -> str | None:
    """Text of the first link in the first table body of a listing page."""
    if html is None:
        return None
    page = _document(html)
    tbody = page.find("tbody")
    if tbody is None:
        return None
    link = page.find("a", tbody)
    return page.text(link) if link is not None else None


@F.arrow_udf(FRAGMENTS)
def _detail_fragments_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        for begin in range(0, len(pages), PIECE):
            piece = pages.slice(begin, PIECE)
            yield pa.array([detail_fragments(html.as_py()) for html in piece], _ARROW_FRAGMENTS)
        if not len(pages):
            yield pa.array([], _ARROW_FRAGMENTS)


@F.arrow_udf(T.StringType())
def _listing_first_link_udf(pages: pa.Array) -> pa.Array:
    return pa.array([listing_first_link(html.as_py()) for html in pages], pa.string())


def page_fragments(html: Column) -> Column:
    """Struct of raw fragments of a result page (see `FRAGMENTS`)."""
    ship_package()
    # Marked non-deterministic so the optimizer neither pushes filters on the
    # result below a repartition nor copies the call: each page is parsed once.
    return _detail_fragments_udf.asNondeterministic()(html)


def first_link_text(html: Column) -> Column:
    """Raw text of a listing page's first link in its first table body."""
    ship_package()
    return _listing_first_link_udf.asNondeterministic()(html)
