"""Captured price pages: the latest capture per URL, and HTML -> cell / section rows.

Parsing runs on the executors inside ``mapInArrow`` with the standard
library's ``html.parser``; it only emits one row per table cell or per
article-body child, and everything after that (titles, row spans, regional
prices, catalog columns) is relational.  Positions come from the parser, so
they are stable across re-runs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.schemas import CELL_SCHEMA, SECTION_SCHEMA

# The parsers below run inside Python workers.  Shipping this module by value
# lets them run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARTICLE_BODY_CLASS = "devsite-article-body"
HEADING_TAGS = ("h2", "h3", "h4")
# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


# Start tags that end an open paragraph.
_CLOSES_P = frozenset(
    "p div h1 h2 h3 h4 h5 h6 table ul ol dl section article header footer nav pre blockquote form hr".split()
)


def capture_facts(pages: DataFrame) -> DataFrame:
    """url, provider, fetched_at, copies, changed: when each URL was last captured, how many rows landed, and whether they differ.

    Whether captures differ is decided on a 64-bit hash of the page, so no page
    text leaves the task that reads it.
    """
    h = F.xxhash64("html")
    return pages.groupBy("url").agg(
        F.max_by("provider", "fetched_at").alias("provider"),
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("copies"),
        (F.min(h) != F.max(h)).alias("changed"),
    )


def latest_captures(pages: DataFrame, provider: str | None = None) -> DataFrame:
    """One row per URL, of one provider or of all: its latest capture with its facts.

    The latest capture is chosen first, and only then is its page text fetched.
    Rows that repeat it are dropped within tasks before anything is shuffled.
    """
    facts = capture_facts(pages)
    if provider is not None:
        facts = facts.where(F.col("provider") == provider)
        pages = pages.where(F.col("provider") == provider)
    chosen = facts.withColumnsRenamed({"url": "_url", "fetched_at": "_fetched_at"}).drop("provider")
    same = F.col("url").eqNullSafe(F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_fetched_at"))
    latest = pages.join(chosen, same).dropDuplicates(["url"])
    return latest.select("url", "provider", "html", "fetched_at", "copies", "changed")


class _CellParser(HTMLParser):
    """Collects table cells; closes implied td / th / tr, tracks row spans."""

    def __init__(self, first_table_only: bool):
        super().__init__(convert_charrefs=True)
        self.first_table_only = first_table_only
        self.cells: list[tuple] = []
        self.tables: list[dict] = []
        self.n_tables = 0
        self.amounts: set[str] = set()

    # -- table state -------------------------------------------------------
    def _table(self):
        return self.tables[-1] if self.tables else None

    def _close_cell(self, t):
        cell = t.get("cell")
        if cell is None:
            return
        t["cell"] = None
        if t["skip"]:
            return
        text = "".join(cell["text"]).strip()
        self.cells.append(
            (
                t["idx"],
                t["row"],
                cell["col"],
                cell["header"],
                text,
                list(cell["attrs"].items()),
                cell["data_amount"],
                cell["kind_idx"],
                cell["grid_col"],
                t["row_covered"],
            )
        )

    def _close_row(self, t):
        self._close_cell(t)
        if not t["in_row"]:
            return
        t["in_row"] = False
        spans = {c: r - 1 for c, r in t["active"].items() if r - 1 > 0}
        spans.update(t["new_spans"])
        t["spans"] = spans

    def _open_row(self, t):
        self._close_row(t)
        t["in_row"] = True
        t["row"] += 1
        t["col"] = 0
        t["kinds"] = {True: 0, False: 0}
        t["cursor"] = 0
        t["active"] = dict(t["spans"])
        t["new_spans"] = {}
        t["row_covered"] = bool(t["active"])

    # -- parser callbacks --------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.amounts.update(v for k, v in attrs if k == "data-amount" and v)
        t = self._table()
        if tag == "table":
            skip = self.first_table_only and self.n_tables >= 1
            self.tables.append(
                {
                    "idx": self.n_tables, "row": -1, "in_row": False, "cell": None,
                    "spans": {}, "active": {}, "new_spans": {}, "row_covered": False,
                    "skip": skip, "col": 0, "kinds": {True: 0, False: 0}, "cursor": 0,
                }
            )
            self.n_tables += 1
            return
        if t is None:
            return
        if tag == "tr":
            self._open_row(t)
            return
        if tag in ("td", "th"):
            if not t["in_row"]:
                self._open_row(t)
            self._close_cell(t)
            header = tag == "th"
            while t["cursor"] in t["active"]:
                t["cursor"] += 1
            grid_col = t["cursor"]
            t["cursor"] += 1
            amap = {}
            for k, v in attrs:
                k = k.lower()
                if k not in amap:
                    amap[k] = v if v is not None else ""
            try:
                span = int(amap.get("rowspan", "1"))
            except ValueError:
                span = 1
            if span > 1 and not header:
                t["new_spans"][grid_col] = span - 1
            t["cell"] = {
                "col": t["col"], "header": header, "attrs": amap, "text": [],
                "data_amount": None, "first_child_seen": False,
                "kind_idx": t["kinds"][header], "grid_col": grid_col,
            }
            t["col"] += 1
            t["kinds"][header] += 1
            return
        cell = t.get("cell")
        if cell is not None and not cell["first_child_seen"]:
            cell["first_child_seen"] = True
            for k, v in attrs:
                if k.lower() == "data-amount":
                    cell["data_amount"] = v
                    break

    def handle_endtag(self, tag):
        t = self._table()
        if t is None:
            return
        if tag == "table":
            self._close_row(t)
            self.tables.pop()
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)

    def handle_data(self, data):
        for t in self.tables:  # text of a nested table also belongs to the cell around it
            if t["cell"] is not None:
                t["cell"]["text"].append(data)

    def close(self):
        super().close()
        while self.tables:
            self._close_row(self.tables[-1])
            self.tables.pop()


def parse_tables(html: str | None, first_table_only: bool) -> _CellParser:
    """A parser that has read one page: its cells and every data-amount attribute on it."""
    parser = _CellParser(first_table_only)
    parser.feed(html or "")
    parser.close()
    return parser


class _SectionParser(HTMLParser):
    """Direct children of the first article-body element, with headings and iframes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.body_depth: int | None = None
        self.done = False
        self.sections: list[list] = []
        self.child_depth: int | None = None

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        amap = {}
        for k, v in attrs:
            amap.setdefault(k.lower(), v)
        if tag in _CLOSES_P and self.stack and self.stack[-1] == "p":
            self._pop_to("p")
        depth = len(self.stack)
        if not self.done:
            if self.body_depth is None:
                classes = (amap.get("class") or "").split()
                if ARTICLE_BODY_CLASS in classes:
                    self.body_depth = depth
            elif depth == self.body_depth + 1:
                heading = amap.get("data-text") if tag in HEADING_TAGS else None
                frame = amap.get("src") if tag == "iframe" else None
                self.sections.append([len(self.sections), tag, heading, frame])
            elif depth > self.body_depth + 1 and tag == "iframe":
                current = self.sections[-1] if self.sections else None
                if current is not None and current[3] is None:
                    current[3] = amap.get("src")
        if tag not in VOID_TAGS:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag.lower() not in VOID_TAGS and self.stack and self.stack[-1] == tag.lower():
            self.stack.pop()

    def _pop_to(self, tag):
        while self.stack:
            if self.stack.pop() == tag:
                break

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag not in self.stack:
            return
        self._pop_to(tag)
        if self.body_depth is not None and len(self.stack) <= self.body_depth:
            self.done = True


def page_sections(url: str, html: str) -> list[tuple]:
    """(pos, tag, heading, frame_src) for each direct child of the article body."""
    parser = _SectionParser()
    parser.feed(html or "")
    parser.close()
    return [tuple(s) for s in parser.sections]


PAGE_FIELDS = [
    T.StructField("url", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("copies", T.LongType()),
    T.StructField("changed", T.BooleanType()),
]
RECORD_FIELDS = (
    [T.StructField("record", T.StringType())]
    + [f for f in CELL_SCHEMA.fields if f.name != "url"]
    + [f for f in SECTION_SCHEMA.fields if f.name != "url"]
)
PARSED_SCHEMA = T.StructType(PAGE_FIELDS + RECORD_FIELDS)

_N_CELL = len(CELL_SCHEMA.fields) - 1
AMOUNT = CELL_SCHEMA.fieldNames().index("data_amount") - 1
_N_SECTION = len(SECTION_SCHEMA.fields) - 1
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

# Records are handed on whenever the pages they come from hold this many characters.
CHARACTERS_AT_ONCE = 1 << 20


def _page_records(url: str, provider: str, html: str) -> Iterator[tuple]:
    """The values of RECORD_FIELDS for every record of one page."""
    no_cell = (None,) * _N_CELL
    no_section = (None,) * _N_SECTION
    yield ("page", *no_cell, *no_section)
    parser = parse_tables(html, first_table_only=(provider == "gcp"))
    for cell in parser.cells:
        yield ("cell", *cell, *no_section)
    for amount in sorted(parser.amounts) if provider == "azure" else ():
        yield ("amount", *no_cell[:AMOUNT], amount, *no_cell[AMOUNT + 1 :], *no_section)
    if provider == "gcp" and ARTICLE_BODY_CLASS in html:
        for section in page_sections(url, html):
            yield ("section", *no_cell, *section)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse page by page, so that memory holds the records of a few pages and not of a whole batch."""
    names = [f.name for f in RECORD_FIELDS]
    types = [_ARROW_TYPES[f.dataType.simpleString()] for f in RECORD_FIELDS]
    for batch in batches:
        facts = batch.select([f.name for f in PAGE_FIELDS])
        records: list[tuple] = []
        pages: list[int] = []
        characters = 0
        for i in range(batch.num_rows):
            url, provider, html = (batch[c][i].as_py() for c in ("url", "provider", "html"))
            found = list(_page_records(url, provider, html or ""))
            records += found
            pages += [i] * len(found)
            characters += len(html or "")
            if characters >= CHARACTERS_AT_ONCE or i == batch.num_rows - 1:
                columns = [pa.array(c, t) for c, t in zip(zip(*records), types)]
                yield pa.RecordBatch.from_arrays(
                    [*facts.take(pa.array(pages)).columns, *columns], names=[*facts.schema.names, *names]
                )
                records, pages, characters = [], [], 0


def parse_pages(latest: DataFrame) -> DataFrame:
    """One pass over the latest captures giving page, cell, amount and section records.

    ``record`` is 'page' (one per capture, with its landing facts), 'cell'
    (one per table cell: Azure pages give every table, GCP pages their first),
    'amount' (one per different data-amount attribute anywhere on an Azure page)
    or 'section' (one per article-body child of a GCP index page).  Every
    record repeats the page's url, provider and fetched_at.
    """
    return latest.select("url", "provider", "html", "fetched_at", "copies", "changed").mapInArrow(
        _parse_batches, PARSED_SCHEMA
    )
