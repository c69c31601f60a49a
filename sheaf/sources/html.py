"""Rows and cells of HTML tables, decoded on the executors.

A fetched page is one row of a ``(page_id, html)`` table.  ``extract_rows``
turns every page into one output row per row element (``<tr>`` by default)
with the texts of its cell elements (``<span>`` by default).  Pages are parsed
independently inside ``mapInArrow`` with the standard library's tolerant
``html.parser``, so the work spreads over the partitions of the page table and
nothing passes through the driver.  Everything after the parse (headers,
typing, statistics) is ordinary Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sheaf.sources.tables import spread_small

# Output rows are handed back to Spark in chunks of this many rows.
_CHUNK_ROWS = 4096


# Elements that never have an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Start tags that close an open element of the same kind, unless a new table or list began in it.
_SIBLINGS = {"tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "li": {"li"}}
_CONTAINERS = {"table", "ul", "ol", "menu"}


class _TableRows(HTMLParser):
    """Collects the text of cell elements inside row elements.

    A cell's text is all text below it, nested cells included, so an outer
    cell repeats the text of the cells inside it; an outer row likewise has the
    cells of the rows inside it.  The end of an element closes everything left
    open in it, and a new row or cell of a table closes its unclosed
    predecessor, as HTML's implied end tags do.
    """

    def __init__(self, row_tag: str, cell_tag: str):
        super().__init__(convert_charrefs=True)
        self.row_tag = row_tag
        self.cell_tag = cell_tag
        self._rows: list[list[list[str]]] = []
        self._open: list[str] = []
        self._count: Counter[str] = Counter()
        self._open_rows: list[list[list[str]]] = []
        self._open_cells: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        self._close_sibling(tag)
        self._begin(tag)
        if tag in _VOID:
            self._end()

    def handle_startendtag(self, tag, attrs):
        self._begin(tag)
        self._end()

    def handle_endtag(self, tag):
        if self._count[tag]:
            while self._end() != tag:
                pass

    def handle_data(self, data):
        for cell in self._open_cells:
            cell.append(data)

    def _close_sibling(self, tag):
        siblings = _SIBLINGS.get(tag, {tag} if tag == self.row_tag else set())
        if not any(self._count[t] for t in siblings):
            return
        for open_tag in reversed(self._open):
            if open_tag in siblings:
                self.handle_endtag(open_tag)
                return
            if open_tag in _CONTAINERS:
                return

    def _begin(self, tag):
        self._open.append(tag)
        self._count[tag] += 1
        if tag == self.row_tag:
            self._open_rows.append([])
            self._rows.append(self._open_rows[-1])
        elif tag == self.cell_tag:
            self._open_cells.append([])
            for row in self._open_rows:
                row.append(self._open_cells[-1])

    def _end(self) -> str:
        tag = self._open.pop()
        self._count[tag] -= 1
        if tag == self.row_tag:
            self._open_rows.pop()
        elif tag == self.cell_tag:
            self._open_cells.pop()
        return tag

    def finish(self) -> list[list[str]]:
        self.close()
        return [["".join(cell).strip() for cell in row] for row in self._rows]


def parse_table_rows(html: str | None, row_tag: str = "tr", cell_tag: str = "span",
                     drop_empty: bool = True) -> list[list[str]]:
    """Row cell texts of one page, entities decoded and whitespace stripped."""
    if html is None:
        return []
    parser = _TableRows(row_tag.lower(), cell_tag.lower())
    parser.feed(html)
    rows = parser.finish()
    if drop_empty:
        rows = [[c for c in row if c] for row in rows]
    return rows


def extract_rows(pages: DataFrame, row_tag: str = "tr", cell_tag: str = "span",
                 drop_empty: bool = True, id_col: str = "page_id", html_col: str = "html",
                 keep: list[str] | None = None, spread: bool | None = None) -> DataFrame:
    """One row per row element of each page: ``(page_id, row_idx, cells, *keep)``.

    ``row_idx`` counts row elements from 0 in document order.  With
    ``drop_empty`` empty cells are removed, so later cells shift left; without
    it they stay as empty strings.  ``keep`` names page columns copied to every
    output row (for example the address), which saves a join afterwards.
    ``spread`` says whether to spread the pages over the cores first (decide
    it on the page table scan with ``needs_spread``).
    Filter and project the page table before calling this: Spark cannot push
    anything through the Python step.
    """
    keep = list(keep or [])
    in_schema = pages.select(id_col, html_col, *keep).schema
    out_schema = T.StructType([
        in_schema[id_col],
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ] + [in_schema[k] for k in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = batch.select([id_col, *keep])
            page: list[int] = []
            row_idx: list[int] = []
            found: list[list[str]] = []

            def taken() -> pa.RecordBatch:
                own, *rest = copied.take(pa.array(page, pa.int64())).columns
                cells = pa.array(found, pa.list_(pa.string()))
                return pa.RecordBatch.from_arrays([own, pa.array(row_idx, pa.int64()), cells, *rest], out_schema.names)

            # Only one page at a time becomes Python text: a batch may hold thousands of them.
            for i, doc in enumerate(batch[html_col]):
                for idx, cells in enumerate(parse_table_rows(doc.as_py(), row_tag, cell_tag, drop_empty)):
                    page.append(i)
                    row_idx.append(idx)
                    found.append(cells)
                    if len(page) >= _CHUNK_ROWS:
                        yield taken()
                        page, row_idx, found = [], [], []
            if page:
                yield taken()

    return spread_small(pages.select(id_col, html_col, *keep), spread).mapInArrow(run, out_schema)
