"""Table extraction from stored web pages.

``extract_page_nodes`` turns a DataFrame of pages into one node per table,
one per table row (``tr``) and one per ``h2`` heading, in a single ``mapInPandas`` pass on
the executors.  The only Python here is a small event handler on top of the
standard library's ``html.parser``; selecting tables, headers and cells is
done afterwards with DataFrame expressions.

Tables and headings share one document-order counter (``doc_pos``), so a
query can ask for "the first table after this heading".  Cells whose closing
tag is omitted end where the next cell, row, table section or table end
begins, as the HTML parsing rules say; a row outside any section is treated
as a body row, as HTML parsers insert the implied ``tbody``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's parser to the Python workers with the task, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLAIN_CELL = re.compile(r"<(t[dh])>([^<&]*)</\1>")
_PLAIN_ROW = re.compile(r"<tr>\s*(?:<(t[dh])>[^<&]*</\1>\s*)++</tr>")
_SECTIONS = ("thead", "tbody", "tfoot")
_RAW_TEXT = ("script", "style")
#: Nodes, about, that a task hands on together.
NODES_AT_ONCE = 5_000

NODE_SCHEMA = (
    "kind string, doc_pos int, table_pos int, table_id string, classes array<string>, "
    "row_pos int, section string, cells array<string>, cell_tags array<string>, "
    "link_texts array<string>, link_hrefs array<string>, heading string, error string"
)


def collapse_text(text: str) -> str:
    """Runs of white space (no-break space included) to one space, trimmed."""
    return " ".join(text.split())


class _Cell:
    __slots__ = ("tag", "parts", "link_parts", "link_href", "in_link")

    def __init__(self, tag: str):
        self.tag = tag
        self.parts: list[str] = []
        self.link_parts: list[str] | None = None
        self.link_href: str | None = None
        self.in_link = False


class _Row:
    __slots__ = ("pos", "section", "cells")

    def __init__(self, pos: int, section: str):
        self.pos = pos
        self.section = section
        self.cells: list[_Cell] = []


class _Table:
    __slots__ = ("pos", "doc_pos", "table_id", "classes", "section", "row", "cell", "n_rows")

    def __init__(self, pos: int, doc_pos: int, attrs: dict[str, str | None]):
        self.pos = pos
        self.doc_pos = doc_pos
        self.table_id = attrs.get("id")
        self.classes = (attrs.get("class") or "").split()
        self.section: str | None = None
        self.row: _Row | None = None
        self.cell: _Cell | None = None
        self.n_rows = 0


class _PageScanner(HTMLParser):
    """Collects table rows and h2 headings of one page in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.counter = 0
        self.n_tables = 0
        self.open: list[_Table] = []
        self.nodes: list[tuple] = []
        self.heading: list[str] | None = None
        self.heading_pos = 0
        self.raw_depth = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, so lines aren't counted."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Takes rows and cells that hold nothing but text in one go; most of a table is made of them."""
        row = _PLAIN_ROW.match(self.rawdata, i) if self._reads_only_cells() else None
        if row is not None:
            self._add_plain_row(_PLAIN_CELL.findall(row[0]))
            return row.end()
        cell = _PLAIN_CELL.match(self.rawdata, i)
        if cell is None:
            return super().parse_starttag(i)
        while cell is not None:
            tag, text = cell.groups()
            self.handle_starttag(tag, [])
            if text:
                self.handle_data(text)
            self.handle_endtag(tag)
            i = cell.end()
            cell = _PLAIN_CELL.match(self.rawdata, i)
        return i

    def _reads_only_cells(self) -> bool:
        """Whether text counts for nothing but the cells of one table that is not nested."""
        return len(self.open) == 1 and self.heading is None and not self.raw_depth

    def _add_plain_row(self, cells: list[tuple[str, str]]) -> None:
        t = self.open[-1]
        self._close_row(t)
        t.n_rows += 1
        texts = [collapse_text(text) for _, text in cells]
        none = [None] * len(cells)
        self.nodes.append(
            ("row", t.doc_pos, t.pos, t.table_id, t.classes, t.n_rows, t.section or "tbody",
             texts, [tag for tag, _ in cells], none, none, None, None)
        )

    # Closing helpers follow the implied end-tag rules of HTML tables.
    def _close_cell(self, t: _Table) -> None:
        if t.cell is not None and t.row is not None:
            t.row.cells.append(t.cell)
        t.cell = None

    def _close_row(self, t: _Table) -> None:
        self._close_cell(t)
        r = t.row
        if r is not None:
            self.nodes.append(
                (
                    "row",
                    t.doc_pos,
                    t.pos,
                    t.table_id,
                    t.classes,
                    r.pos,
                    r.section,
                    [collapse_text("".join(c.parts)) for c in r.cells],
                    [c.tag for c in r.cells],
                    [None if c.link_parts is None else "".join(c.link_parts) for c in r.cells],
                    [c.link_href for c in r.cells],
                    None,
                    None,
                )
            )
        t.row = None

    def _open_row(self, t: _Table) -> None:
        t.n_rows += 1
        t.row = _Row(t.n_rows, t.section or "tbody")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _RAW_TEXT:
            self.raw_depth += 1
            return
        t = self.open[-1] if self.open else None
        if tag == "table":
            self.n_tables += 1
            self.counter += 1
            table = _Table(self.n_tables, self.counter, dict(attrs))
            self.open.append(table)
            self.nodes.append(
                ("table", table.doc_pos, table.pos, table.table_id, table.classes,
                 None, None, None, None, None, None, None, None)
            )
        elif t is not None and tag in _SECTIONS:
            self._close_row(t)
            t.section = tag
        elif t is not None and tag == "tr":
            self._close_row(t)
            self._open_row(t)
        elif t is not None and tag in ("td", "th"):
            self._close_cell(t)
            if t.row is None:
                self._open_row(t)
            t.cell = _Cell(tag)
        elif tag == "a" and t is not None and t.cell is not None:
            cell = t.cell
            href = dict(attrs).get("href")
            if cell.link_parts is None and href is not None:
                cell.link_parts = []
                cell.link_href = href
                cell.in_link = True
        elif tag == "h2" and self.heading is None:
            self.counter += 1
            self.heading_pos = self.counter
            self.heading = []

    def handle_endtag(self, tag: str) -> None:
        if tag in _RAW_TEXT:
            self.raw_depth = max(0, self.raw_depth - 1)
            return
        t = self.open[-1] if self.open else None
        if tag == "table" and t is not None:
            self._close_row(t)
            self.open.pop()
        elif t is not None and tag in _SECTIONS:
            self._close_row(t)
            t.section = None
        elif t is not None and tag == "tr":
            self._close_row(t)
        elif t is not None and tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "a" and t is not None and t.cell is not None:
            t.cell.in_link = False
        elif tag == "h2" and self.heading is not None:
            text = collapse_text("".join(self.heading))
            self.nodes.append(
                ("heading", self.heading_pos, None, None, None, None, None,
                 None, None, None, None, text, None)
            )
            self.heading = None

    def handle_data(self, data: str) -> None:
        if self.raw_depth:
            return
        if self.heading is not None:
            self.heading.append(data)
        # The text of a nested table is also text of the cells around it.
        for table in self.open:
            cell = table.cell
            if cell is not None:
                cell.parts.append(data)
                if cell.in_link and cell.link_parts is not None:
                    cell.link_parts.append(data)

    def finish(self) -> list[tuple]:
        self.close()
        while self.open:
            self._close_row(self.open[-1])
            self.open.pop()
        if self.heading is not None:
            self.handle_endtag("h2")
        return self.nodes


def scan_page(html: str | None) -> list[tuple]:
    """Table rows and h2 headings of one page, as tuples of ``NODE_SCHEMA``.

    A page that cannot be read yields one ``error`` node instead of failing
    the job.
    """
    if html is None:
        return []
    try:
        scanner = _PageScanner()
        scanner.feed(html)
        return scanner.finish()
    except Exception as exc:  # one bad page must not stop the others
        return [("error",) + (None,) * 11 + (f"{type(exc).__name__}: {exc}",)]


_NODE_COLUMNS = [
    "kind", "doc_pos", "table_pos", "table_id", "classes", "row_pos", "section",
    "cells", "cell_tags", "link_texts", "link_hrefs", "heading", "error",
]


def extract_page_nodes(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Parse every page of ``pages`` into table-row and heading nodes.

    All columns of ``pages`` except the HTML are carried onto each node, so
    keys such as the url or the linking area name stay attached.  A task holds
    the nodes of a few pages at a time, however many pages it parses.
    """
    keep = [c for c in pages.columns if c != html_col]
    keep_fields = [f for f in pages.schema.fields if f.name != html_col]
    keep_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep_fields)
    schema = f"{keep_ddl}, {NODE_SCHEMA}" if keep_ddl else NODE_SCHEMA

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out_rows: list[tuple] = []
            carried = batch[keep].itertuples(index=False, name=None)
            for carry, html in zip(carried, batch[html_col]):
                html_text = None if html is None or (isinstance(html, float)) else html
                for node in scan_page(html_text):
                    out_rows.append(carry + node)
                if len(out_rows) >= NODES_AT_ONCE:
                    yield pd.DataFrame(out_rows, columns=keep + _NODE_COLUMNS)
                    out_rows = []
            yield pd.DataFrame(out_rows, columns=keep + _NODE_COLUMNS)

    return pages.mapInPandas(parse, schema)
