"""Tables inside saved web pages, as rows of cells.

Spark has no HTML reader, so each page is parsed on the executors with the
standard library's `html.parser`, in Arrow batches through `mapInPandas`. The
parser is a small per-page helper; everything after it is Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)

CLASS_LIST_ID = "pg0_V_ggClassList"

PARSED_SCHEMA = ("page_id long, kind string, row_idx int, col_idx int, `column` string, "
                 "html string, text string, img_src string")


class _TableParser(HTMLParser):
    """Collects the rows of the table with a given id: per cell its tag, inner
    HTML (sliced from the source), text content and first image source. Rows
    of tables nested in a cell are left to that cell's HTML."""

    def __init__(self, source: str, table_id: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.table_id = table_id
        self.line_starts = [0]
        for i, ch in enumerate(source):
            if ch == "\n":
                self.line_starts.append(i + 1)
        self.depth = 0            # table nesting depth inside the target table
        self.found = False
        self.section = None       # thead / tbody / tfoot of the target table
        self.rows: list[dict] = []
        self.row = None
        self.cell = None

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_cell(self, end: int) -> None:
        if self.cell is not None:
            self.cell["html"] = self.source[self.cell["start"]:end].strip()
            self.cell["text"] = "".join(self.cell["chunks"]).strip()
            self.row["cells"].append(self.cell)
            self.cell = None

    def _close_row(self, end: int) -> None:
        self._close_cell(end)
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "img" and self.cell is not None and self.cell["img_src"] is None:
            self.cell["img_src"] = attrs.get("src")
        if tag == "table":
            if self.depth == 0 and not self.found and attrs.get("id") == self.table_id:
                self.found = True
                self.depth = 1
            elif self.depth:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self._close_row(self._offset())
            self.row = {"section": self.section, "cells": []}
        elif tag in ("td", "th"):
            if self.row is None:
                self.row = {"section": self.section, "cells": []}
            self._close_cell(self._offset())
            start = self._offset() + len(self.get_starttag_text() or "")
            self.cell = {"tag": tag, "start": start, "chunks": [], "img_src": None}

    def handle_endtag(self, tag):
        if not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row(self._offset())
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell(self._offset())
        elif tag == "tr":
            self._close_row(self._offset())
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row(self._offset())
            self.section = None

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell["chunks"].append(data)


def parse_table(html: str | None, table_id: str = CLASS_LIST_ID) -> tuple[list[dict], str | None]:
    """Rows of the table with `table_id`, and a reason when there is none."""
    if html is None:
        return [], "no page"
    parser = _TableParser(html, table_id)
    try:
        parser.feed(html)
        parser.close()
    except Exception as exc:
        return [], f"unparsable HTML: {exc}"
    if parser.row is not None or parser.cell is not None:
        parser._close_row(len(html))
    if not parser.found:
        return [], f"no table with id {table_id}"
    return parser.rows, None


def table_records(page_id: int, html: str | None, table_id: str) -> list[tuple]:
    """Output records of one page: `title` (first thead row's text),
    `cell` rows, or one `reject` with the reason in `text`."""
    rows, reason = parse_table(html, table_id)
    out: list[tuple] = []
    head = [r for r in rows if r["section"] == "thead"]
    if head:
        title = "".join(c["text"] for c in head[0]["cells"]) or None
        out.append((page_id, "title", None, None, None, None, title, None))
    if reason is None:
        header_rows = [r for r in rows if any(c["tag"] == "th" for c in r["cells"])]
        if len(header_rows) != 1:
            reason = f"{len(header_rows)} header rows"
        else:
            header = [c for c in header_rows[0]["cells"] if c["tag"] == "th"]
            names = [c["html"] or f"_{i}" for i, c in enumerate(header)]
            data = [[c for c in r["cells"] if c["tag"] == "td"] for r in rows
                    if not any(c["tag"] == "th" for c in r["cells"])]
            data = [r for r in data if len(r) == len(names)]
            if not data:
                reason = "no data row as wide as the header"
            for row_idx, cells in enumerate(data):
                for col_idx, c in enumerate(cells):
                    out.append((page_id, "cell", row_idx, col_idx, names[col_idx],
                                c["html"], c["text"], c["img_src"]))
    if reason is not None:
        out = [r for r in out if r[1] == "title"]
        out.append((page_id, "reject", None, None, None, None, reason, None))
    return out


def _parse_batches(table_id: str):
    columns = ["page_id", "kind", "row_idx", "col_idx", "column", "html", "text", "img_src"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                records.extend(table_records(int(page_id), html, table_id))
            frame = pd.DataFrame.from_records(records, columns=columns)
            yield frame.astype({"row_idx": "Int32", "col_idx": "Int32"})
    return parse


def parse_pages(pages: DataFrame, table_id: str = CLASS_LIST_ID) -> DataFrame:
    """Parse every page once into title, cell and reject records."""
    return pages.select("page_id", "html").mapInPandas(_parse_batches(table_id), PARSED_SCHEMA)


def html_tables(parsed: DataFrame) -> DataFrame:
    """One row per data cell: page_id, row_idx, col_idx, column, html, text, img_src."""
    return (parsed.filter(F.col("kind") == "cell")
            .select("page_id", "row_idx", "col_idx", "column", "html", "text", "img_src"))


def table_rejects(parsed: DataFrame) -> DataFrame:
    """Pages whose table could not be read, with the reason."""
    return parsed.filter(F.col("kind") == "reject").select("page_id", F.col("text").alias("reason"))


def table_titles(parsed: DataFrame) -> DataFrame:
    """The text of each table's first `thead` row."""
    return parsed.filter(F.col("kind") == "title").select("page_id", F.col("text").alias("title"))
