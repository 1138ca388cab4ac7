"""The site manifest against Python's csv module over whole sheets."""

import csv
import os

import pyarrow.parquet as pq
import pytest

from forklore.plans import documents


def plain(root):
    lines = {}
    for r in pq.read_table(os.path.join(root, "site_sheets.parquet")).to_pylist():
        lines[(r["sheet_id"], r["line_no"])] = r["line"]
    sheets = {}
    for (sheet, no), line in lines.items():
        sheets.setdefault(sheet, {})[no] = next(csv.reader([line]), [])
    out = {}
    for sheet, rows in sheets.items():
        header = [f.strip().lower() for f in rows.get(0, [])]
        if "heroku url" not in header:
            continue
        pos = header.index("heroku url")
        for no, fields in rows.items():
            if no == 0:
                continue
            url = fields[pos].strip() if pos < len(fields) else ""
            if not url:
                continue
            name = fields[0] if fields else None
            out[(sheet, no, None)] = (name, url, f"{name}.png")
            out[(sheet, no, "iPhone 8")] = (name, url, f"{name}-iphone-8.png")
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_site_manifest_equals_plain_python(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    got = {(r.sheet_id, r.line_no, r.device): (r.name, r.url, r.file_name)
           for r in documents.site_capture_manifest(spark, root).collect()}
    want = plain(root)
    assert got == want and want
