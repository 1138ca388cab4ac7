"""Class-list records against a plain-Python reading of the pages (regular
expressions over the table rows), over every page of two table sets."""

import html
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from forklore.plans import enrollment

YEARS = {"FF": "First-year", "SO": "Sophomore", "JR": "Junior", "SR": "Senior",
         "TF": "Transfer", "XR": "Cross-registered"}


def cell_text(cell):
    return html.unescape(re.sub(r"<[^>]*>", "", cell)).strip()


def plain(root):
    out = {}
    for page in pq.read_table(os.path.join(root, "enrollment_pages.parquet")).to_pylist():
        table = re.search(r'<table id="pg0_V_ggClassList".*?</table>', page["html"], re.S)
        if not table:
            continue
        rows = re.findall(r"<tr>(.*?)</tr>", table.group(0), re.S)
        headers = [r for r in rows if "<th" in r]
        if len(headers) != 1:
            continue
        names = [cell_text(h) or f"_{i}" for i, h in
                 enumerate(re.findall(r"<th[^>]*>(.*?)</th>", headers[0], re.S))]
        data = [re.findall(r"<td[^>]*>(.*?)</td>", r, re.S) for r in rows if "<th" not in r]
        data = [d for d in data if len(d) == len(names)]
        for row_idx, cells in enumerate(data):
            img = next(((c, re.search(r'<img[^>]*src="([^"]*)"', c).group(1)) for c in cells
                        if "<img" in c), None)
            if img is None:
                continue
            m = re.match(r"(.+?), (\S+)", cell_text(img[0]).replace("_", " "))
            by_name = dict(zip(names, (cell_text(c) for c in cells)))
            status = re.search(r"(\w+)", by_name.get("Status", ""))
            if not m or not status or status.group(1) != "Registered":
                continue
            first, last = m.group(2), m.group(1)
            ext = re.search(r"(\.[^.]+)$", img[1])
            full = f"{first} {last}"
            out[(page["page_id"], row_idx)] = (
                first, last, YEARS.get(by_name.get("Class")), img[1],
                full + ext.group(1) if ext else None,
                unicodedata.normalize("NFD", first).lower())
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_records_equal_plain_python(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    want = plain(root)
    recs = enrollment.enrollment_records(spark, root).collect()
    keys = {(r.page_id, r.row_idx): r.first_key for r in enrollment.name_keys(spark, root).collect()}
    got = {(r.page_id, r.row_idx): (r.first_name, r.last_name, r.year, r.image_src, r.image_dst,
                                    keys[(r.page_id, r.row_idx)]) for r in recs}
    assert got == want
    assert len(want) > 50
