"""Made-up notebooks for the tests: a starter copy and student copies."""

from __future__ import annotations

import json

SPEC = ("cs1", "hw1", "origin")


def notebook(cells, as_string=False) -> bytes:
    out = []
    for c in cells:
        kind, text = c[0], c[1]
        meta = c[2] if len(c) > 2 else {}
        source = text if as_string else text.splitlines(keepends=True)
        cell = {"cell_type": kind, "metadata": meta, "source": source}
        if kind == "code":
            cell.update(outputs=[{"output_type": "stream", "text": ["big output\n"]}],
                        execution_count=1)
        out.append(cell)
    doc = {"cells": out, "metadata": {"kernelspec": {"name": "python3"}},
           "nbformat": 4, "nbformat_minor": 2}
    return json.dumps(doc).encode()


TEMPLATE = [
    ("markdown", "# Day 1\nIntro text"),
    ("markdown", "### Exercise 1\nWhat is a list?\n"),
    ("code", ""),
    ("markdown", "### Exercise 2\nName two sorting algorithms please.\n", {"allow_multi_cell": True}),
    ("code", ""),
    ("markdown", "### Exercise 3 (Optional)\nExplain recursion in your own words.\n"),
    ("markdown", ""),
    ("markdown", "## Quick poll\nHow long did this take?\n"),
    ("markdown", ""),
]


def files_rows():
    """(course, assignment, login, path, content) rows."""
    c, a, starter = SPEC
    students = {
        # answers every prompt; the multi-cell answer spans two cells
        "amy": [TEMPLATE[0], TEMPLATE[1], ("code", "x = [1, 2]"), TEMPLATE[3],
                ("code", "bubble"), ("markdown", "and merge"), TEMPLATE[5],
                ("markdown", "a function calling itself"), TEMPLATE[7], ("markdown", "2 hours")],
        # whitespace and empty answers; prompt 2 typed with a few edits
        "bob": [TEMPLATE[0], TEMPLATE[1], ("code", "   \n"), ("markdown",
                "### Exercise 2\nName two sorting algorithm please!!\n"), ("code", ""),
                TEMPLATE[5], ("markdown", "  "), TEMPLATE[7], ("markdown", "ab")],
        # deleted prompts 1 and 2; poll answer split over two cells
        "cat": [TEMPLATE[0], TEMPLATE[5], ("markdown", "same"), TEMPLATE[7],
                ("markdown", "a"), ("markdown", "b")],
        # same answer as cat to prompt 3 (for de-duplication)
        "dan": [TEMPLATE[0], TEMPLATE[5], ("markdown", "same"), TEMPLATE[7], ("markdown", "ab")],
    }
    rows = [(c, a, starter, "day1.ipynb", notebook(TEMPLATE))]
    for login, cells in students.items():
        rows.append((c, a, login, "day1.ipynb", notebook(cells, as_string=(login == "bob"))))
    rows.append((c, a, "eve", "day1.ipynb", b'{"cells": [ {"cell_type": "markdown"'))  # cut off
    rows.append((c, a, "fay", "day1.ipynb", json.dumps({"cells": []}).encode()))
    rows.append((c, a, "gus", "day1.ipynb", b"\xff\xfe not utf-8"))
    rows.append((c, a, "amy", "notes.md", b"# not a notebook"))
    return rows


FILES_SCHEMA = "course string, assignment string, login string, path string, content binary"
SPECS_SCHEMA = "course string, assignment string, starter_folder string"
