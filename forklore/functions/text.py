"""Column expressions over text, shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, newlines included."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+\z", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space."""
    return col.rlike(rf"(?U)^{WS}*\z")


def whole_json(text: Column, schema: str) -> Column:
    """`text` read as one JSON document of type `schema`; null when it is none or
    when anything follows the document. The reader stops after the first document,
    so the text is read as a field with another one behind it. What fits there but is
    no JSON value by itself, such as a document and a second field, is no array of
    one item. Options are named because without any the optimizer would parse the
    text once for each field."""
    framed = F.concat(F.lit('{"document":'), text, F.lit(',"end":true}'))
    parsed = F.from_json(framed, f"struct<document:{schema},end:boolean>", {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone & parsed["end"], parsed["document"])


def first_line(col: Column) -> Column:
    """The text up to, not including, its first newline."""
    return F.substring_index(col, "\n", 1)


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def file_extension(path: Column) -> Column:
    """The final path segment's last `.` and what follows; empty when that
    segment has no `.` after its first character (`.gitignore` has none)."""
    name = F.regexp_extract(path, r"([^/]*)\z", 1)
    return F.regexp_extract(name, r"^.+?(\.[^.]*)\z", 1)


def strip_extension(path: Column) -> Column:
    """The path without `file_extension(path)`."""
    return path.substr(F.lit(1), F.length(path) - F.length(file_extension(path)))


def truthy(value: Column) -> Column:
    """Python truthiness of a JSON value held in a variant: null, false, 0,
    empty strings, arrays and objects are false, anything else is true."""
    text = F.to_json(value)
    return F.coalesce(
        ~text.isin("null", "false", "0", "0.0", "-0", "-0.0", '""', "[]", "{}"),
        F.lit(False),
    )


def present(value: Column) -> Column:
    """True when a variant holds a value that is not JSON null."""
    return F.coalesce(~F.is_variant_null(value) & value.isNotNull(), F.lit(False))


def html_escape(col: Column) -> Column:
    """Escape text for HTML element content and quoted attribute values."""
    out = col
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                        ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
