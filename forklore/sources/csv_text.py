"""CSV documents held in a string column, split into records.

Spark's CSV reader works on files, not on a column holding whole documents,
and `from_csv` reads a single record. Each document is split here by the
standard library's `csv` module: standard quoting, fields holding commas, quotes
and line breaks, CRLF or LF records, a leading byte-order mark ignored. Empty
lines give no record.

The UDF takes rows, not Arrow batches. Spark hands over a hundred rows at a time, but
an Arrow batch holds up to 10,000, and so many documents and all their fields
would have to fit into a Python worker at once.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)


def split_records(text: str | None) -> list[list[str]] | None:
    if text is None:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(max(len(text), 131_072))  # an answer may be of any length
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


_records = F.udf(split_records, ArrayType(ArrayType(StringType())), useArrow=False)


def csv_records(col: Column | str) -> Column:
    """array<array<string>>: the document's records, header included."""
    return _records(F.col(col) if isinstance(col, str) else col)
