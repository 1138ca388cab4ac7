"""The screenshot work list for students' project sites."""

from __future__ import annotations

import csv

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from forklore.functions.shipping import ship_by_value
from forklore.functions.text import strip

ship_by_value(__name__)

URL_HEADER = "heroku url"
# Screen sizes to capture: the default (no device) and one phone.
DEVICES = (None, "iPhone 8")


def _fields(line: str | None) -> list[str] | None:
    if line is None:
        return None
    csv.field_size_limit(max(len(line), 131_072))  # a field may be of any length
    rows = list(csv.reader([line]))
    return rows[0] if rows else []


@pandas_udf(ArrayType(StringType()))
def csv_fields(lines: pd.Series) -> pd.Series:
    """The fields of one CSV record (standard quoting)."""
    return lines.map(_fields)


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """Each line once (repeated rows are copies), split into fields, with the
    1-based position of its sheet's URL column (null when the sheet has none).
    The position comes from the header line through a window over the sheet,
    so the lines are split only once."""
    lines = (sheets.dropDuplicates(["sheet_id", "line_no"])
             .select("sheet_id", "course", "line_no", csv_fields("line").alias("fields")))
    position = F.array_position(F.transform("fields", lambda f: F.lower(strip(f))), F.lit(URL_HEADER))
    in_header = F.when(F.col("line_no") == 0, F.nullif(position, F.lit(0)))
    return lines.withColumn("url_pos", F.max(in_header).over(Window.partitionBy("sheet_id"))
                            .cast("int"))


def sheet_errors(lines: DataFrame) -> DataFrame:
    """Sheets without a URL column (or without a header line)."""
    return (lines.filter(F.col("url_pos").isNull())
            .select("sheet_id", "course").distinct()
            .select("sheet_id", "course", F.lit(f"no '{URL_HEADER}' column").alias("error")))


def site_manifest(lines: DataFrame, extra: tuple[str, str] | None = None) -> DataFrame:
    """One row per listed site and device: name, trimmed URL, device and the
    screenshot file name. `extra` adds one (name, url) site on every sheet."""
    with_url = lines.filter(F.col("url_pos").isNotNull())
    records = (with_url.filter(F.col("line_no") > 0)
               .select("sheet_id", "line_no", F.get("fields", 0).alias("name"),
                       strip(F.get("fields", F.col("url_pos") - 1)).alias("url")))
    if extra is not None:
        extras = (with_url.filter(F.col("line_no") == 0)
                  .select("sheet_id", F.lit(-1).alias("line_no"),
                          F.lit(extra[0]).alias("name"), F.lit(extra[1]).alias("url")))
        records = records.unionByName(extras)
    devices = F.array(*[F.lit(d).cast("string") for d in DEVICES])
    slug = F.replace(F.lower(F.col("device")), F.lit(" "), F.lit("-"))
    file_name = F.when(F.col("device").isNull(), F.concat(F.col("name"), F.lit(".png"))) \
        .otherwise(F.concat(F.col("name"), F.lit("-"), slug, F.lit(".png")))
    return (records.filter(F.coalesce(F.col("url"), F.lit("")) != "")
            .select("sheet_id", "line_no", "name", "url", F.explode(devices).alias("device"))
            .select("sheet_id", F.col("line_no").cast("int").alias("line_no"), "device", "name",
                    "url", file_name.alias("file_name")))
