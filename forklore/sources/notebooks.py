"""Jupyter notebooks stored in the file tree, read as tables.

Notebooks are parsed on the executors with a declared schema that names only
what the jobs use (each cell's type, source and metadata), so the JSON reader
skips cell outputs instead of materialising them, and no shuffle ever moves
them. `source` and `metadata` are read as variants because `source` may be a
list of lines or one string and metadata holds free-form flags. A file that is
not UTF-8 JSON with a top-level `cells` array goes to a rejects table with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.text import first_line, whole_json

KEYS = ["course", "assignment", "login", "notebook"]
CELL = "struct<cell_type:string,source:variant,metadata:variant>"


def _text() -> F.Column:
    return F.col("content").cast("string")


def _cells() -> F.Column:
    """The notebook's cells, null when it is unreadable. One cell that is no object
    makes the reader give up on the whole array; only then are cells read one by
    one, and such a cell has no type and no text."""
    text = F.when(F.is_valid_utf8(_text()), _text())
    one_by_one = F.transform(
        whole_json(text, "struct<cells:array<variant>>")["cells"],
        lambda cell: F.struct(F.try_variant_get(cell, "$.cell_type", "string").alias("cell_type"),
                              F.try_variant_get(cell, "$.source", "variant").alias("source"),
                              F.try_variant_get(cell, "$.metadata", "variant").alias("metadata")))
    return F.coalesce(whole_json(text, f"struct<cells:array<{CELL}>>")["cells"], one_by_one)


def _reason() -> F.Column:
    text = _text()
    return (F.when(F.col("content").isNull(), F.lit("no content"))
            .when(~F.is_valid_utf8(text), F.lit("not UTF-8"))
            .when(whole_json(text, "variant").isNull(), F.lit("not one valid JSON document"))
            .otherwise(F.lit("no cells array at the top level")))


def unreadable_reason() -> F.Column:
    """Why the notebook in `content` cannot be read; null when it can."""
    return F.when(_cells().isNull(), _reason())


def notebook_files(files: DataFrame) -> DataFrame:
    """The `.ipynb` files (exact case), with the path as `notebook`."""
    return (files.filter(F.col("path").endswith(".ipynb"))
            .withColumnRenamed("path", "notebook"))


def notebook_rejects(files: DataFrame) -> DataFrame:
    """Notebooks that cannot be read, with the reason."""
    nb = notebook_files(files).withColumn("cells", _cells())
    return nb.filter(F.col("cells").isNull()).select(*KEYS, _reason().alias("reason"))


def envelope(content: F.Column) -> F.Column:
    """The notebook's top-level keys other than `cells`, as JSON."""
    as_map = F.try_variant_get(F.try_parse_json(content.cast("string")), "$", "map<string,variant>")
    return F.to_json(F.map_filter(as_map, lambda k, v: k != F.lit("cells")))


def cell_text(source: F.Column) -> F.Column:
    """`source` joined with no separator when it is a list of strings, the
    string itself when it is a string, and the empty string otherwise."""
    as_list = F.try_variant_get(source, "$", "array<string>")
    as_text = F.try_variant_get(source, "$", "string")
    return F.coalesce(F.array_join(as_list, ""), as_text, F.lit(""))


def parse_cells(files: DataFrame, with_envelope: F.Column | None = None) -> DataFrame:
    """Every readable notebook parsed once: one row per cell with the
    notebook's cell count, and one row with a null `cell_idx` for a notebook
    without cells. Columns other than the file's key and content are kept.

    `with_envelope` is a condition over the file row; where it holds, the
    notebook's envelope is kept on its first row (else `envelope` is null).
    """
    nb = notebook_files(files).withColumn("cells", _cells()).filter(F.col("cells").isNotNull())
    extra = [c for c in nb.columns if c not in (*KEYS, "content", "cells")]
    env = F.when(with_envelope, envelope(F.col("content"))) if with_envelope is not None \
        else F.lit(None).cast("string")
    exploded = nb.select(*KEYS, *extra, F.size("cells").alias("n_cells"), env.alias("envelope"),
                         F.posexplode_outer("cells").alias("cell_idx", "cell"))
    text = F.when(F.col("cell_idx").isNotNull(), cell_text(F.col("cell.source")))
    first_row = F.col("cell_idx").isNull() | (F.col("cell_idx") == 0)
    return exploded.select(
        *KEYS, *extra, "n_cells", F.when(first_row, F.col("envelope")).alias("envelope"),
        F.col("cell_idx").cast("int").alias("cell_idx"),
        F.col("cell.cell_type").alias("cell_type"), text.alias("text"),
        first_line(text).alias("first_line"), F.col("cell.metadata").alias("metadata"))


def readable_notebooks(files: DataFrame) -> DataFrame:
    """Readable notebooks with their cell count and envelope."""
    nb = notebook_files(files).withColumn("cells", _cells()).filter(F.col("cells").isNotNull())
    return nb.select(*KEYS, F.size("cells").alias("n_cells"),
                     envelope(F.col("content")).alias("envelope"))


def notebook_cells(files: DataFrame, with_metadata: bool = True) -> DataFrame:
    """One row per cell of every readable notebook.

    Columns: course, assignment, login, notebook, cell_idx, cell_type, text,
    first_line, and with `with_metadata` the cell's `metadata` as a variant.
    """
    cells = parse_cells(files.select(*KEYS[:3], "path", "content")).filter(
        F.col("cell_idx").isNotNull())
    cols = [*KEYS, "cell_idx", "cell_type", "text", "first_line"]
    return cells.select(*cols, *(["metadata"] if with_metadata else []))
