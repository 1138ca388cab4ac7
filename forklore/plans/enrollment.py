"""Enrollment jobs over a folder of tables: class lists, decks and photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forklore.operators import enrollment as O
from forklore.session import stored_table
from forklore.sources import html_tables as H
from forklore.tables import Tables


def parsed(t: Tables, cut_lineage: bool = True) -> DataFrame:
    """The class-list pages parsed once per job; with `cut_lineage` the parsed
    records are written as a table below the checkpoint folder so that every
    branch reads them instead of running the HTML parser again."""
    records = H.parse_pages(t.enrollment_pages)
    if cut_lineage:
        records = stored_table(records, "class_list_cells")
    return records


def records(t: Tables, pages: DataFrame | None = None) -> DataFrame:
    return O.enrollment_records(H.html_tables(parsed(t) if pages is None else pages))


def sections(t: Tables, pages: DataFrame | None = None) -> DataFrame:
    return O.course_sections(H.table_titles(parsed(t) if pages is None else pages))


def html_tables(spark: SparkSession, root: str) -> DataFrame:
    return H.html_tables(parsed(Tables(spark, root), cut_lineage=False))


def html_table_rejects(spark: SparkSession, root: str) -> DataFrame:
    return H.table_rejects(parsed(Tables(spark, root), cut_lineage=False))


def course_sections(spark: SparkSession, root: str) -> DataFrame:
    return sections(Tables(spark, root))


def enrollment_records(spark: SparkSession, root: str) -> DataFrame:
    return records(Tables(spark, root))


def name_keys(spark: SparkSession, root: str) -> DataFrame:
    return O.name_keys(records(Tables(spark, root)))


def parse_nicknames(spark: SparkSession, root: str) -> DataFrame:
    return O.parse_nicknames(Tables(spark, root).nickname_lines)


def nicknamed(t: Tables, pages: DataFrame | None = None) -> DataFrame:
    return O.apply_nicknames(records(t, pages), O.parse_nicknames(t.nickname_lines))


def apply_nicknames(spark: SparkSession, root: str) -> DataFrame:
    return nicknamed(Tables(spark, root))


def enrollment_flashcards(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = parsed(t)
    return O.flashcard_deck(records(t, pages), sections(t, pages))


def enrollment_photo_sync(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = parsed(t)
    return O.photo_sync(records(t, pages), sections(t, pages))


def enrollment_contact_sheets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = parsed(t)
    return O.contact_sheets(records(t, pages), sections(t, pages), nicknamed(t, pages))


def contact_sheet_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = parsed(t)
    return O.contact_sheet_entries(records(t, pages), sections(t, pages))


# Reference SQL (DuckDB dialect) for the nickname parser; the tests compare
# the job with it.
NICKNAME_LINES_SQL = """
SELECT line_no,
       regexp_extract(line, '^(?s)(.+?)\\s*["“](.+)["”]\\s*(.+)', 1) AS first_name,
       regexp_extract(line, '^(?s)(.+?)\\s*["“](.+)["”]\\s*(.+)', 2) AS nickname,
       regexp_extract(line, '^(?s)(.+?)\\s*["“](.+)["”]\\s*(.+)', 3) AS last_name
FROM nickname_lines
WHERE regexp_matches(line, '^(?s)(.+?)\\s*["“](.+)["”]\\s*(.+)')
"""
