"""Students' README files gathered into one Markdown document per assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.text import strip

A = ["course", "assignment"]
SECTION_END = "\n\n---\n\n"


def demote_headings(text: F.Column) -> F.Column:
    """One space after each leading run of `#`; then, if the document has a
    level-one heading, every heading moves down a level. Lines are split on
    `\\n` only, and fenced code is not special."""
    spaced = F.regexp_replace(text, r"(?md)^(#+)[ \t]*", "$1 ")
    return F.when(spaced.rlike(r"(?md)^# "), F.regexp_replace(spaced, r"(?md)^#", "##")) \
        .otherwise(spaced)


def readme_sections(named: DataFrame, repos: DataFrame) -> DataFrame:
    """Each README as a section titled with the student's name.

    A leading `# ` line is the title; no title, or `# About Me`, becomes
    `# <name>`, and a title without the name gets ` (<name>)`.
    """
    text = strip(F.coalesce(F.col("readme"), F.lit("")))
    has_title = text.startswith("# ")
    title = F.when(has_title, F.substring_index(text, "\n", 1))
    body = F.when(has_title & text.contains("\n"),
                  F.expr("substr(text, instr(text, '\n') + 1)")) \
        .when(has_title, F.lit("")).otherwise(text)
    named_title = F.when(F.col("title").isNull() | (F.col("title") == "# About Me"),
                         F.concat(F.lit("# "), F.col("display_name"))).otherwise(F.col("title"))
    full_title = F.when(F.col("t").contains(F.col("display_name")), F.col("t")) \
        .otherwise(F.concat(F.col("t"), F.lit(" ("), F.col("display_name"), F.lit(")")))
    return (named.join(repos.select("repo_id", "readme"), "repo_id")
            .withColumn("text", text)
            .select(*A, "repo_id", "login", "display_name", title.alias("title"), body.alias("body"))
            .withColumn("t", named_title)
            .select(*A, "repo_id", "login", "display_name",
                    demote_headings(F.concat(full_title, F.lit("\n"), F.col("body"))).alias("section")))


def collate_readmes(sections: DataFrame, students: DataFrame) -> DataFrame:
    """One document per assignment: the sections of `students`, ordered by
    display name, login and repository, each followed by a horizontal rule."""
    kept = sections.join(students.select(*A, "repo_id"), [*A, "repo_id"], "left_semi")
    piece = F.concat(F.col("section"), F.lit(SECTION_END))
    document = F.expr("listagg(piece, '') within group (order by display_name, login, repo_id)")
    return (kept.withColumn("piece", piece)
            .groupBy(*A)
            .agg(F.count(F.lit(1)).cast("int").alias("n_sections"), document.alias("document")))


def active_students(submissions: DataFrame, history: DataFrame, specs: DataFrame) -> DataFrame:
    """Template-mode submissions whose repository has a commit not written by
    the assignment's staff email."""
    template = specs.filter(F.col("mode") == "template").select(*A, "staff_email")
    subs = submissions.join(template, A)
    return (subs.join(history.select("repo_id", "author_email"), "repo_id")
            .where(F.col("author_email") != F.col("staff_email"))
            .select(*A, "repo_id").distinct())
