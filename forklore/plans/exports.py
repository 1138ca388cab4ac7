"""End-to-end runs: compute a job over the tables under `root` and write
its outputs below `out`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.operators import files as FO
from forklore.operators.answers import output_name
from forklore.plans import documents, enrollment, files, notebook_answers, sinks, submissions, surveys
from forklore.sources.file_tree import read_file_tree
from forklore.session import stored_table
from forklore.tables import Tables


def write_clone_lists(spark: SparkSession, root: str, out: str) -> None:
    """One clone list per assignment, in login order."""
    sinks.write_report(submissions.clone_selection(spark, root), out,
                       ["course", "assignment"], ["position"])


def collect_changed_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every wanted file that `<out>/files` lacks or holds with other content to
    `<out>/files/<course>/<assignment>/<login>/<path>`, and a per-student summary to
    `<out>/summary`; return the files whose content still has to be downloaded. A run
    after a stop writes only what is still missing."""
    t = Tables(spark, root)
    tree = FO.hash_files(read_file_tree(spark, f"{out}/files"))
    # Stored, because writing the files changes the tree that the plan looks at.
    actions = stored_table(FO.sync_actions(files.wanted(t), tree), "file-actions")
    summary = FO.sync_summary(submissions.student_submissions(t), actions)
    sinks.write_report(summary.withColumn("paths", F.array_join("paths", "\n")),
                       f"{out}/summary", ["course", "assignment"], ["login"])
    return sinks.write_collected_files(actions, files.known_contents(t), f"{out}/files")


def write_collated_files(spark: SparkSession, root: str, out: str) -> None:
    """Copy each student's changed starter files to `<out>/<course>/<assignment>/
    <file without suffix>/<login><suffix>`, which gathers all versions of a file."""
    copies = files.collate_downloaded_files(spark, root)
    contents = Tables(spark, root).collected_files.select(*FO.FILE_ID, "content")
    sinks.write_files(copies.join(contents, FO.FILE_ID), out, ("course", "assignment", "collated_path"))


def write_collated_notebooks(spark: SparkSession, root: str, out: str) -> None:
    """Each starter notebook's collated answers as
    `<out>/notebooks/<course>/<assignment>/<notebook>_responses.ipynb`, and one CSV per poll."""
    sinks.write_long_documents(notebook_answers.collated_notebook_pieces(spark, root), f"{out}/notebooks",
                               ("course", "assignment", "output_name"), ["prompt_idx", "position", "cell_idx"])
    polls = notebook_answers.poll_results_export(spark, root)
    sinks.write_report(polls.select("course", "assignment", "slug", "student", "response"),
                       f"{out}/polls", ["course", "assignment", "slug"], ["student"])


def write_named_notebooks(spark: SparkSession, root: str, out: str) -> None:
    """Each starter notebook with every student's answers under their names, as
    `<out>/<course>/<assignment>/<notebook>_responses_with_names.ipynb`."""
    sinks.write_long_documents(notebook_answers.named_notebooks(spark, root), out,
                               ("course", "assignment", "output_name"), ["position"])


def write_answer_counts(spark: SparkSession, root: str, out: str) -> None:
    """Each starter notebook's table of answered exercises, as
    `<out>/<course>/<assignment>/<notebook>_response_counts.csv`."""
    tables = sinks.answer_count_csv(notebook_answers.answer_count_report(spark, root))
    sinks.write_files(tables.withColumn("output_name", output_name("_response_counts.csv"))
                      .withColumn("content", F.encode("csv", "UTF-8")), out, ("course", "assignment", "output_name"))


def write_late_commit_reports(spark: SparkSession, root: str, out: str) -> None:
    """One text on late and missing work per assignment."""
    sinks.write_documents(submissions.late_commit_report(spark, root), out, ["course", "assignment"], "report")


def write_peer_reports(spark: SparkSession, root: str, out: str) -> None:
    """One HTML report per survey, participants ordered by short name, as `<out>/<survey_id>.html`."""
    sections = stored_table(surveys.summarize_peer_survey(spark, root).select(
        "survey_id", "short_name", "username", F.col("html").alias("text")), "peer-reports")
    frame = sections.select("survey_id").distinct()
    edge = lambda part, text: frame.select("survey_id", F.lit(part).alias("part"), F.lit("").alias("short_name"),
                                           F.lit("").alias("username"), F.lit(text).alias("text"))
    pieces = (sections.withColumn("part", F.lit(1))
              .unionByName(edge(0, '<!DOCTYPE html>\n<html><head><meta charset="utf-8"></head><body>\n'))
              .unionByName(edge(2, "</body></html>\n")))
    sinks.write_long_documents(pieces.withColumn("page", F.concat(F.col("survey_id").cast("string"), F.lit(".html"))), out,
                               ("page",), ["part", "short_name", "username"])


def write_mod_time_tables(spark: SparkSession, root: str, out: str) -> None:
    """One student-by-file CSV per assignment."""
    sinks.write_documents(sinks.mod_time_csv(files.file_modification_times(spark, root)), out,
                          ["course", "assignment"], "csv")


def write_readme_documents(spark: SparkSession, root: str, out: str) -> None:
    """One Markdown document per template assignment."""
    sinks.write_documents(documents.collate_readmes_document(spark, root), out,
                          ["course", "assignment"], "document")


def write_flashcard_decks(spark: SparkSession, root: str, out: str) -> None:
    """One deck per section with columns Text 1, Text 2, Picture 1."""
    deck = enrollment.enrollment_flashcards(spark, root).select(
        "deck_name", "row_idx", F.col("text_1").alias("Text 1"),
        F.col("text_2").alias("Text 2"), F.col("picture_1").alias("Picture 1"))
    sinks.write_report(deck, out, ["deck_name"], ["row_idx"])


def write_contact_sheets(spark: SparkSession, root: str, out: str) -> None:
    """One HTML contact sheet per section."""
    sinks.write_documents(enrollment.enrollment_contact_sheets(spark, root), out, ["label"], "html")
