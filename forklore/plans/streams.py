"""Streaming monitors over a folder of tables: commits or collected files arrive
as a stream, the other tables are static."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.functions.joins import starter_folders
from forklore.plans.notebook_answers import NotebookPipeline
from forklore.plans.submissions import student_submissions, submissions
from forklore.session import ensure_checkpoint_dir, stored_table
from forklore.sources.file_tree import read_file_tree, stream_file_tree
from forklore.streaming import monitors as M
from forklore.tables import Tables


def _state_dir(spark: SparkSession, t: Tables, name: str, table: str = "commits") -> str:
    ensure_checkpoint_dir(spark)
    return M.current_state(spark, t.path(table), M.default_state_dir(spark, t.root, name))


def lateness_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lateness labels kept current as commit listings stream in."""
    t = Tables(spark, root)
    commits = M.stream_table(spark, t.path("commits"))
    return M.lateness_monitor(commits, submissions(t), t.assignment_specs,
                              _state_dir(spark, t, "lateness_monitor"))


def mod_times_stream(spark: SparkSession, root: str) -> DataFrame:
    """Last modification time per student and file, kept current as commit
    listings stream in."""
    t = Tables(spark, root)
    commits = M.stream_table(spark, t.path("commits"))
    return M.mod_times_monitor(commits, student_submissions(t),
                               _state_dir(spark, t, "mod_times"))


def answer_statuses(files: DataFrame, collected: DataFrame, specs: DataFrame, state_dir: str) -> DataFrame:
    """Answer statuses kept current while `files` streams in. The starter notebooks come
    from the static table `collected`; starter rows in the stream change nothing."""
    folders = starter_folders(specs).withColumnRenamed("starter_folder", "login")
    key = ["course", "assignment", "login"]
    starters = stored_table(collected.where(F.col("path").endswith(".ipynb")).select(*key, "path", "content")
                            .join(folders, key, "left_semi"), "starter-notebooks")

    def judge(batch: DataFrame) -> DataFrame:
        students = batch.select(*key, "path", "content").join(folders, key, "left_anti")
        return NotebookPipeline(students.unionByName(starters), specs).status

    return M.answer_status_monitor(files, judge, state_dir)


def notebook_answer_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each student's answer status per prompt, kept current as notebooks are collected."""
    t = Tables(spark, root)
    return answer_statuses(M.stream_table(spark, t.path("collected_files")), t.collected_files, t.assignment_specs,
                           _state_dir(spark, t, "notebook_answers", "collected_files"))


def answers_in_file_tree(spark: SparkSession, tree: str, specs: DataFrame, state_dir: str, **options: float) -> DataFrame:
    """Each student's answer status per prompt in the folder tree `tree` (course/assignment/login/path),
    brought up to date with what changed there since the last call with this `state_dir`.
    `options` are those of `stream_file_tree`."""
    return answer_statuses(stream_file_tree(spark, tree, **options), read_file_tree(spark, tree), specs, state_dir)


def notebook_rejects_stream(spark: SparkSession, root: str) -> DataFrame:
    """The notebooks that cannot be read at present, kept current as copies are collected."""
    t = Tables(spark, root)
    return M.notebook_rejects_monitor(M.stream_table(spark, t.path("notebook_copies")),
                                      _state_dir(spark, t, "notebook_rejects", "notebook_copies"))
