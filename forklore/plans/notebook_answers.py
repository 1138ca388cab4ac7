"""Notebook answer jobs over a folder of tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. They share one pipeline: parse the stored
notebooks, tag question cells, build prompts from the starter copies, match
them in every student copy and cut out the answers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.functions.joins import shuffle_partitions, starter_folders
from forklore.operators import answers as R
from forklore.operators import prompts as P
from forklore.operators.alignment import aligned_answers as aligned
from forklore.operators.prompts import NB
from forklore.sources import notebooks as S
from forklore.operators.submissions import enrolled_logins, excluded_logins, roster_names, submission_lateness
from forklore.plans.submissions import named_submissions, submissions
from forklore.session import stored_table
from forklore.tables import Tables


class NotebookPipeline:
    """The notebook pipeline over stored files and assignment specs.

    Notebooks are parsed once into cells, hash-partitioned by student
    notebook and, with `cut_lineage`, written as a table below the session's
    checkpoint folder; every later branch reads that table instead of parsing
    the raw files again. The later stages are built on first use, and the
    prompt/cell pairs within the edit limit are stored the same way only when
    more than one branch reads them.
    """

    def __init__(self, collected_files: DataFrame, specs: DataFrame, cut_lineage: bool = True):
        self.cut_lineage = cut_lineage
        spark = collected_files.sparkSession
        files = (collected_files.select("course", "assignment", "login", "path", "content")
                 .join(starter_folders(specs), ["course", "assignment"])
                 .withColumn("is_starter", F.col("login") == F.col("starter_folder"))
                 .drop("starter_folder"))
        parsed = (P.tag_cells(S.parse_cells(files, with_envelope=F.col("is_starter")))
                  .repartition(shuffle_partitions(spark), *NB, "login"))
        if cut_lineage:
            parsed = stored_table(parsed, "notebook_cells")
        self.cells = parsed.filter(F.col("cell_idx").isNotNull()).drop("n_cells", "envelope")
        notebooks = (parsed.filter(F.col("cell_idx").isNull() | (F.col("cell_idx") == 0))
                     .select(*NB, "login", "n_cells", "envelope", "is_starter"))
        self.template_cells = self.cells.filter("is_starter").drop("is_starter")
        self.student_cells = self.cells.filter(~F.col("is_starter")).drop("is_starter")
        self.template_notebooks = notebooks.filter("is_starter").drop("is_starter")
        self.student_notebooks = (notebooks.filter(~F.col("is_starter"))
                                  .drop("is_starter", "envelope")
                                  .join(self.template_notebooks.select(*NB), NB, "left_semi"))

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return stored_table(df, name) if self.cut_lineage else df

    @cached_property
    def prompts(self) -> DataFrame:
        """Stored, as every later stage joins this small table."""
        return self._stored(P.build_prompts(self.template_cells, self.template_notebooks), "prompts")

    @cached_property
    def candidates(self) -> DataFrame:
        """Prompt and student-cell pairs within the edit limit."""
        return P.prompt_candidates(self.prompts, self.student_cells)

    @cached_property
    def shared_candidates(self) -> DataFrame:
        """The candidates written once for the stages that read them twice."""
        return self._stored(self.candidates, "prompt_candidates")

    @cached_property
    def matches(self) -> DataFrame:
        return P.match_prompts(self.shared_candidates)

    @cached_property
    def answers(self) -> DataFrame:
        return P.extract_answers(self.prompts, self.matches, self.shared_candidates,
                                 self.student_notebooks, self.student_cells)

    def answers_to(self, chosen: F.Column) -> DataFrame:
        """As `answers`, for the prompts for which `chosen` holds, without looking for the others."""
        prompts = self.prompts.where(chosen)
        candidates = self._stored(P.prompt_candidates(P.with_next(self.prompts, chosen), self.student_cells), "prompt_candidates")
        return P.extract_answers(prompts, P.match_prompts(candidates), candidates, self.student_notebooks, self.student_cells)

    @cached_property
    def status(self) -> DataFrame:
        return P.answer_status(self.prompts, self.student_notebooks, self.answers)


def pipeline(spark: SparkSession, root: str) -> NotebookPipeline:
    t = Tables(spark, root)
    return NotebookPipeline(t.collected_files, t.assignment_specs)


def build_pipeline(collected_files: DataFrame, specs: DataFrame,
                   cut_lineage: bool = True) -> NotebookPipeline:
    return NotebookPipeline(collected_files, specs, cut_lineage)


def notebook_cells(spark: SparkSession, root: str) -> DataFrame:
    files = Tables(spark, root).collected_files
    return S.notebook_cells(files, with_metadata=False)


def notebook_rejects(spark: SparkSession, root: str) -> DataFrame:
    return S.notebook_rejects(Tables(spark, root).collected_files)


def tag_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = P.tag_cells(S.notebook_cells(Tables(spark, root).collected_files))
    return cells.select(*NB, "login", "cell_idx", "is_question", "is_poll")


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).prompts


def match_prompts(spark: SparkSession, root: str) -> DataFrame:
    matches = P.match_prompts(pipeline(spark, root).candidates)
    return matches.select(*NB, "prompt_idx", "login", "cell_idx", "distance")


def extract_answers(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).answers


def answer_status(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).status


def exercise_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many students answered each exercise, left it blank or missed it."""
    status = pipeline(spark, root).status
    return (status.groupBy(*NB, "prompt_idx", "status")
            .agg(F.count(F.lit(1)).alias("n_students")))


def missing_answers(spark: SparkSession, root: str) -> DataFrame:
    """Missed and blank answers to required prompts, for follow-up."""
    p = pipeline(spark, root)
    required = p.prompts.filter(~F.col("is_poll") & ~F.col("is_optional"))
    return (p.status.filter(F.col("status").isin("missed", "blank"))
            .join(required.select(*NB, "prompt_idx", "name"), [*NB, "prompt_idx"])
            .select(*NB, "prompt_idx", "login", "name", "status"))


def distinct_answers(p: NotebookPipeline) -> DataFrame:
    return R.dedupe_answers(R.answered_spans(p.status, p.answers))


def dedupe_answers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_answers(pipeline(spark, root))


def rank_answers(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_answers(distinct_answers(pipeline(spark, root)))


def answer_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.answer_counts(pipeline(spark, root).status)


def poll_results_export(spark: SparkSession, root: str) -> DataFrame:
    """Each student's non-empty response to every poll prompt."""
    p = pipeline(spark, root)
    return R.poll_results(p.prompts, p.answers_to(F.col("is_poll")), named_submissions(Tables(spark, root)))


def _ranked_spans(p: NotebookPipeline) -> tuple[DataFrame, DataFrame]:
    """Stored, as the ranks and the notebooks both read them."""
    spans = p._stored(R.answered_spans(p.status, p.answers), "answered-spans")
    return R.rank_answers(R.dedupe_answers(spans)), spans


def collate_notebook_answers(spark: SparkSession, root: str) -> DataFrame:
    """The collated notebook of every starter notebook: prompts with their
    distinct answers, shortest first."""
    p = pipeline(spark, root)
    return R.collate_notebooks(p.prompts, p.template_cells, p.student_cells, p.template_notebooks, *_ranked_spans(p))


def collated_notebook_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The text of the collated notebooks in pieces, by prompt_idx, position and cell_idx, for
    notebooks whose answers fill more than one task."""
    p = pipeline(spark, root)
    cells = R.collated_cells(p.prompts, p.template_cells, p.student_cells, *_ranked_spans(p))
    return R.notebook_pieces(cells, ["prompt_idx", "position", "cell_idx"], p.template_notebooks, "_responses.ipynb")


def named_cells(p: NotebookPipeline, t: Tables) -> DataFrame:
    return R.named_cells(p.prompts, R.answered_spans(p.status, p.answers), roster_names(t.rosters))


def collate_notebook_answers_named(spark: SparkSession, root: str) -> DataFrame:
    """The cells of every collated notebook that shows answers under students' names."""
    t = Tables(spark, root)
    return named_cells(NotebookPipeline(t.collected_files, t.assignment_specs), t)


def named_notebooks(spark: SparkSession, root: str) -> DataFrame:
    """The notebooks that show answers under students' names, as pieces of text by `position`."""
    t = Tables(spark, root)
    p = NotebookPipeline(t.collected_files, t.assignment_specs)
    return R.named_notebooks(named_cells(p, t), p.prompts, p.template_cells, p.student_cells, p.template_notebooks)


def answer_count_report(spark: SparkSession, root: str) -> DataFrame:
    """The prompt-by-student table of answered exercises of every starter notebook."""
    p = pipeline(spark, root)
    return R.answer_count_report(p.prompts, p.status, roster_names(Tables(spark, root).rosters))


def exercise_texts(p: NotebookPipeline) -> DataFrame:
    """A row with the text's digest for each answer to a prompt that is no poll, stored."""
    exercises = p.prompts.filter(~F.col("is_poll")).select(*NB, "prompt_idx")
    spans = R.answered_spans(p.status, p.answers).join(exercises, [*NB, "prompt_idx"], "left_semi")
    return stored_table(spans.select(*R.KEYS, F.sha2(P.answer_key(F.col("cells")), 256).alias("text_id")), "answer-texts")


def answer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students who gave word-for-word equal answers. Polls do not count."""
    return R.answer_overlap(exercise_texts(pipeline(spark, root)))


def overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of students linked by word-for-word equal answers, one row per student."""
    return R.overlap_groups(exercise_texts(pipeline(spark, root)))


def aligned_answers(spark: SparkSession, root: str) -> DataFrame:
    """Prompts matched in order, each to its own cell, with the answers between them. Unlike
    `extract_answers`, look-alike prompts never share a cell."""
    p = pipeline(spark, root)
    return aligned(p.prompts, p.candidates, p.student_notebooks, p.student_cells)


def student_progress(spark: SparkSession, root: str) -> DataFrame:
    """Hand-in, lateness and answered exercises per enrolled student and assignment."""
    t = Tables(spark, root)
    p = NotebookPipeline(t.collected_files, t.assignment_specs)
    lateness = submission_lateness(submissions(t), t.commits, t.assignment_specs)
    students = enrolled_logins(t.rosters, excluded_logins(t.team_members, t.exclusions))
    return R.student_progress(students, t.assignment_specs, lateness, p.prompts, p.status)
