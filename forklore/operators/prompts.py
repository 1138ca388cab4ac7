"""Find students' answers in their copies of a starter notebook.

The starter ("template") notebook of an assignment lists question cells. Each
question becomes a prompt; a student's answer is located by finding the cell of
their notebook closest to the prompt by edit distance, then taking the cells
after it by the prompt's stop rule.

Every join and aggregate is keyed by the notebook key (course, assignment,
notebook) and, on the student side, the login, so one job covers every course.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklore.functions.joins import large_join, shuffle_partitions
from forklore.functions.text import WS, is_blank, present, strip, truthy

NB = ["course", "assignment", "notebook"]
MAX_DISTANCE = 10

QUESTION_RE = r"(?iu)^#+ Exercise"
POLL_RE = r"(?ius)^#+ .*(poll|Notes for the Instructors|Reading Journal Feedback)"


def _meta(name: str) -> F.Column:
    return F.try_variant_get("metadata", f"$.{name}", "variant")


def tag_cells(cells: DataFrame) -> DataFrame:
    """Add `is_question` and `is_poll` to notebook cells.

    A Markdown cell whose first line starts with `#+ Exercise` is a question;
    otherwise a Markdown heading mentioning a poll or instructor notes is a
    question and a poll. Truthy flags already in the metadata stay true.
    """
    md = F.coalesce(F.col("cell_type") == "markdown", F.lit(False))
    exercise = md & F.col("first_line").rlike(QUESTION_RE)
    poll_heading = md & ~exercise & F.col("first_line").rlike(POLL_RE)
    return (cells
            .withColumn("is_question", exercise | poll_heading | truthy(_meta("is_question")))
            .withColumn("is_poll", poll_heading | truthy(_meta("is_poll"))))


def split_template(cells: DataFrame, starters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells (or notebooks) into the starter copy and the students' copies."""
    joined = cells.join(starters, ["course", "assignment"])
    is_starter = F.col("login") == F.col("starter_folder")
    template = joined.filter(is_starter).drop("starter_folder")
    students = joined.filter(~is_starter).drop("starter_folder")
    return template, students


def build_prompts(template_cells: DataFrame, template_notebooks: DataFrame) -> DataFrame:
    """Number each template's question cells as prompts.

    `template_cells` are tagged cells of the starter copies; `template_notebooks`
    gives each template's cell count, so a multi-cell question that is the very
    last cell reads to the end of the student's notebook.
    """
    by_nb = Window.partitionBy(*NB).orderBy("cell_idx")
    questions = (template_cells
                 .filter("is_question")
                 .join(template_notebooks.select(*NB, "n_cells"), NB)
                 .withColumn("prompt_idx", (F.row_number().over(by_nb) - 1).cast("int"))
                 .withColumn("next_text", F.lead("text").over(by_nb)))
    multi = truthy(_meta("allow_multi_cell"))
    stop_mode = (F.when(multi & (F.col("cell_idx") == F.col("n_cells") - 1), F.lit("to_end"))
                 .when(multi & F.col("next_text").isNotNull(), F.lit("until"))
                 .otherwise(F.lit("next_cell")))
    number = (F.col("prompt_idx") + 1).cast("string")
    problem = F.try_variant_get("metadata", "$.problem", "string")
    heading = F.regexp_replace(F.col("first_line"), rf"(?U)^#*{WS}*", "")
    name = (F.when(F.coalesce(problem, F.lit("")) != "", problem)
            .when(F.col("text").contains("\n"), F.concat(number, F.lit(". "), heading))
            .otherwise(number))
    optional_flag = _meta("is_optional")
    is_optional = F.when(present(optional_flag), truthy(optional_flag)) \
        .otherwise(F.col("first_line").rlike("(?iu)optional"))
    poll_flag = _meta("is_poll")
    is_poll = (F.col("is_poll")
               | (poll_flag.isNull() & F.col("first_line").contains("Reading Journal feedback")))
    return questions.select(
        *NB, "prompt_idx", "cell_idx", name.alias("name"),
        F.col("text").alias("start_text"), stop_mode.alias("stop_mode"),
        F.when(stop_mode == "until", F.col("next_text")).alias("stop_text"),
        is_optional.alias("is_optional"), is_poll.alias("is_poll"))


def _pieces(length: F.Column, pieces: int, body: Callable[[F.Column, F.Column, F.Column], F.Column]) -> F.Column:
    """`body(i, start, size)` for each of the `pieces` nearly equal parts of a text of `length`
    characters. A text with fewer characters than parts has one part, the empty one."""
    def part(i: F.Column) -> F.Column:
        short = F.lit(pieces) - length % pieces  # parts before this one are a character shorter
        return body(i, i * F.floor(length / pieces).cast("int") + F.greatest(i - short, F.lit(0)),
                    F.floor(length / pieces).cast("int") + (i >= short).cast("int"))
    return F.when(length < pieces, F.array(body(F.lit(0), F.lit(0), F.lit(0)))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), part))


def _piece_key(length: F.Column, i: F.Column, piece: F.Column) -> F.Column:
    return F.xxhash64(*NB, length, i, piece)


def _text_pieces(text: F.Column, limit: int) -> F.Column:
    """Keys of the `limit` + 1 parts of a text. Of these, `limit` edits leave one unchanged."""
    length = F.length(text)
    return _pieces(length, limit + 1, lambda i, start, size: _piece_key(length, i, text.substr(start + 1, size)))


def _prompt_pieces(text: F.Column, limit: int) -> F.Column:
    """The keys that a part of any text within `limit` edits of this one can have.

    A part unchanged by the edits stands nearby in both texts. If it is the first such part,
    the i parts before it took an edit each, so it has moved by i places at most, and
    likewise from the end by what is left of `limit`."""
    length = F.length(text)

    def found(other: F.Column) -> F.Column:
        def places(i: F.Column, start: F.Column, size: F.Column) -> F.Column:
            moved, left = start + length - other, F.lit(limit) - i
            first = F.greatest(F.lit(0), start - i, moved - left)
            last = F.least(length - size, start + i, moved + left)
            keys = F.transform(F.sequence(first, last), lambda at: _piece_key(other, i, text.substr(at + 1, size)))
            return F.when(first <= last, keys).otherwise(F.array().cast("array<bigint>"))
        return F.flatten(_pieces(other, limit + 1, places))

    lengths = F.sequence(F.greatest(length - limit, F.lit(0)), length + limit)
    return F.array_distinct(F.flatten(F.transform(lengths, found)))


def prompt_candidates(prompts: DataFrame, student_cells: DataFrame,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every (prompt, student cell) pair within `max_distance` edits.

    Most students keep the starter's cells, so each distinct text of a notebook is
    compared once. A text is cut into one part more than there may be edits; a prompt
    within the limit holds one of the parts unchanged, close to its old place. Texts and
    prompts meet on such parts, and only these pairs get the bounded Levenshtein
    distance. All candidates are kept, not just the best one, because the stop rule
    searches them again.
    """
    cells = student_cells.select(*NB, "login", "cell_idx", "text", F.sha2("text", 256).alias("text_id"))
    texts = cells.groupBy(*NB, "text_id").agg(F.any_value("text").alias("text"))
    parts = texts.select(*NB, "text_id", F.explode(_text_pieces(F.col("text"), max_distance)).alias("piece"))
    # Dealt out by prompt, since a prompt has hundreds of parts to work out.
    dealt = prompts.repartition(shuffle_partitions(prompts.sparkSession), *NB, "prompt_idx")
    asked = dealt.select("prompt_idx", F.explode(_prompt_pieces(F.col("start_text"), max_distance)).alias("piece"))
    distance = F.levenshtein("start_text", "text", max_distance)
    near = (parts.join(asked, "piece").select(*NB, "text_id", "prompt_idx").distinct()
            .join(prompts.select(*NB, "prompt_idx", "start_text"), [*NB, "prompt_idx"]))
    near = (large_join(near, texts, [*NB, "text_id"])
            .select(*NB, "text_id", "prompt_idx", distance.alias("distance"))
            .where(F.col("distance") >= 0))
    return (large_join(cells.drop("text"), near, [*NB, "text_id"])
            .select(*NB, "prompt_idx", "login", "cell_idx", "distance"))


def with_next(prompts: DataFrame, chosen: F.Column) -> DataFrame:
    """The prompts for which `chosen` holds, and those after them, where their answers may end."""
    places = F.explode(F.array(F.col("prompt_idx"), F.col("prompt_idx") + 1)).alias("prompt_idx")
    return prompts.join(prompts.where(chosen).select(*NB, places).distinct(), [*NB, "prompt_idx"], "left_semi")


def _closest(candidates: DataFrame, keys: list[str]) -> DataFrame:
    best = F.min(F.struct("distance", "cell_idx")).alias("best")
    return (candidates.groupBy(*keys).agg(best)
            .select(*keys, F.col("best.cell_idx").alias("cell_idx"),
                    F.col("best.distance").alias("distance")))


def match_prompts(candidates: DataFrame) -> DataFrame:
    """The closest cell per prompt and student notebook; the earliest cell wins a tie."""
    return _closest(candidates, [*NB, "prompt_idx", "login"])


def extract_answers(prompts: DataFrame, matches: DataFrame, candidates: DataFrame,
                    student_notebooks: DataFrame, student_cells: DataFrame) -> DataFrame:
    """The answer span after each matched prompt, by the prompt's stop rule.

    `until` stops at the closest cell, at or after the match, to the next
    prompt's text. Since that text is the next prompt's own start text, its
    candidates are reused instead of computing distances again. The span is
    then materialised as exact cell positions and joined on the full cell key,
    so no range join is needed.
    """
    keys = [*NB, "prompt_idx", "login"]
    m = (matches.select(*keys, F.col("cell_idx").alias("start_idx"))
         .join(prompts.select(*NB, "prompt_idx", "stop_mode"), [*NB, "prompt_idx"]))
    m = large_join(m, student_notebooks.select(*NB, "login", "n_cells"), [*NB, "login"])
    nxt = candidates.select(*NB, (F.col("prompt_idx") - 1).alias("prompt_idx"), "login",
                            F.col("cell_idx").alias("stop_idx"), "distance")
    stops = (large_join(m.filter(F.col("stop_mode") == "until").select(*keys, "start_idx"), nxt, keys)
             .where(F.col("stop_idx") >= F.col("start_idx"))
             .groupBy(*keys)
             .agg(F.min(F.struct("distance", "stop_idx")).alias("s"))
             .select(*keys, F.col("s.stop_idx").alias("stop_idx")))
    spans = (large_join(m, stops, keys, "left")
             .where((F.col("stop_mode") != "until") | F.col("stop_idx").isNotNull()))
    first = F.col("start_idx") + 1
    last = (F.when(F.col("stop_mode") == "next_cell", F.least(first, F.col("n_cells") - 1))
            .when(F.col("stop_mode") == "to_end", F.col("n_cells") - 1)
            .otherwise(F.col("stop_idx") - 1))
    positions = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    wanted = spans.select(*keys, "start_idx", F.explode_outer(positions).alias("cell_idx"))
    cells = student_cells.select(*NB, "login", "cell_idx", "text")
    cell = F.when(F.col("text").isNotNull(), F.struct("cell_idx", "text"))
    return (large_join(wanted, cells, [*NB, "login", "cell_idx"], "left")
            .groupBy(*keys, "start_idx")
            .agg(F.array_sort(F.array_distinct(F.collect_list(cell))).alias("cells"))
            .select(*keys, F.col("start_idx").cast("int").alias("start_idx"), "cells"))


def judged_answer(texts: F.Column) -> F.Column:
    """`missed` without any texts, `blank` when the last is empty or all are white space, else `answered`."""
    return (F.when(texts.isNull() | (F.size(texts) == 0), F.lit("missed"))
            .when((F.element_at(texts, -1) == "") | is_blank(F.array_join(texts, "")), F.lit("blank"))
            .otherwise(F.lit("answered")))


def answer_status(prompts: DataFrame, student_notebooks: DataFrame,
                  answers: DataFrame) -> DataFrame:
    """`missed`, `blank` or `answered` for every prompt and student notebook.

    Every student is judged alike: missed when no span was found or it is
    empty, blank when its last cell is empty or all its text is white space.
    """
    keys = [*NB, "prompt_idx", "login"]
    grid = (prompts.select(*NB, "prompt_idx")
            .join(student_notebooks.select(*NB, "login").distinct(), NB))
    status = judged_answer(F.transform("cells", lambda c: c["text"]))
    return (large_join(grid, answers.select(*keys, "cells"), keys, "left")
            .select(*keys, status.alias("status")))


def answer_key(cells: F.Column) -> F.Column:
    """The answer's cell texts joined by newlines, stripped at both ends."""
    return strip(F.array_join(F.transform(cells, lambda c: c["text"]), "\n"))

