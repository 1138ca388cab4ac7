"""Reports over extracted notebook answers: distinct answers, their order,
answered counts, poll results, equal answers, students' progress and the collated
notebooks per starter notebook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.joins import large_join
from forklore.functions.ranks import number_rows
from forklore.functions.text import strip
from forklore.operators.prompts import NB, answer_key
from forklore.operators.submissions import lateness_label, with_roster_names
from forklore.session import stored_table

KEYS = [*NB, "prompt_idx", "login"]


def answered_spans(status: DataFrame, answers: DataFrame) -> DataFrame:
    """`answered` rows with their answer cells."""
    return large_join(status.filter(F.col("status") == "answered").select(*KEYS), answers.select(*KEYS, "cells"), KEYS)


def dedupe_answers(spans: DataFrame) -> DataFrame:
    """One of each distinct answer per prompt, the lowest login keeping it.
    The key is the cell texts joined by newlines and stripped."""
    keyed = spans.select(*KEYS, answer_key(F.col("cells")).alias("answer_key"))
    return (keyed.groupBy(*NB, "prompt_idx", "answer_key")
            .agg(F.min("login").alias("login"))
            .select(*KEYS, "answer_key"))


def rank_answers(distinct: DataFrame) -> DataFrame:
    """Position of each distinct answer within its prompt: shortest first,
    ties by login."""
    lengths = distinct.select(*KEYS, F.length("answer_key").alias("length"))
    numbered = number_rows(lengths, [*NB, "prompt_idx"], ["length", "login"], "position")
    return numbered.select(*KEYS, F.col("position").cast("int"))


def answer_counts(status: DataFrame) -> DataFrame:
    """Answered (1 or 0) per prompt and student, with totals per prompt, per
    student and per notebook, from one grouping-sets aggregate."""
    answered = F.when(F.col("status") == "answered", 1).otherwise(0)
    counts = (status.withColumn("answered", answered)
              .groupingSets([[*NB, "prompt_idx", "login"], [*NB, "prompt_idx"], [*NB, "login"], NB],
                            *NB, "prompt_idx", "login")
              .agg(F.sum("answered").cast("long").alias("answered"),
                   F.grouping("prompt_idx").alias("gp"), F.grouping("login").alias("gl")))
    level = (F.when((F.col("gp") == 0) & (F.col("gl") == 0), F.lit("cell"))
             .when(F.col("gp") == 0, F.lit("prompt"))
             .when(F.col("gl") == 0, F.lit("student"))
             .otherwise(F.lit("notebook")))
    return counts.select(*NB, level.alias("level"), "prompt_idx", "login", "answered")


def poll_slug(name: F.Column) -> F.Column:
    """Prompt name with spaces, dots and digits trimmed from both ends, inner
    spaces as `_`, lower case: `3. Quick Poll 2` gives `quick_poll`."""
    trimmed = F.regexp_replace(name, r"^[ .0-9]+|[ .0-9]+\z", "")
    return F.lower(F.replace(trimmed, F.lit(" "), F.lit("_")))


def poll_results(prompts: DataFrame, answers: DataFrame, names: DataFrame) -> DataFrame:
    """Every student's non-empty response to each poll prompt: the answer's
    texts joined with no separator and stripped."""
    polls = prompts.filter("is_poll").select(*NB, "prompt_idx", poll_slug(F.col("name")).alias("slug"))
    response = strip(F.array_join(F.transform("cells", lambda c: c["text"]), ""))
    display = (names.groupBy("course", "assignment", "login")
               .agg(F.min("display_name").alias("display_name")))
    return (answers.join(polls, [*NB, "prompt_idx"])
            .select(*KEYS, "slug", response.alias("response"))
            .filter(F.col("response") != "")
            .join(display, ["course", "assignment", "login"], "left")
            .select(*KEYS, "slug", F.coalesce("display_name", "login").alias("student"),
                    "response"))


def cell_json(cell_type: F.Column, metadata: F.Column, source: F.Column) -> F.Column:
    """A notebook cell as JSON; code cells get empty outputs."""
    meta = F.coalesce(metadata, F.parse_json(F.lit("{}")))
    code = F.to_json(F.struct(
        cell_type.alias("cell_type"), meta.alias("metadata"), source.alias("source"),
        F.array().cast("array<string>").alias("outputs"),
        F.lit(None).cast("int").alias("execution_count")), {"ignoreNullFields": "false"})
    other = F.to_json(F.struct(cell_type.alias("cell_type"), meta.alias("metadata"),
                               source.alias("source")))
    return F.when(cell_type == "code", code).otherwise(other)


def _answer_json(answers: DataFrame, student_cells: DataFrame) -> DataFrame:
    """Add each answer cell's `json` by its place in the student's notebook."""
    cells = student_cells.select(*NB, "login", "cell_idx",
                                 cell_json(F.col("cell_type"), F.col("metadata"), F.col("text")).alias("json"))
    return large_join(answers, cells, [*NB, "login", "cell_idx"])


def _prompt_json(prompts: DataFrame, template_cells: DataFrame) -> DataFrame:
    cells = template_cells.select(*NB, "cell_idx",
                                  cell_json(F.col("cell_type"), F.col("metadata"), F.col("text")).alias("json"))
    return prompts.select(*NB, "prompt_idx", "cell_idx").join(cells, [*NB, "cell_idx"])


def collated_cells(prompts: DataFrame, template_cells: DataFrame, student_cells: DataFrame,
                   ranked: DataFrame, spans: DataFrame) -> DataFrame:
    """The cells of every collated notebook as ordered rows, not yet joined
    into documents: (notebook key, prompt_idx, position, cell_idx, json).
    Position 0 is the prompt's own cell; answers follow by rank. For very
    large notebooks these rows can be written in order instead of as one value.
    """
    columns = [*NB, "prompt_idx", "position", "cell_idx", "json"]
    prompt_cells = (_prompt_json(prompts, template_cells)
                    .withColumn("position", F.lit(0)).withColumn("cell_idx", F.lit(-1)))
    answers = (large_join(ranked, spans.select(*KEYS, "cells"), KEYS)
               .select(*KEYS, "position", F.explode("cells.cell_idx").alias("cell_idx")))
    return prompt_cells.select(*columns).unionByName(_answer_json(answers, student_cells).select(*columns))


def _envelope_end(envelope: F.Column) -> F.Column:
    """What follows a notebook's cells: the starter's other keys."""
    return F.when(envelope == "{}", F.lit("]}")).otherwise(F.concat(F.lit("],"), envelope.substr(F.lit(2), F.length(envelope))))


def notebook_documents(cells: DataFrame, order: list[str], template_notebooks: DataFrame,
                       suffix: str, *counts: F.Column) -> DataFrame:
    """The rows' `json` cells by `order` as one notebook per starter notebook, with the
    starter's other keys, named after it with `suffix`. `counts` are further aggregates."""
    listed = F.expr(f"listagg(json, ',') within group (order by {', '.join(order)})")
    body = cells.groupBy(*NB).agg(listed.alias("cells"), *counts)
    doc = F.concat(F.lit('{"cells":['), F.col("cells"), _envelope_end(F.col("envelope")))
    return (body.join(template_notebooks.select(*NB, "envelope"), NB)
            .withColumn("output_name", output_name(suffix)).withColumn("notebook_json", doc)
            .drop("cells", "envelope"))


def notebook_pieces(cells: DataFrame, order: list[str], template_notebooks: DataFrame, suffix: str) -> DataFrame:
    """The text of `notebook_documents` in pieces: course, assignment, output_name, `order` and
    text. The first cell of each notebook has 0 as its first `order` value and -1 or 0 as others."""
    columns = ["course", "assignment", output_name(suffix).alias("output_name")]
    first = F.lit(True)
    for column in order:
        first = first & (F.col(column) <= 0)
    opening = F.when(first, F.lit('{"cells":[')).otherwise(F.lit(","))
    last = [F.lit(2**31 - 1).alias(c) for c in order]
    ends = (template_notebooks.join(cells.select(*NB).distinct(), NB, "left_semi")
            .select(*columns, *last, _envelope_end(F.col("envelope")).alias("text")))
    return cells.select(*columns, *order, F.concat(opening, F.col("json")).alias("text")).unionByName(ends)


def output_name(suffix: str) -> F.Column:
    return F.concat(F.regexp_replace(F.col("notebook"), r"\.ipynb\z", ""), F.lit(suffix))


def collate_notebooks(prompts: DataFrame, template_cells: DataFrame, student_cells: DataFrame,
                      template_notebooks: DataFrame, ranked: DataFrame, spans: DataFrame) -> DataFrame:
    """One collated notebook per starter notebook, in the starter's envelope:
    each prompt's own cell followed by its distinct answers, shortest first."""
    parts = collated_cells(prompts, template_cells, student_cells, ranked, spans)
    docs = notebook_documents(parts, ["prompt_idx", "position", "cell_idx"], template_notebooks, "_responses.ipynb",
                              F.count_distinct("prompt_idx").alias("n_prompts"),
                              F.count_if(F.col("cell_idx") >= 0).alias("n_answer_cells"))
    return docs.select(*NB, "output_name", "n_prompts", "n_answer_cells", "notebook_json")


def named_cells(prompts: DataFrame, spans: DataFrame, names: DataFrame) -> DataFrame:
    """The cells of the collated notebooks that name their students: each prompt, then for
    each student by login a heading with the display name and the answer's cells. Equal
    answers all stay. `position` counts a notebook's cells from 0."""
    starter = prompts.select(*NB, "prompt_idx", F.lit("prompt").alias("kind"), F.lit(None).cast("string").alias("login"),
                             "cell_idx", F.col("start_text").alias("text"))
    heading = F.struct(F.lit("name").alias("kind"), F.lit(None).cast("int").alias("cell_idx"),
                       F.concat(F.lit("#### "), F.coalesce("roster_name", "login")).alias("text"))
    cells = F.transform("cells", lambda c: F.struct(F.lit("answer").alias("kind"), c["cell_idx"].alias("cell_idx"),
                                                    c["text"].alias("text")))
    answers = (with_roster_names(spans.select(*KEYS, "cells"), names)
               .select(*KEYS, F.inline(F.concat(F.array(heading), cells))))
    # Nulls sort first: the prompt before all students, a heading before its answer.
    numbered = number_rows(starter.unionByName(answers), NB, ["prompt_idx", "login", "cell_idx"], "place")
    return numbered.select(*NB, (F.col("place") - 1).cast("int").alias("position"), "prompt_idx", "kind",
                           "login", "cell_idx", "text")


def named_notebooks(cells: DataFrame, prompts: DataFrame, template_cells: DataFrame,
                    student_cells: DataFrame, template_notebooks: DataFrame) -> DataFrame:
    """`named_cells` as one notebook per starter notebook, in the starter's envelope and in pieces
    by `position`."""
    places = cells.select(*NB, "position", "prompt_idx", "kind", "login", "cell_idx", "text")
    starter = places.filter("kind = 'prompt'").drop("cell_idx").join(
        _prompt_json(prompts, template_cells), [*NB, "prompt_idx"])
    headings = places.filter("kind = 'name'").withColumn(
        "json", cell_json(F.lit("markdown"), F.lit(None).cast("variant"), F.col("text")))
    answers = _answer_json(places.filter("kind = 'answer'"), student_cells)
    columns = [*NB, "position", "json"]
    rows = starter.select(*columns).unionByName(headings.select(*columns)).unionByName(answers.select(*columns))
    return notebook_pieces(rows, ["position"], template_notebooks, "_responses_with_names.ipynb")


def answer_count_report(prompts: DataFrame, status: DataFrame, names: DataFrame) -> DataFrame:
    """The prompt-by-student table of each starter notebook: a row per prompt and a last
    row `Total`, each with every student's answered count, by display name."""
    total = F.lit(-1)
    labels = (prompts.select(*NB, "prompt_idx", (F.col("prompt_idx") + 1).alias("row_no"), F.col("name").alias("label"))
              .unionByName(prompts.groupBy(*NB).agg(F.count(F.lit(1)).alias("n"))
                           .select(*NB, total.alias("prompt_idx"), (F.col("n") + 1).cast("int").alias("row_no"),
                                   F.lit("Total").alias("label"))))
    per_student = answer_counts(status).filter(F.col("level").isin("cell", "student"))
    entry = F.struct(F.coalesce("roster_name", "login").alias("student"), "login", "answered")
    counts = (with_roster_names(per_student, names)
              .groupBy(*NB, F.coalesce("prompt_idx", total).alias("prompt_idx"))
              .agg(F.array_sort(F.collect_list(entry)).alias("entries"), F.sum("answered").alias("total")))
    listed = F.transform("entries", lambda e: F.struct(e["login"].alias("login"), e["student"].alias("student"),
                                                       e["answered"].alias("answered")))
    return (labels.join(counts, [*NB, "prompt_idx"], "left")
            .select(*NB, "row_no", "label", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce(listed, F.array().cast("array<struct<login:string,student:string,answered:bigint>>"))
                    .alias("counts")))


#: Students with one same answer who are compared in one task.
OVERLAP_SLICE = 1000


def answer_overlap(texts: DataFrame, slice_size: int = OVERLAP_SLICE) -> DataFrame:
    """Pairs of students with word-for-word equal answers to at least one prompt.

    `texts` has a row per answer, (notebook key, prompt_idx, login, text_id). n_same counts
    the prompts with equal texts, n_both those that both answered. Only students who share
    an answer are paired; an answer that very many share is dealt into slices of students,
    and each slice meets all of them in a task of its own.
    """
    student = ["course", "assignment", "login"]
    answer = [*NB, "prompt_idx", "text_id"]
    shared = (texts.groupBy(*answer).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("slices", F.ceil(F.col("n") / slice_size).cast("int")).drop("n"))
    rows = texts.join(shared, answer)
    left = rows.select(*answer, F.col("login").alias("login_a"),
                       F.pmod(F.xxhash64("login"), F.col("slices")).cast("int").alias("slice"))
    right = rows.select(*answer, F.col("login").alias("login_b"),
                        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = (left.join(right, [*answer, "slice"]).where("login_a < login_b")
             .groupBy("course", "assignment", "login_a", "login_b").agg(F.count(F.lit(1)).alias("n_same")))
    prompts = texts.groupBy(*student).agg(F.collect_list(F.struct("notebook", "prompt_idx")).alias("answered"))
    for side in ("a", "b"):
        pairs = pairs.join(prompts.select("course", "assignment", F.col("login").alias(f"login_{side}"),
                                          F.col("answered").alias(f"answered_{side}")),
                           ["course", "assignment", f"login_{side}"])
    return pairs.select("course", "assignment", "login_a", "login_b", "n_same",
                        F.size(F.array_intersect("answered_a", "answered_b")).cast("long").alias("n_both"))


def overlap_groups(texts: DataFrame) -> DataFrame:
    """Groups of students linked by word-for-word equal answers, directly or through others.

    `texts` is as for `answer_overlap` and should be stored. A student first stands for a
    group alone. Then, in turns, everyone who gave an answer moves to the lowest group
    among them, and to the group that this group's own student has reached. A turn moves
    a row for each answer, however many share it, and never a pair of students."""
    student, answer = ["course", "assignment", "login"], [*NB, "prompt_idx", "text_id"]
    shared = texts.groupBy(*answer).agg(F.count_distinct("login").alias("n")).where("n > 1").drop("n")
    links = stored_table(texts.select(*answer, "login").distinct().join(shared, answer), "shared-answers")
    groups = links.select(*student, F.col("login").alias("group_login")).distinct()
    moved = True
    while moved:
        lowest = links.join(groups, student).groupBy(*answer).agg(F.min("group_login").alias("group_login"))
        reached = links.join(lowest, answer).groupBy(*student).agg(F.min("group_login").alias("reached"))
        reached = stored_table(reached.join(groups, student), "reached-groups")
        onward = reached.select("course", "assignment", F.col("login").alias("reached"), F.col("reached").alias("onward"))
        groups = stored_table(reached.join(onward, ["course", "assignment", "reached"])
                              .select(*student, F.col("onward").alias("group_login")), "groups")
        moved = not reached.where("reached != group_login").isEmpty()
    sizes = groups.groupBy("course", "assignment", "group_login").agg(F.count(F.lit(1)).alias("n_members"))
    n_shared = links.groupBy(*student).agg(F.count_distinct("notebook", "prompt_idx").alias("n_shared"))
    return (groups.join(sizes, ["course", "assignment", "group_login"]).join(n_shared, student)
            .select(*student, "group_login", "n_members", "n_shared"))


def student_progress(students: DataFrame, specs: DataFrame, lateness: DataFrame, prompts: DataFrame,
                     status: DataFrame) -> DataFrame:
    """For every student of `students` (course, login in lower case) and assignment of the
    course: repositories, commits and their lateness, and how many of the required exercises
    were answered. Logins elsewhere match trimmed and ignoring case."""
    a = ["course", "assignment"]
    login = F.lower(strip(F.col("login"))).alias("login")
    handed_in = (lateness.groupBy(*a, login)
                 .agg(F.count(F.lit(1)).alias("n_repos"), F.sum("n_commits").alias("n_commits"),
                      F.sum("n_late").alias("n_late")))
    required = prompts.filter(~F.col("is_optional") & ~F.col("is_poll")).select(*NB, "prompt_idx")
    answered = (status.filter(F.col("status") == "answered").join(required, [*NB, "prompt_idx"], "left_semi")
                .select(*NB, "prompt_idx", login).distinct()
                .groupBy(*a, "login").agg(F.count(F.lit(1)).alias("n_answered")))
    n_required = required.groupBy(*a).agg(F.count(F.lit(1)).alias("n_required"))
    numbers = ["n_repos", "n_commits", "n_late", "n_required", "n_answered"]
    table = (students.join(specs.select(*a), "course")
             .join(handed_in, [*a, "login"], "left").join(n_required, a, "left")
             .join(answered, [*a, "login"], "left").fillna(0, numbers))
    label = F.when(F.col("n_repos") == 0, F.lit("no_repository")) \
        .otherwise(lateness_label(F.col("n_commits"), F.col("n_late")))
    return table.select(*a, "login", "n_repos", "n_commits", "n_late", label.alias("label"), "n_required", "n_answered")
