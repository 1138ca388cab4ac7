"""Writers for the jobs' outputs: reports, documents and file trees.

Writes run on the executors. A report keyed by assignment (or poll, or
section) is written as one folder per key with `partitionBy`, so no single
task holds every report.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forklore.functions.ranks import running_total
from forklore.operators import files as FO
from forklore.sources.file_tree import NO_LOGIN


def write_report(df: DataFrame, path: str, by: list[str], order: list[str],
                 fmt: str = "csv", mode: str = "overwrite") -> None:
    """One folder per report key (`by`), rows sorted by `order` within it;
    CSV with a header, or Parquet."""
    out = df.repartition(*by).sortWithinPartitions(*by, *order).write.mode(mode).partitionBy(*by)
    if fmt == "csv":
        out.option("header", True).csv(path)
    else:
        out.parquet(path)


def write_documents(docs: DataFrame, path: str, by: list[str], text: str,
                    mode: str = "overwrite") -> None:
    """Each document (one row, `text` column) into its own folder per key."""
    docs.select(*by, text).repartition(*by).write.mode(mode).partitionBy(*by).text(path)


def path_below(root: str, target: str) -> str:
    """The path of `target` below `root`. Stored paths come from students' repositories; one
    that leads out of the folder is an error."""
    path = os.path.normpath(os.path.join(root, target))
    if not path.startswith(os.path.join(os.path.normpath(root), "")):
        raise ValueError(f"{target!r} is not below {root!r}")
    return path


def _write_partition(root: str):
    def write(rows) -> None:
        for r in rows:
            target = path_below(root, r["target"])
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as fh:
                fh.write(bytes(r["content"]))
    return write


def _target(place: tuple[str, ...]) -> Column:
    return F.concat_ws("/", *[F.when(F.col(c) == "", F.lit(NO_LOGIN)).otherwise(F.col(c).cast("string")) for c in place])


def write_files(files: DataFrame, root: str,
                place: tuple[str, ...] = ("course", "assignment", "login", "path")) -> None:
    """Write each row's `content` to the path that the `place` columns make below
    `root`, a folder mounted on every executor. Each task writes its own files."""
    files.select(_target(place).alias("target"), "content").foreachPartition(_write_partition(root))


def _write_pieces(root: str, ending: str):
    def write(rows) -> None:
        name, file = None, None
        try:
            for r in rows:
                if r["target"] != name:
                    if file:
                        file.close()
                    name, path = r["target"], path_below(root, r["target"]) + ending
                    os.makedirs(os.path.dirname(path), exist_ok=True)
                    # Neither cuts off what other tasks have written nor fails when they were first.
                    file = os.fdopen(os.open(path, os.O_CREAT | os.O_WRONLY, 0o644), "wb")
                file.seek(r["start"])
                file.write(r["text"].encode("utf-8"))
        finally:
            if file:
                file.close()
    return write


def _name_finally(root: str, ending: str):
    def rename(rows) -> None:
        for r in rows:
            path = path_below(root, r["target"])
            # A repeated task finds some of its files renamed already.
            if os.path.exists(path + ending) or not os.path.exists(path):
                os.replace(path + ending, path)
    return rename


def write_long_documents(pieces: DataFrame, root: str, place: tuple[str, ...], order: list[str]) -> None:
    """Write documents that may be too long for one row or task.

    Each row of `pieces` holds some `text` of the document whose path the `place` columns
    make below `root`, a folder mounted on every executor; pieces follow each other by the
    columns `order`, which tell a document's pieces apart. Running byte totals give
    every piece its place in the file, so that many tasks write one file. Until all of it is
    written, a file's name ends in `.incomplete-` and a number of this run."""
    ending = f".incomplete-{uuid.uuid4().hex}"
    rows = pieces.select(_target(place).alias("target"), *order, "text")
    placed = running_total(rows, ["target"], order, F.octet_length("text"), "end")
    (placed.select("target", (F.col("end") - F.octet_length("text")).alias("start"), "text")
     .sortWithinPartitions("target", "start").foreachPartition(_write_pieces(root, ending)))
    placed.select("target").distinct().foreachPartition(_name_finally(root, ending))


def files_to_write(actions: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contents for the plan's `add` and `update` rows, taken from any row of `known`
    whose bytes have the same blob id; and the rows whose content must still be
    downloaded from the hosting service."""
    todo = actions.filter(F.col("action").isin("add", "update"))
    contents = (known.select(FO.git_blob_sha(F.col("content")).alias("blob_sha"), "content")
                .join(todo.select("blob_sha"), "blob_sha", "left_semi")
                .groupBy("blob_sha").agg(F.any_value("content").alias("content")))
    found = todo.join(contents, "blob_sha")
    missing = todo.join(contents, "blob_sha", "left_anti")
    return found, missing


def write_collected_files(actions: DataFrame, known: DataFrame, root: str) -> DataFrame:
    """Apply a collection plan: write every `add` and `update` file whose
    content is available; return the rows still to download. Re-running with
    the written tree as the stored table finds them `unchanged`."""
    found, missing = files_to_write(actions, known)
    write_files(found, root)
    return missing


def csv_field(col: Column) -> Column:
    """A CSV field: quoted when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(col, F.lit("")))


def answer_count_csv(report: DataFrame) -> DataFrame:
    """The answer-count table of each starter notebook as CSV text: a row per prompt and
    the totals, a column per student."""
    nb = ["course", "assignment", "notebook"]
    header = F.concat_ws(",", F.lit("Prompt"), F.lit("Total"), F.transform("counts", lambda c: csv_field(c["student"])))
    line = F.concat_ws(",", csv_field(F.col("label")), F.col("total").cast("string"),
                       F.transform("counts", lambda c: c["answered"].cast("string")))
    lines = (report.select(*nb, "row_no", line.alias("line"))
             .unionByName(report.filter("row_no = 1").select(*nb, F.lit(0).alias("row_no"), header.alias("line")))
             .withColumn("line", F.concat("line", F.lit("\n"))))
    return lines.groupBy(*nb).agg(F.expr("listagg(line, '') within group (order by row_no)").alias("csv"))


def mod_time_csv(times: DataFrame) -> DataFrame:
    """The student-by-file table of each assignment as CSV text: a row per
    student, a column per path in natural order (`path_rank`), empty where
    the student never touched the file."""
    a = ["course", "assignment"]
    paths = times.select(*a, "path_rank", csv_field(F.col("path")).alias("path_field")).distinct()
    header = (paths.groupBy(*a)
              .agg(F.max("path_rank").alias("n_paths"),
                   F.expr("listagg(path_field, ',') within group (order by path_rank)").alias("header")))
    cells = F.map_from_entries(F.collect_list(F.struct(
        "path_rank", F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss").alias("shown"))))
    per_student = times.groupBy(*a, "login").agg(cells.alias("cells"))
    line = F.concat_ws(",", csv_field(F.col("login")), F.array_join(F.transform(
        F.sequence(F.lit(1), F.col("n_paths")),
        lambda i: F.coalesce(F.element_at(F.col("cells"), i), F.lit(""))), ","))
    body = (per_student.join(header, a).withColumn("line", line)
            .groupBy(*a, "header")
            .agg(F.expr("listagg(line, '\n') within group (order by login)").alias("lines")))
    return body.select(*a, F.concat(F.lit("student,"), F.col("header"), F.lit("\n"),
                                    F.col("lines"), F.lit("\n")).alias("csv"))
