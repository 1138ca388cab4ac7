"""When students last changed each file, and the student-by-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.functions.ranks import number_rows
from forklore.operators.files import filter_paths

A = ["course", "assignment"]
FILE_ID = ["course", "assignment", "login", "path"]


def file_mod_times(student_commits: DataFrame, pick: str = "last") -> DataFrame:
    """Per student and path, the latest (or with `pick='first'` the earliest)
    commit time of the student's commits touching it, and how many did.
    `student_commits` has one row per commit."""
    touched = student_commits.select(*A, "login", "committed_at",
                                     F.explode(F.array_distinct("files")).alias("path"))
    when = F.max("committed_at") if pick == "last" else F.min("committed_at")
    return (touched.groupBy(*FILE_ID)
            .agg(when.alias("modified_at"), F.count(F.lit(1)).alias("n_commits")))


def changed_file_times(mod_times: DataFrame, heads: DataFrame, submissions: DataFrame,
                       specs: DataFrame) -> DataFrame:
    """Modification times of files whose head content differs from the
    starter's current content at the same path (a file the student deleted,
    or one the starter lacks, counts as different), minus build artifacts."""
    student_heads = (heads.join(submissions.select(*A, "repo_id", "login"), "repo_id")
                     .select(*FILE_ID, F.col("blob_sha").alias("student_sha")))
    origin_heads = (heads.join(specs.select(*A, F.col("origin_repo").alias("repo_id")), "repo_id")
                    .select(*A, "path", F.col("blob_sha").alias("origin_sha")))
    same = (student_heads.join(origin_heads, [*A, "path"])
            .where(F.col("student_sha") == F.col("origin_sha"))
            .select(*FILE_ID).distinct())
    changed = mod_times.join(same, FILE_ID, "left_anti")
    return filter_paths(changed, "artifacts").select(*FILE_ID, "modified_at", "n_commits")


def natural_key(path: F.Column) -> F.Column:
    """Sort key that compares digit runs as numbers: an array of (text run, length
    and digits of the following number without leading zeros). A longer number is
    larger, however long it is. Arrays compare element by element and a prefix
    sorts first, which is the natural order."""
    runs = F.regexp_extract_all(path, F.lit("([0-9]+|[^0-9]+)"), 1)
    runs = F.when(F.coalesce(F.get(runs, 0), F.lit("")).rlike("^[0-9]"),
                  F.concat(F.array(F.lit("")), runs)).otherwise(runs)
    n_pairs = F.floor((F.size(runs) + 1) / 2).cast("int")
    def pair(i: F.Column) -> F.Column:
        digits = F.regexp_replace(F.get(runs, i * 2 + 1), "^0+(?=[0-9])", "")
        return F.struct(F.get(runs, i * 2).alias("text"), F.length(digits).alias("length"), digits.alias("digits"))

    return F.transform(F.sequence(F.lit(0), F.greatest(n_pairs - 1, F.lit(0))), pair)


def natural_order(paths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rank distinct paths within each group in natural order (1 = first);
    full ties fall to the raw text."""
    by = A if by is None else by
    distinct = paths.select(*by, "path").distinct().withColumn("_key", natural_key(F.col("path")))
    numbered = number_rows(distinct, by, ["_key", "path"], "rank")
    return numbered.select(*by, "path", F.col("rank").cast("int"))


def mod_time_rows(times: DataFrame) -> DataFrame:
    """One row per student and assignment holding the student's modification
    times in natural path order: the rows of the student-by-file matrix, kept
    sparse (untouched files are simply absent)."""
    ranks = natural_order(times).withColumnRenamed("rank", "path_rank")
    cell = F.struct("path_rank", "path", "modified_at")
    return (times.join(ranks, [*A, "path"])
            .groupBy(*A, "login")
            .agg(F.array_sort(F.collect_list(cell)).alias("files")))
