"""Which files to collect from student repositories, where to store them, and
how the stored file tree compares with the starter copy.

Work is planned on Git blob ids (content hashes) and paths; file contents are
hashed where they are read and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklore.functions.joins import spread_join
from forklore.functions.text import file_extension, strip_extension

A = ["course", "assignment"]
FILE_ID = ["course", "assignment", "login", "path"]

# File-name patterns dropped before reporting or download.
IMAGE_RE = r"(?i)\.(gif|jpg|jpeg|png)\z"
ARTIFACT_RE = r"(?i)(\.(bak|csv|exe|jff|jpg|jpeg|png|pyc|svg)|~)\z"
ARTIFACT_NAMES = (".gitignore", "FETCH_HEAD")


def git_blob_sha(content: F.Column) -> F.Column:
    """Git's blob id: SHA-1 of `blob <byte length>`, a zero byte, the content."""
    header = F.encode(F.concat(F.lit("blob "), F.octet_length(content).cast("string")), "UTF-8")
    return F.sha1(F.concat(header, F.unhex(F.lit("00")), content))


def hash_files(files: DataFrame) -> DataFrame:
    """Stored files with their Git blob id instead of their content."""
    return files.select(*FILE_ID, git_blob_sha(F.col("content")).alias("blob_sha"))


def filter_paths(df: DataFrame, preset: str = "artifacts", pattern: str | None = None) -> DataFrame:
    """Drop paths of a preset: `images`, or `artifacts` (build products, data
    and binary files, a root `.gitignore` or `FETCH_HEAD`); or a custom regex."""
    path = F.col("path")
    if pattern is not None:
        drop = path.rlike(pattern)
    elif preset == "images":
        drop = path.rlike(IMAGE_RE)
    elif preset == "artifacts":
        drop = path.rlike(ARTIFACT_RE) | path.isin(*ARTIFACT_NAMES)
    else:
        raise ValueError(f"unknown preset {preset!r}")
    return df.filter(~F.coalesce(drop, F.lit(False)))


def head_commits(commits: DataFrame) -> DataFrame:
    """(repo_id, head_sha): the listed commit at position 0."""
    return (commits.filter(F.col("seq") == 0)
            .select("repo_id", F.col("sha").alias("head_sha")).distinct())


def head_files(commits: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """The blobs of each repository's newest commit: repo_id, path, blob_sha."""
    blobs = tree_entries.filter(F.col("type") == "blob") \
        .select("repo_id", F.col("commit_sha").alias("head_sha"), "path", "blob_sha")
    return blobs.join(head_commits(commits), ["repo_id", "head_sha"], "left_semi") \
        .select("repo_id", "path", "blob_sha")


def origin_repos(specs: DataFrame) -> DataFrame:
    """(course, assignment, repo_id, starter_folder) of each assignment's starter."""
    return specs.select(*A, F.col("origin_repo").alias("repo_id"), "starter_folder")


def origin_hashes(tree_entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Distinct blob ids over every stored commit of each assignment's starter."""
    blobs = tree_entries.filter(F.col("type") == "blob").select("repo_id", "blob_sha")
    return (blobs.join(origin_repos(specs), "repo_id")
            .select(*A, "blob_sha").distinct())


def novel_files(heads: DataFrame, submissions: DataFrame, hashes: DataFrame) -> DataFrame:
    """Students' head files whose content never appeared in the starter's history."""
    student_heads = heads.join(submissions.select(*A, "repo_id", "login"), "repo_id")
    return (student_heads.join(hashes, [*A, "blob_sha"], "left_anti")
            .select(*A, "login", "repo_id", "path", "blob_sha"))


def collection_set(heads: DataFrame, novel: DataFrame, specs: DataFrame) -> DataFrame:
    """Files to collect: the starter's head under the starter folder, plus
    novel student files; on a repeated identity the smaller repo_id wins."""
    starter = (heads.join(origin_repos(specs), "repo_id")
               .select(*A, F.col("starter_folder").alias("login"), "repo_id", "path", "blob_sha"))
    both = starter.unionByName(novel.select(*A, "login", "repo_id", "path", "blob_sha"))
    return (both.groupBy(*FILE_ID)
            .agg(F.min_by("blob_sha", "repo_id").alias("blob_sha")))


def plan_destinations(student_files: DataFrame, flatten: bool = True) -> DataFrame:
    """Destination of each student file: `<login>/<path>`, or with `flatten`
    `<login><ext>` when it is the student's only file."""
    files = filter_paths(student_files, "images")
    per_student = Window.partitionBy(*A, "login")
    counted = files.withColumn("n", F.count(F.lit(1)).over(per_student))
    nested = F.concat(F.col("login"), F.lit("/"), F.col("path"))
    flat = F.concat(F.col("login"), file_extension(F.col("path")))
    dst = F.when(F.lit(flatten) & (F.col("n") == 1), flat).otherwise(nested)
    return counted.select(*FILE_ID, dst.alias("dst"))


def sync_actions(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """`add`, `update` or `unchanged` per wanted file against stored blob ids."""
    s = stored.select(*FILE_ID, F.col("blob_sha").alias("stored_sha"))
    action = (F.when(F.col("stored_sha").isNull(), F.lit("add"))
              .when(F.col("stored_sha") == F.col("blob_sha"), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return (wanted.select(*FILE_ID, "blob_sha").join(s, FILE_ID, "left")
            .select(*FILE_ID, "blob_sha", action.alias("action")))


def stale_files(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored identities that no wanted file refers to."""
    return (stored.select(*FILE_ID).distinct()
            .join(wanted.select(*FILE_ID), FILE_ID, "left_anti"))


def sync_plan(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """What makes the stored tree equal the wanted one: `sync_actions` and a `delete`
    for each stored file that nothing wants, from one join of the two."""
    s = stored.groupBy(*FILE_ID).agg(F.min("blob_sha").alias("stored_sha"))
    action = (F.when(F.col("blob_sha").isNull(), F.lit("delete"))
              .when(F.col("stored_sha").isNull(), F.lit("add"))
              .when(F.col("stored_sha") == F.col("blob_sha"), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return (wanted.select(*FILE_ID, "blob_sha").join(s, FILE_ID, "full_outer")
            .select(*FILE_ID, "blob_sha", action.alias("action")))


def refreshed_tree(plan: DataFrame, stored: DataFrame, contents: DataFrame) -> DataFrame:
    """The stored tree after one collection run: every wanted or stored file with its bytes.

    `plan` is a `sync_plan`. A new or changed file is `written` when some row of `contents`
    has the wanted blob id by its own bytes, and else `pending` with what was stored.
    `unchanged` files and the `leftover` ones that nothing wants stay as they are.
    """
    changed = F.col("action").isin("add", "update")
    todo = plan.filter(changed)
    found = (contents.select(git_blob_sha(F.col("content")).alias("blob_sha"), "content")
             .join(todo.select("blob_sha"), "blob_sha", "left_semi")
             .groupBy("blob_sha").agg(F.any_value("content").alias("new_content")))
    rows = todo.join(found, "blob_sha", "left").select(*FILE_ID, "action", "new_content").unionByName(
        plan.filter(~changed).select(*FILE_ID, "action", F.lit(None).cast("binary").alias("new_content")))
    result = (F.when(F.col("action") == "unchanged", F.lit("unchanged"))
              .when(F.col("action") == "delete", F.lit("leftover"))
              .when(F.col("new_content").isNotNull(), F.lit("written"))
              .otherwise(F.lit("pending")))
    return (rows.join(stored.select(*FILE_ID, "content"), FILE_ID, "left")
            .select(*FILE_ID, result.alias("result"), F.coalesce("new_content", "content").alias("content")))


def sync_summary(submissions: DataFrame, actions: DataFrame) -> DataFrame:
    """Per submission: `no_files`, `no_new_files` or `updated` with the sorted
    changed paths."""
    changed = F.col("action").isin("add", "update")
    per_login = (actions.groupBy(*A, "login")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.collect_list(F.when(changed, F.col("path"))).alias("paths")))
    status = (F.when(F.col("n").isNull(), F.lit("no_files"))
              .when(F.size("paths") == 0, F.lit("no_new_files"))
              .otherwise(F.lit("updated")))
    paths = F.when(status == "updated", F.array_sort("paths")) \
        .otherwise(F.array().cast("array<string>"))
    return (submissions.select(*A, "repo_id", "login").join(per_login, [*A, "login"], "left")
            .select(*A, "repo_id", "login", status.alias("status"), paths.alias("paths")))


def split_starter(hashed: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored files split into starter copies and student files."""
    j = hashed.join(specs.select(*A, "starter_folder"), A)
    is_starter = F.col("login") == F.col("starter_folder")
    return j.filter(is_starter).drop("starter_folder"), j.filter(~is_starter).drop("starter_folder")


def compare_to_origin(hashed: DataFrame, specs: DataFrame) -> DataFrame:
    """`missing`, `unchanged`, `changed` or `added` for every student and every
    path of the starter copy or of the student's files. Contents are compared
    by Git blob id, a SHA-1 over the byte length and the bytes."""
    starter, students = split_starter(hashed, specs)
    expected = spread_join(students.select(*A, "login").distinct(),
                           starter.select(*A, "path", F.col("blob_sha").alias("starter_sha")),
                           A, "login")
    mine = students.select(*FILE_ID, "blob_sha")
    status = (F.when(F.col("blob_sha").isNull(), F.lit("missing"))
              .when(F.col("starter_sha").isNull(), F.lit("added"))
              .when(F.col("blob_sha") == F.col("starter_sha"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return (expected.join(mine, FILE_ID, "full_outer")
            .select(*FILE_ID, status.alias("status")))


def identical_files(hashed: DataFrame, specs: DataFrame) -> DataFrame:
    """Student files identical to the starter file at the same path."""
    starter, students = split_starter(hashed, specs)
    return (students.join(starter.select(*A, "path", "blob_sha"), [*A, "path", "blob_sha"],
                          "left_semi")
            .select(*FILE_ID))


def collated_paths(compared: DataFrame) -> DataFrame:
    """For changed files, `<stem>/<login><ext>`: every student's copy of a file
    gathered in one folder named after it."""
    path = F.col("path")
    collated = F.concat(strip_extension(path), F.lit("/"), F.col("login"), file_extension(path))
    return (compared.filter(F.col("status") == "changed")
            .select(*FILE_ID, collated.alias("collated_path")))


def outdated_files(heads: DataFrame, submissions: DataFrame, specs: DataFrame, commits: DataFrame,
                   tree_entries: DataFrame) -> DataFrame:
    """Students' files that equal an older version of the starter file at the same path, and how many
    starter commits they are `behind`. Content that the starter's newest commit holds there is
    not behind."""
    starter_commits = (commits.select("repo_id", F.col("sha").alias("commit_sha"), "seq")
                       .join(origin_repos(specs).drop("starter_folder"), "repo_id"))
    versions = (tree_entries.where(F.col("type") == "blob").select("repo_id", "commit_sha", "path", "blob_sha")
                .join(starter_commits, ["repo_id", "commit_sha"])
                .groupBy(*A, "path", "blob_sha").agg(F.min("seq").cast("int").alias("behind"))
                .where("behind >= 1"))
    return (heads.join(submissions.select(*A, "repo_id", "login").distinct(), "repo_id")
            .join(versions, [*A, "path", "blob_sha"])
            .select(*A, "repo_id", "login", "path", "behind"))


def line_names(content: F.Column) -> F.Column:
    """64-bit names of the distinct non-empty lines of a file. Every byte is read as one character,
    so that files of any encoding are compared byte by byte."""
    lines = F.split(F.decode(content, "ISO-8859-1"), "\n", -1)
    return F.array_distinct(F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x)))


def renamed_files(files: DataFrame, compared: DataFrame, specs: DataFrame, least: float = 0.5) -> DataFrame:
    """For each `added` file of `compared`, the `missing` starter file that it resembles most:
    `similarity` is the share of their lines that both have, `least` at least. Of equally
    similar starter files the lowest path is named."""
    lines = files.select(*FILE_ID, "content").join(specs.select(*A, "starter_folder"), A)
    is_starter = F.col("login") == F.col("starter_folder")
    starter = (lines.where(is_starter).select(*A, F.col("path").alias("starter_path"), line_names(F.col("content")).alias("starter_lines"))
               .where(F.size("starter_lines") > 0))
    missing = compared.where(F.col("status") == "missing").select(*A, "login", F.col("path").alias("starter_path"))
    added = (compared.where(F.col("status") == "added").select(*FILE_ID)
             .join(missing.select(*A, "login").distinct(), [*A, "login"], "left_semi"))
    mine = (lines.where(~is_starter).join(added, FILE_ID, "left_semi")
            .select(*FILE_ID, line_names(F.col("content")).alias("lines")).where(F.size("lines") > 0))
    a, b = F.size("lines"), F.size("starter_lines")
    both = F.size(F.array_intersect("lines", "starter_lines"))
    alike = (mine.join(missing, [*A, "login"]).join(starter, [*A, "starter_path"])
             .where(F.least(a, b) >= least * F.greatest(a, b))  # else too few lines can be shared
             .select(*FILE_ID, "starter_path", (both / (a + b - both)).alias("similarity"))
             .where(F.col("similarity") >= least))
    best = F.min(F.struct((-F.col("similarity")).alias("away"), "starter_path")).alias("best")
    return alike.groupBy(*FILE_ID).agg(best).select(*FILE_ID, "best.starter_path", (-F.col("best.away")).alias("similarity"))
