"""File collection and modification-time jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.operators import files as O
from forklore.operators import modtimes as M
from forklore.operators import submissions as S
from forklore.plans import submissions
from forklore.plans.submissions import student_submissions
from forklore.session import stored_table
from forklore.tables import Tables

A = O.A
FILE_ID = O.FILE_ID


def heads(t: Tables) -> DataFrame:
    return t.derived("heads", lambda: O.head_files(t.commits, t.tree_entries))


def novel(t: Tables) -> DataFrame:
    hashes = O.origin_hashes(t.tree_entries, t.assignment_specs)
    return O.novel_files(heads(t), student_submissions(t), hashes)


def wanted(t: Tables) -> DataFrame:
    return t.derived("wanted", lambda: O.collection_set(heads(t), novel(t), t.assignment_specs))


def stored(t: Tables) -> DataFrame:
    return O.hash_files(t.collected_files)


def actions(t: Tables) -> DataFrame:
    return O.sync_actions(wanted(t), stored(t))


def head_files(spark: SparkSession, root: str) -> DataFrame:
    return heads(Tables(spark, root))


def filter_paths(spark: SparkSession, root: str) -> DataFrame:
    return O.filter_paths(heads(Tables(spark, root)), "artifacts")


def origin_hashes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.origin_hashes(t.tree_entries, t.assignment_specs)


def novel_files(spark: SparkSession, root: str) -> DataFrame:
    return novel(Tables(spark, root))


def collection_set(spark: SparkSession, root: str) -> DataFrame:
    return wanted(Tables(spark, root))


def plan_destinations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    starters = t.assignment_specs.select(*A, "starter_folder")
    students = (wanted(t).join(starters, A)
                .filter(F.col("login") != F.col("starter_folder")))
    return O.plan_destinations(students, flatten=True)


def hash_files(spark: SparkSession, root: str) -> DataFrame:
    return stored(Tables(spark, root))


def collect_changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per wanted file: `add`, `update` or `unchanged` against the stored tree."""
    return actions(Tables(spark, root))


def stale_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.stale_files(t.collected_files, wanted(t))


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.sync_plan(wanted(t), stored(t))


def outdated_starter_files(spark: SparkSession, root: str) -> DataFrame:
    """Students' files that still are an older version of the starter's."""
    t = Tables(spark, root)
    return O.outdated_files(heads(t), student_submissions(t), t.assignment_specs, t.commits, t.tree_entries)


def renamed_starter_files(spark: SparkSession, root: str) -> DataFrame:
    """Starter files that students handed in under another name, edited or not."""
    t = Tables(spark, root)
    compared = stored_table(O.compare_to_origin(stored(t), t.assignment_specs)
                            .where(F.col("status").isin("added", "missing")), "compared-files")
    return O.renamed_files(t.collected_files, compared, t.assignment_specs)


def known_contents(t: Tables) -> DataFrame:
    """Every file content at hand: fetched blobs and stored files."""
    return t.blobs.select("content").unionByName(t.collected_files.select("content"))


def refresh_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """The stored file tree after writing every wanted content that is at hand."""
    t = Tables(spark, root)
    plan = stored_table(O.sync_plan(wanted(t), stored(t)), "sync-plan")
    return O.refreshed_tree(plan, t.collected_files, known_contents(t))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.sync_summary(student_submissions(t), actions(t))


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """The stored file tree with sizes, starter copies marked."""
    t = Tables(spark, root)
    starters = t.assignment_specs.select(*A, "starter_folder")
    return (t.collected_files.join(starters, A, "left")
            .select(*FILE_ID, F.octet_length("content").cast("long").alias("size"),
                    F.coalesce(F.col("login") == F.col("starter_folder"),
                               F.lit(False)).alias("is_starter")))


def compare_to_origin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.compare_to_origin(stored(t), t.assignment_specs)


def identical_files_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.identical_files(stored(t), t.assignment_specs)


def collate_downloaded_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.collated_paths(O.compare_to_origin(stored(t), t.assignment_specs))


def mod_times(t: Tables) -> DataFrame:
    return t.derived("mod_times", lambda: M.file_mod_times(
        S.student_commits(t.commits, student_submissions(t))))


def changed_times(t: Tables) -> DataFrame:
    return M.changed_file_times(mod_times(t), heads(t), student_submissions(t),
                                t.assignment_specs)


def file_mod_times(spark: SparkSession, root: str) -> DataFrame:
    return mod_times(Tables(spark, root))


def changed_file_times(spark: SparkSession, root: str) -> DataFrame:
    return changed_times(Tables(spark, root))


def natural_order(spark: SparkSession, root: str) -> DataFrame:
    return M.natural_order(mod_times(Tables(spark, root)))


def file_modification_times(spark: SparkSession, root: str) -> DataFrame:
    """Changed files' last modification times with each path's rank in
    natural order within the assignment: the cells of the per-assignment
    student-by-file table."""
    changed = changed_times(Tables(spark, root))
    ranks = M.natural_order(changed).withColumnRenamed("rank", "path_rank")
    return changed.join(ranks, [*A, "path"]).select(*FILE_ID, "modified_at", "path_rank")


def mod_time_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the student-by-file matrix for every assignment."""
    return M.mod_time_rows(changed_times(Tables(spark, root)))


# Reference SQL (DuckDB dialect) over the tables registered as views, stating
# what some of the jobs above return; the tests compare the jobs with it.

HEAD_FILES_SQL = """
SELECT t.repo_id, t.path, t.blob_sha
FROM tree_entries t
JOIN (SELECT DISTINCT repo_id, sha FROM commits WHERE seq = 0) h
  ON t.repo_id = h.repo_id AND t.commit_sha = h.sha
WHERE t.type = 'blob'
"""

ARTIFACT_FREE_HEAD_FILES_SQL = f"""
SELECT * FROM ({HEAD_FILES_SQL}) h
WHERE NOT regexp_matches(path, '(?i)(\\.(bak|csv|exe|jff|jpg|jpeg|png|pyc|svg)|~)\\z')
  AND path NOT IN ('.gitignore', 'FETCH_HEAD')
"""

ORIGIN_HASHES_SQL = """
SELECT DISTINCT s.course, s.assignment, t.blob_sha
FROM tree_entries t JOIN assignment_specs s ON t.repo_id = s.origin_repo
WHERE t.type = 'blob'
"""

FILE_TREE_SQL = """
SELECT c.course, c.assignment, c.login, c.path, octet_length(c.content) AS size,
       coalesce(c.login = s.starter_folder, false) AS is_starter
FROM collected_files c LEFT JOIN assignment_specs s USING (course, assignment)
"""

GIT_BLOB_IDS_SQL = """
SELECT course, assignment, login, path,
       sha1(encode('blob ' || octet_length(content)) || '\\x00'::BLOB || content) AS blob_sha
FROM collected_files
"""

STARTER_COMPARISON_SQL = """
WITH f AS (
  SELECT c.course, c.assignment, c.login, c.path, c.content, s.starter_folder
  FROM collected_files c JOIN assignment_specs s USING (course, assignment)),
starter AS (SELECT course, assignment, path, content FROM f WHERE login = starter_folder),
student AS (SELECT course, assignment, login, path, content FROM f WHERE login <> starter_folder),
expected AS (
  SELECT l.course, l.assignment, l.login, s.path, s.content AS starter_content
  FROM (SELECT DISTINCT course, assignment, login FROM student) l
  JOIN starter s USING (course, assignment))
SELECT coalesce(e.course, u.course) AS course, coalesce(e.assignment, u.assignment) AS assignment,
       coalesce(e.login, u.login) AS login, coalesce(e.path, u.path) AS path,
       CASE WHEN u.path IS NULL THEN 'missing'
            WHEN e.path IS NULL THEN 'added'
            WHEN u.content = e.starter_content THEN 'unchanged'
            ELSE 'changed' END AS status
FROM expected e FULL OUTER JOIN student u
  ON e.course = u.course AND e.assignment = u.assignment AND e.login = u.login AND e.path = u.path
"""

IDENTICAL_FILES_SQL = f"""
SELECT course, assignment, login, path FROM ({STARTER_COMPARISON_SQL}) c
WHERE status = 'unchanged'
"""

COLLATED_PATHS_SQL = f"""
WITH changed AS (
  SELECT course, assignment, login, path,
         regexp_extract(regexp_extract(path, '([^/]*)\\z', 1), '^.+?(\\.[^.]*)\\z', 1) AS ext
  FROM ({STARTER_COMPARISON_SQL}) c WHERE status = 'changed')
SELECT course, assignment, login, path,
       left(path, length(path) - length(ext)) || '/' || login || ext AS collated_path
FROM changed
"""

FILE_MOD_TIMES_SQL = f"""
WITH sc AS ({submissions.STUDENT_COMMITS_SQL}),
touched AS (SELECT course, assignment, login, repo_id, sha, committed_at, unnest(files) AS path FROM sc)
SELECT course, assignment, login, path, max(committed_at) AS modified_at,
       count(DISTINCT (repo_id, sha)) AS n_commits
FROM touched GROUP BY ALL
"""

NOVEL_FILES_SQL = f"""
SELECT s.course, s.assignment, s.login, h.repo_id, h.path, h.blob_sha
FROM ({HEAD_FILES_SQL}) h JOIN ({submissions.STUDENT_SUBMISSIONS_SQL}) s ON h.repo_id = s.repo_id
WHERE NOT EXISTS (SELECT 1 FROM ({ORIGIN_HASHES_SQL}) o
                  WHERE o.course = s.course AND o.assignment = s.assignment AND o.blob_sha = h.blob_sha)
"""

COLLECTION_SET_SQL = f"""
WITH both_sides AS (
  SELECT a.course, a.assignment, a.starter_folder AS login, h.repo_id, h.path, h.blob_sha
  FROM ({HEAD_FILES_SQL}) h JOIN assignment_specs a ON h.repo_id = a.origin_repo
  UNION ALL
  SELECT course, assignment, login, repo_id, path, blob_sha FROM ({NOVEL_FILES_SQL}) n)
SELECT course, assignment, login, path, arg_min(blob_sha, repo_id) AS blob_sha
FROM both_sides GROUP BY ALL
"""

SYNC_ACTIONS_SQL = f"""
SELECT w.course, w.assignment, w.login, w.path, w.blob_sha,
       CASE WHEN s.blob_sha IS NULL THEN 'add' WHEN s.blob_sha = w.blob_sha THEN 'unchanged'
            ELSE 'update' END AS action
FROM ({COLLECTION_SET_SQL}) w
LEFT JOIN ({GIT_BLOB_IDS_SQL}) s USING (course, assignment, login, path)
"""

STALE_FILES_SQL = f"""
SELECT DISTINCT course, assignment, login, path FROM collected_files c
WHERE NOT EXISTS (SELECT 1 FROM ({COLLECTION_SET_SQL}) w
                  WHERE w.course = c.course AND w.assignment = c.assignment
                    AND w.login = c.login AND w.path = c.path)
"""

SYNC_PLAN_SQL = f"""
SELECT * FROM ({SYNC_ACTIONS_SQL}) a
UNION ALL
SELECT course, assignment, login, path, NULL AS blob_sha, 'delete' AS action FROM ({STALE_FILES_SQL}) s
"""

SYNC_SUMMARY_SQL = f"""
WITH per_login AS (
  SELECT course, assignment, login, count(*) AS n,
         list_sort(list(path) FILTER (WHERE action IN ('add', 'update'))) AS paths
  FROM ({SYNC_ACTIONS_SQL}) a GROUP BY ALL)
SELECT s.course, s.assignment, s.repo_id, s.login,
       CASE WHEN p.n IS NULL THEN 'no_files' WHEN coalesce(len(p.paths), 0) = 0 THEN 'no_new_files'
            ELSE 'updated' END AS status,
       CASE WHEN coalesce(len(p.paths), 0) > 0 THEN p.paths ELSE []::VARCHAR[] END AS paths
FROM ({submissions.STUDENT_SUBMISSIONS_SQL}) s LEFT JOIN per_login p USING (course, assignment, login)
"""

DESTINATIONS_SQL = f"""
WITH students AS (
  SELECT w.course, w.assignment, w.login, w.path
  FROM ({COLLECTION_SET_SQL}) w JOIN assignment_specs a USING (course, assignment)
  WHERE w.login <> a.starter_folder AND NOT regexp_matches(w.path, '(?i)\\.(gif|jpg|jpeg|png)\\z')),
counted AS (SELECT *, count(*) OVER (PARTITION BY course, assignment, login) AS n FROM students)
SELECT course, assignment, login, path,
       CASE WHEN n = 1 THEN login || regexp_extract(regexp_extract(path, '([^/]*)\\z', 1),
                                                     '^.+?(\\.[^.]*)\\z', 1)
            ELSE login || '/' || path END AS dst
FROM counted
"""

CHANGED_FILE_TIMES_SQL = f"""
WITH heads AS ({HEAD_FILES_SQL}),
same AS (
  SELECT DISTINCT s.course, s.assignment, s.login, h.path
  FROM heads h JOIN ({submissions.STUDENT_SUBMISSIONS_SQL}) s ON h.repo_id = s.repo_id
  JOIN assignment_specs a ON a.course = s.course AND a.assignment = s.assignment
  JOIN heads o ON o.repo_id = a.origin_repo AND o.path = h.path AND o.blob_sha = h.blob_sha)
SELECT m.* FROM ({FILE_MOD_TIMES_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM same x WHERE x.course = m.course AND x.assignment = m.assignment
                  AND x.login = m.login AND x.path = m.path)
  AND NOT regexp_matches(m.path, '(?i)(\\.(bak|csv|exe|jff|jpg|jpeg|png|pyc|svg)|~)\\z')
  AND m.path NOT IN ('.gitignore', 'FETCH_HEAD')
"""

REFRESHED_TREE_SQL = f"""
WITH contents AS (
  SELECT sha1(encode('blob ' || octet_length(content)) || '\\x00'::BLOB || content) AS blob_sha,
         any_value(content) AS new_content
  FROM (SELECT content FROM blobs UNION ALL SELECT content FROM collected_files) c GROUP BY 1)
SELECT p.course, p.assignment, p.login, p.path,
       CASE p.action WHEN 'unchanged' THEN 'unchanged' WHEN 'delete' THEN 'leftover'
         ELSE CASE WHEN n.blob_sha IS NULL THEN 'pending' ELSE 'written' END END AS result,
       CASE WHEN p.action IN ('add', 'update') AND n.blob_sha IS NOT NULL THEN n.new_content
            ELSE f.content END AS content
FROM ({SYNC_PLAN_SQL}) p
LEFT JOIN collected_files f USING (course, assignment, login, path)
LEFT JOIN contents n ON n.blob_sha = p.blob_sha
"""
