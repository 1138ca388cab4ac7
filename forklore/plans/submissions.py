"""Submission jobs over a folder of tables: repositories, logins, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.operators import submissions as O
from forklore.sources import repo_export as R
from forklore.session import stored_table
from forklore.tables import Tables


def repos(t: Tables) -> DataFrame:
    """Each repository's names and origin, parsed once per job and stored as a
    table below the checkpoint folder for the job's branches."""
    return t.derived("repos", lambda: stored_table(R.repo_names(t.repo_pages), "repo-names"))


def submissions(t: Tables) -> DataFrame:
    return t.derived("submissions", lambda: O.find_submissions(repos(t), t.assignment_specs))


def student_submissions(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        excluded = O.excluded_logins(t.team_members, t.exclusions)
        return O.exclude_non_students(submissions(t), excluded)
    return t.derived("student_submissions", build)


def flatten_repo_export(spark: SparkSession, root: str) -> DataFrame:
    return R.flatten_repo_export(Tables(spark, root).repo_pages)


def repo_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return R.rejected_pages(Tables(spark, root).repo_pages)


def export_commit_history(spark: SparkSession, root: str) -> DataFrame:
    return R.export_commit_history(Tables(spark, root).repo_pages)


def find_submissions(spark: SparkSession, root: str) -> DataFrame:
    return submissions(Tables(spark, root))


def infer_logins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.infer_logins(repos(t), t.assignment_specs)


def exclude_non_students(spark: SparkSession, root: str) -> DataFrame:
    return student_submissions(Tables(spark, root))


def select_submissions(spark: SparkSession, root: str) -> DataFrame:
    """A sample for trial runs: the first five students of each assignment."""
    return O.rank_by_login(student_submissions(Tables(spark, root)), limit=5)


def clone_selection(spark: SparkSession, root: str) -> DataFrame:
    """Every student repository to clone, positioned by login."""
    return O.rank_by_login(student_submissions(Tables(spark, root)))


def student_commits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.student_commits(t.commits, student_submissions(t))


def submission_lateness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.submission_lateness(submissions(t), t.commits, t.assignment_specs)


def late_commit_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.late_commit_times(submissions(t), t.commits, t.assignment_specs)


def late_commit_report(spark: SparkSession, root: str) -> DataFrame:
    """One text per assignment on late and missing work."""
    t = Tables(spark, root)
    args = submissions(t), t.commits, t.assignment_specs
    return O.late_commit_report(O.submission_lateness(*args), O.late_commit_times(*args), O.roster_names(t.rosters))


def lateness_by_assignment(spark: SparkSession, root: str) -> DataFrame:
    late = submission_lateness(spark, root)
    return late.groupBy("course", "assignment", "label").agg(
        F.count(F.lit(1)).alias("n_submissions"))


def roster_names(spark: SparkSession, root: str) -> DataFrame:
    return O.roster_names(Tables(spark, root).rosters)


def named_submissions(t: Tables) -> DataFrame:
    return O.attach_names(student_submissions(t), O.roster_names(t.rosters), repos(t))


def attach_names(spark: SparkSession, root: str) -> DataFrame:
    return named_submissions(Tables(spark, root))


# Reference SQL (DuckDB dialect) for the roster job; the tests compare the
# job with it.
ROSTER_NAMES_SQL = """
WITH present AS (
  SELECT course, bool_or(preferred IS NOT NULL) AS has_preferred,
         bool_or(english IS NOT NULL) AS has_english, bool_or("first" IS NOT NULL) AS has_first
  FROM rosters GROUP BY course),
named AS (
  SELECT r.course, trim(r.github, E' \\t\\n\\r') AS login, r.row_no,
         CASE WHEN r.layout = 'full_name' THEN
                CASE WHEN len(string_split_regex(trim(r.full_name), '\\s+')) = 1
                       AND trim(r.full_name) <> '' THEN
                       coalesce(nullif(r.nickname, ''), trim(r.full_name))
                     ELSE coalesce(nullif(r.nickname, ''),
                                   nullif(regexp_extract(r.full_name, '^\\s*(\\S+)', 1), ''))
                          || ' ' || nullif(regexp_extract(r.full_name, '(\\S+)\\s*$', 1), '') END
              ELSE CASE WHEN p.has_preferred THEN r.preferred
                        WHEN p.has_english THEN r.english
                        WHEN p.has_first THEN r."first" END || ' ' || r.last END AS display_name
  FROM rosters r LEFT JOIN present p USING (course))
SELECT course, login, arg_max(display_name, row_no) AS display_name
FROM named WHERE login IS NOT NULL AND display_name IS NOT NULL
GROUP BY course, login
"""

# Reference SQL (DuckDB dialect) for the repository chain: listing pages to
# repositories, submissions, exclusions, lateness and student commits.

REPOS_SQL = """
WITH page AS (
  SELECT page_id, source, fetched_at, body FROM repo_pages WHERE json_valid(body)),
gql AS (
  SELECT p.page_id, p.fetched_at, p.source, unnest(json_extract(p.body, '$.data.organization.repositories.nodes[*]')) AS n
  FROM page p
  WHERE p.source = 'graphql_org'
    AND json_type(json_extract(p.body, '$.data.organization.repositories.nodes')) = 'ARRAY'),
rest AS (
  SELECT p.page_id, p.fetched_at, p.source, unnest(json_extract(p.body, '$[*]')) AS n
  FROM page p WHERE p.source = 'rest_forks' AND json_type(p.body) = 'ARRAY'),
listing AS (
  SELECT page_id, fetched_at, source, n ->> 'nameWithOwner' AS repo_id, NULL::VARCHAR AS fork_of,
         n -> 'templateRepository' ->> 'nameWithOwner' AS template_of,
         n -> 'readme' ->> 'text' AS readme, NULL::VARCHAR AS owner_name,
         coalesce(json_array_length(n -> 'ref' -> 'target' -> 'history' -> 'edges'), 0)::INTEGER AS n_commits
  FROM gql
  UNION ALL
  SELECT page_id, fetched_at, source, n ->> 'full_name', n -> 'parent' ->> 'full_name', NULL, NULL,
         n ->> 'owner_name', NULL::INTEGER
  FROM rest),
chosen AS (
  SELECT repo_id, arg_max(struct_pack(page_id := page_id, source := source, fork_of := fork_of,
                                      template_of := template_of, readme := readme,
                                      owner_name := owner_name, n_commits := n_commits),
                          struct_pack(f := fetched_at, p := page_id)) AS r
  FROM listing WHERE repo_id IS NOT NULL GROUP BY repo_id)
SELECT repo_id, split_part(repo_id, '/', 1) AS owner, substr(repo_id, strpos(repo_id, '/') + 1) AS name,
       r.source AS source, r.fork_of AS fork_of, r.template_of AS template_of, r.readme AS readme,
       r.owner_name AS owner_name, r.n_commits AS n_commits, r.page_id AS page_id
FROM chosen
"""

SUBMISSIONS_SQL = f"""
WITH repos AS ({REPOS_SQL}),
fork AS (
  SELECT s.course, s.assignment, r.repo_id, r.owner, r.owner AS login
  FROM repos r JOIN assignment_specs s ON s.mode = 'fork' AND r.fork_of = s.origin_repo),
prefixed AS (
  SELECT s.course, s.assignment, r.repo_id, r.owner,
         substr(r.name, length(split_part(s.origin_repo, '/', 2)) + 2) AS login
  FROM repos r JOIN assignment_specs s
    ON s.mode = 'prefix' AND r.owner = split_part(s.origin_repo, '/', 1)
   AND starts_with(r.name, split_part(s.origin_repo, '/', 2) || '-')),
generated AS (
  SELECT s.course, s.assignment, r.repo_id, r.owner, r.name
  FROM repos r JOIN assignment_specs s ON s.mode = 'template' AND r.template_of = s.origin_repo),
bounds AS (SELECT course, assignment, min(name) AS lo, max(name) AS hi FROM generated GROUP BY ALL),
common AS (
  SELECT course, assignment, max(i) AS n
  FROM bounds, generate_series(1, least(length(lo), length(hi))) AS g(i)
  WHERE substr(lo, 1, i) = substr(hi, 1, i) GROUP BY ALL)
SELECT * FROM fork
UNION ALL SELECT * FROM prefixed
UNION ALL
SELECT g.course, g.assignment, g.repo_id, g.owner, substr(g.name, coalesce(c.n, 0) + 1) AS login
FROM generated g LEFT JOIN common c USING (course, assignment)
"""

STUDENT_SUBMISSIONS_SQL = f"""
WITH subs AS ({SUBMISSIONS_SQL}),
excluded AS (
  SELECT course, lower(trim(login)) AS k FROM team_members
  WHERE lower(team) IN ('instructors', 'faculty', 'ninjas')
  UNION SELECT course, lower(trim(login)) FROM exclusions)
SELECT * FROM subs s
WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.course = s.course
                  AND (e.k = lower(trim(s.owner)) OR e.k = lower(trim(s.login))))
"""

LATENESS_SQL = f"""
WITH subs AS ({SUBMISSIONS_SQL}),
c AS (SELECT DISTINCT repo_id, sha, author_email, authored_at FROM commits),
counted AS (
  SELECT s.course, s.assignment, s.repo_id, s.login, count(c.sha) AS n_commits,
         count(c.sha) FILTER (WHERE c.authored_at > a.deadline) AS n_late
  FROM subs s JOIN assignment_specs a USING (course, assignment)
  LEFT JOIN c ON c.repo_id = s.repo_id AND c.author_email <> a.staff_email
  GROUP BY ALL)
SELECT *, CASE WHEN n_commits = 0 THEN 'no_commits' WHEN n_late = n_commits THEN 'late'
               WHEN n_late > 0 THEN 'some_late' ELSE 'on_time' END AS label
FROM counted
"""

STUDENT_COMMITS_SQL = f"""
WITH students AS ({STUDENT_SUBMISSIONS_SQL}),
c AS (SELECT DISTINCT ON (repo_id, sha) * FROM commits)
SELECT s.course, s.assignment, s.login, c.repo_id, c.sha, c.seq, c.authored_at, c.committed_at,
       c.files
FROM c JOIN students s ON c.repo_id = s.repo_id
WHERE lower(c.author_login) = lower(s.login) AND len(c.parents) <= 1
"""

INFERRED_LOGINS_SQL = f"""
SELECT course, assignment, repo_id, login FROM ({SUBMISSIONS_SQL}) s
JOIN assignment_specs a USING (course, assignment) WHERE a.mode = 'template'
"""

CLONE_SELECTION_SQL = f"""
SELECT course, assignment, repo_id, login,
       CAST(row_number() OVER (PARTITION BY course, assignment ORDER BY login, repo_id) AS INTEGER)
         AS position
FROM ({STUDENT_SUBMISSIONS_SQL}) s
"""

SAMPLE_SUBMISSIONS_SQL = f"""
SELECT * FROM ({CLONE_SELECTION_SQL}) c WHERE position <= 5
"""

LATE_COMMIT_TIMES_SQL = f"""
SELECT DISTINCT s.course, s.assignment, s.repo_id, c.authored_at AS late_at, s.login,
       strftime(timezone(a.display_tz, c.authored_at), '%H:%M %a, %b %-d') AS shown
FROM ({SUBMISSIONS_SQL}) s JOIN assignment_specs a USING (course, assignment)
JOIN commits c ON c.repo_id = s.repo_id
WHERE c.author_email <> a.staff_email AND c.authored_at > a.deadline
"""

LATENESS_COUNTS_SQL = f"""
SELECT course, assignment, label, count(*) AS n_submissions FROM ({LATENESS_SQL}) l GROUP BY ALL
"""

COMMIT_HISTORY_SQL = f"""
WITH page AS (SELECT page_id, fetched_at, body FROM repo_pages
              WHERE source = 'graphql_org' AND json_valid(body)),
nodes AS (
  SELECT page_id, fetched_at, unnest(json_extract(body, '$.data.organization.repositories.nodes[*]')) AS n
  FROM page WHERE json_type(json_extract(body, '$.data.organization.repositories.nodes')) = 'ARRAY'),
chosen AS (SELECT r.repo_id, r.page_id FROM ({REPOS_SQL}) r WHERE r.source = 'graphql_org'),
picked AS (
  SELECT c.repo_id, n.n FROM chosen c JOIN nodes n
    ON n.page_id = c.page_id AND n.n ->> 'nameWithOwner' = c.repo_id),
edges AS (
  SELECT repo_id, unnest(json_extract(n, '$.ref.target.history.edges[*]')) AS e,
         generate_subscripts(json_extract(n, '$.ref.target.history.edges[*]'), 1) - 1 AS seq
  FROM picked)
SELECT repo_id, e -> 'node' ->> 'oid' AS sha, CAST(seq AS INTEGER) AS seq,
       CAST(e -> 'node' ->> 'authoredDate' AS TIMESTAMPTZ) AS authored_at,
       CAST(e -> 'node' ->> 'committedDate' AS TIMESTAMPTZ) AS committed_at,
       CAST(e -> 'node' ->> 'pushedDate' AS TIMESTAMPTZ) AS pushed_at,
       e -> 'node' -> 'author' ->> 'name' AS author_name,
       e -> 'node' -> 'author' ->> 'email' AS author_email,
       CAST(e -> 'node' -> 'author' ->> 'date' AS TIMESTAMPTZ) AS author_at
FROM edges
"""

DISPLAY_NAMES_SQL = f"""
WITH roster AS (
  SELECT course, lower(login) AS k, arg_min(display_name, login) AS roster_name
  FROM ({ROSTER_NAMES_SQL}) r GROUP BY ALL)
SELECT s.course, s.assignment, s.repo_id, s.login,
       coalesce(r.roster_name, nullif(p.owner_name, ''), s.login) AS display_name
FROM ({STUDENT_SUBMISSIONS_SQL}) s
LEFT JOIN roster r ON r.course = s.course AND r.k = lower(s.login)
LEFT JOIN ({REPOS_SQL}) p ON p.repo_id = s.repo_id
"""

LATE_COMMIT_REPORT_SQL = f"""
WITH late AS ({LATENESS_SQL}),
roster AS (
  SELECT course, lower(login) AS k, arg_min(display_name, login) AS roster_name
  FROM ({ROSTER_NAMES_SQL}) r GROUP BY ALL),
overview AS (
  SELECT course, assignment,
         coalesce('No commits: ' || string_agg(login, ', ' ORDER BY login) FILTER (WHERE label = 'no_commits') || chr(10), '')
         || coalesce('Late: ' || string_agg(login, ', ' ORDER BY login) FILTER (WHERE label = 'late') || chr(10), '')
         || coalesce('Some late commits: ' || string_agg(login, ', ' ORDER BY login) FILTER (WHERE label = 'some_late') || chr(10), '')
           AS head
  FROM late GROUP BY ALL),
blocks AS (
  SELECT t.course, t.assignment, t.repo_id, t.login, coalesce(any_value(r.roster_name), t.login) AS name,
         '  ' || t.login || ':' || chr(10) || string_agg('    ' || t.shown || chr(10), '' ORDER BY t.late_at) AS block
  FROM ({LATE_COMMIT_TIMES_SQL}) t LEFT JOIN roster r ON r.course = t.course AND r.k = lower(t.login)
  GROUP BY t.course, t.assignment, t.repo_id, t.login),
details AS (
  SELECT course, assignment, string_agg(block, '' ORDER BY name, login, repo_id) AS body FROM blocks GROUP BY ALL)
SELECT course, assignment, head || coalesce(body, '') AS report
FROM overview LEFT JOIN details USING (course, assignment)
"""
