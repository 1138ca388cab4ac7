"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from forklore.plans import documents, enrollment, files, streams, submissions
from forklore.tables import TABLE_NAMES

CASES = [
    ("head_files", files.head_files, files.HEAD_FILES_SQL),
    ("filter_paths", files.filter_paths, files.ARTIFACT_FREE_HEAD_FILES_SQL),
    ("origin_hashes", files.origin_hashes, files.ORIGIN_HASHES_SQL),
    ("read_file_tree", files.read_file_tree, files.FILE_TREE_SQL),
    ("hash_files", files.hash_files, files.GIT_BLOB_IDS_SQL),
    ("compare_to_origin", files.compare_to_origin, files.STARTER_COMPARISON_SQL),
    ("identical_files_report", files.identical_files_report, files.IDENTICAL_FILES_SQL),
    ("collate_downloaded_files", files.collate_downloaded_files, files.COLLATED_PATHS_SQL),
    ("parse_nicknames", enrollment.parse_nicknames, enrollment.NICKNAME_LINES_SQL),
    ("roster_names", submissions.roster_names, submissions.ROSTER_NAMES_SQL),
    ("flatten_repo_export", submissions.flatten_repo_export, submissions.REPOS_SQL),
    ("find_submissions", submissions.find_submissions, submissions.SUBMISSIONS_SQL),
    ("exclude_non_students", submissions.exclude_non_students, submissions.STUDENT_SUBMISSIONS_SQL),
    ("submission_lateness", submissions.submission_lateness, submissions.LATENESS_SQL),
    ("student_commits", submissions.student_commits, submissions.STUDENT_COMMITS_SQL),
    ("file_mod_times", files.file_mod_times, files.FILE_MOD_TIMES_SQL),
    ("infer_logins", submissions.infer_logins, submissions.INFERRED_LOGINS_SQL),
    ("clone_selection", submissions.clone_selection, submissions.CLONE_SELECTION_SQL),
    ("select_submissions", submissions.select_submissions, submissions.SAMPLE_SUBMISSIONS_SQL),
    ("late_commit_times", submissions.late_commit_times, submissions.LATE_COMMIT_TIMES_SQL),
    ("lateness_by_assignment", submissions.lateness_by_assignment, submissions.LATENESS_COUNTS_SQL),
    ("export_commit_history", submissions.export_commit_history, submissions.COMMIT_HISTORY_SQL),
    ("novel_files", files.novel_files, files.NOVEL_FILES_SQL),
    ("collection_set", files.collection_set, files.COLLECTION_SET_SQL),
    ("collect_changed_files", files.collect_changed_files, files.SYNC_ACTIONS_SQL),
    ("stale_files", files.stale_files, files.STALE_FILES_SQL),
    ("sync_plan", files.sync_plan, files.SYNC_PLAN_SQL),
    ("sync_summary", files.sync_summary, files.SYNC_SUMMARY_SQL),
    ("plan_destinations", files.plan_destinations, files.DESTINATIONS_SQL),
    ("changed_file_times", files.changed_file_times, files.CHANGED_FILE_TIMES_SQL),
    ("demote_headings", documents.demote_headings, documents.DEMOTED_READMES_SQL),
    ("attach_names", submissions.attach_names, submissions.DISPLAY_NAMES_SQL),
    ("lateness_monitor_stream", streams.lateness_monitor_stream, submissions.LATENESS_SQL),
    ("refresh_file_tree", files.refresh_file_tree, files.REFRESHED_TREE_SQL),
    ("late_commit_report", submissions.late_commit_report, submissions.LATE_COMMIT_REPORT_SQL),
    ("mod_times_stream", streams.mod_times_stream, files.FILE_MOD_TIMES_SQL),
]


def normalise(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def canonical(records):
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, tables, name, job, sql):
    root, con = tables
    df = job(spark, root)
    got = canonical(tuple(r) for r in df.collect())
    want_rel = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql}) q")
    want = canonical(want_rel.fetchall())
    assert len(got) == len(want)
    assert got == want
