"""The streaming monitors equal their batch reports, whatever the batching,
order, repeats and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from forklore.operators import modtimes as MT
from forklore.operators import submissions as O
from forklore.plans import streams
from forklore.plans.notebook_answers import NotebookPipeline
from forklore.plans.submissions import student_submissions, submissions
from forklore.sources.file_tree import read_file_tree
from forklore.streaming import monitors as M
from forklore.tables import Tables

from notebook_fixtures import SPEC, SPECS_SCHEMA, files_rows
from table_rows import rows
from test_notebooks_bruteforce import read_cells


def write_parts(commits, folder, parts, seed):
    """Write the commits as `parts` files in shuffled order, repeating some rows."""
    shuffled = commits.unionByName(commits.sample(fraction=0.2, seed=seed)) \
        .withColumn("part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("part") == i).drop("part").coalesce(1) \
            .write.mode("append").parquet(folder)


def test_monitors_equal_batch_after_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    commits = t.commits
    inbox = os.path.join(scratch_dir, "inbox")
    state = os.path.join(scratch_dir, "state")
    first = commits.filter(F.col("seq") % 2 == 0)
    write_parts(first, inbox, 3, seed=1)

    stream = M.stream_table(spark, inbox, max_files_per_trigger=1)
    subs, students = submissions(t), student_submissions(t)
    M.lateness_monitor(stream, subs, t.assignment_specs, state)
    M.mod_times_monitor(M.stream_table(spark, inbox, max_files_per_trigger=1), students, state)

    # restart after more files arrived, including rows already seen
    write_parts(commits, inbox, 2, seed=2)
    late = M.lateness_monitor(M.stream_table(spark, inbox, max_files_per_trigger=1), subs,
                              t.assignment_specs, state)
    times = M.mod_times_monitor(M.stream_table(spark, inbox, max_files_per_trigger=1), students, state)

    batch_late = O.submission_lateness(subs, commits, t.assignment_specs)
    assert rows(late) == rows(batch_late.select(*late.columns))
    batch_times = MT.file_mod_times(O.student_commits(commits, students))
    assert rows(times) == rows(batch_times.select(*times.columns))
    assert len(rows(late)) > 0 and len(rows(times)) > 0
    # The report is kept once, not once for every batch.
    assert os.listdir(os.path.join(state, "mod_times")) == ["checkpoint"]


def test_rewritten_file_is_read_again(spark, scratch_dir):
    inbox, state = os.path.join(scratch_dir, "commits.parquet"), os.path.join(scratch_dir, "state")
    subs = spark.createDataFrame([("c", "hw", "amy/hw", "amy")], "course string, assignment string, repo_id string, login string")
    specs = spark.createDataFrame([("c", "hw", "staff@x")], "course string, assignment string, staff_email string") \
        .withColumn("deadline", F.lit("2020-01-02").cast("timestamp"))

    def write(ids, mode):
        commits = spark.createDataFrame([("amy/hw", i, "amy@x") for i in ids], "repo_id string, sha string, author_email string")
        commits.withColumn("authored_at", F.lit("2020-01-01").cast("timestamp")).coalesce(1).write.mode(mode).parquet(inbox)

    def counted():
        folder = M.current_state(spark, inbox, state)
        return rows(M.lateness_monitor(M.stream_table(spark, inbox), subs, specs, folder), "n_commits"), folder

    write("ab", "overwrite")
    first, kept = counted()
    write("bc", "append")
    assert (first, counted()) == ([(2,)], ([(3,)], kept))
    write("abcde", "overwrite")
    again, fresh = counted()
    assert again == [(5,)] and fresh != kept


def test_unreadable_changes_are_an_error(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "part-0.parquet"), "w") as file:
        file.write("not Parquet")
    with pytest.raises(Exception):
        M._stored_rows(spark, scratch_dir, "k string, v long, batch_id long").collect()


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_unreadable_notebooks_follow_their_latest_copy(spark, data_dir, scratch_dir, table_set):
    copies = Tables(spark, os.path.join(data_dir, table_set)).notebook_copies
    latest = {}
    for r in copies.collect():
        if r.path.endswith(".ipynb"):
            key = (r.course, r.assignment, r.login, r.path)
            latest[key] = max(latest.get(key, (r.collected_at, r.copy_id, r.content)), (r.collected_at, r.copy_id, r.content), key=lambda x: x[:2])
    expected = {(*key, copy_id, at) for key, (at, copy_id, content) in latest.items() if read_cells(bytes(content)) is None}
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    for seed, half in enumerate([copies.filter("copy_id % 2 = 0"), copies.filter("copy_id % 2 = 1")]):
        write_parts(half, inbox, 2, seed)
        found = M.notebook_rejects_monitor(M.stream_table(spark, inbox, max_files_per_trigger=1), state)
    rejects = found.collect()
    assert {tuple(r)[:6] for r in rejects} == expected and len(rejects) == len(expected) > 0
    assert all(r.reason for r in rejects)


def test_answers_follow_a_folder_tree(spark, scratch_dir):
    tree, state = os.path.join(scratch_dir, "tree"), os.path.join(scratch_dir, "state")
    specs = spark.createDataFrame([SPEC], SPECS_SCHEMA)
    files = {(c, a, login, path): content for c, a, login, path, content in files_rows()}

    def store(*logins, modified=None):
        for key, content in files.items():
            if key[2] in logins:
                path = os.path.join(tree, *key)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(path, "wb") as file:
                    file.write(content)
                if modified:
                    os.utime(path, (modified, modified))

    def check():
        found = rows(streams.answers_in_file_tree(spark, tree, specs, state, settle_seconds=0, parts_per_assignment=3))
        assert found == rows(NotebookPipeline(read_file_tree(spark, tree), specs).status)
        return found

    store("origin", "amy", "bob")
    first = check()
    assert first and check() == first
    batches = spark.read.parquet(f"{state}/answer_status/changes").count()
    assert batches == 3  # one row for each notebook, none for the second call
    # Bob's new copy and Cat's first one come with an old modification time.
    files[(*SPEC[:2], "bob", "day1.ipynb")] = files[(*SPEC[:2], "amy", "day1.ipynb")]
    store("bob", "cat", modified=1_000_000_000)
    assert check() != first
    assert spark.read.parquet(f"{state}/answer_status/changes").count() == batches + 2
