from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forklore.operators import files as O
from forklore.operators import modtimes as M

from table_rows import rows

A = "course string, assignment string"


def blob(text):
    import hashlib
    data = text.encode()
    return hashlib.sha1(b"blob %d\x00" % len(data) + data).hexdigest()


@pytest.fixture(scope="module")
def repo(spark):
    """A made-up starter with two commits and one student who renamed,
    edited, kept, deleted and added files."""
    specs = spark.createDataFrame([("org/hw", "c", "hw", "origin")],
                                  "origin_repo string, course string, assignment string, "
                                  "starter_folder string")
    commits = spark.createDataFrame(
        [("org/hw", "o2", 0), ("org/hw", "o1", 1), ("amy/hw", "h", 0), ("amy/hw", "o2", 1)],
        "repo_id string, sha string, seq int")
    entries = [("org/hw", "o1", "a.py", "blob", blob("old a")),
               ("org/hw", "o2", "a.py", "blob", blob("a")),
               ("org/hw", "o2", "b.py", "blob", blob("b")),
               ("org/hw", "o2", "gone.py", "blob", blob("gone")),
               ("org/hw", "o2", "src", "tree", "t1"),
               ("amy/hw", "h", "renamed.py", "blob", blob("b")),      # b.py renamed
               ("amy/hw", "h", "a.py", "blob", blob("old a")),        # outdated starter copy
               ("amy/hw", "h", "gone.py", "blob", blob("gone!")),     # edited
               ("amy/hw", "h", "new.py", "blob", blob("new")),
               ("amy/hw", "h", "pic.PNG", "blob", blob("png"))]
    tree = spark.createDataFrame(entries, "repo_id string, commit_sha string, path string, "
                                          "type string, blob_sha string")
    subs = spark.createDataFrame([("c", "hw", "amy/hw", "amy", "amy")],
                                 f"{A}, repo_id string, owner string, login string")
    return specs, commits, tree, subs


def test_head_novel_and_collection(repo):
    specs, commits, tree, subs = repo
    heads = O.head_files(commits, tree)
    assert len(rows(heads.filter("repo_id = 'org/hw'"))) == 3   # no directory entries
    novel = O.novel_files(heads, subs, O.origin_hashes(tree, specs))
    assert rows(novel, "path") == [("gone.py",), ("new.py",), ("pic.PNG",)]
    wanted = O.collection_set(heads, novel, specs)
    assert rows(wanted, "login", "path") == [
        ("amy", "gone.py"), ("amy", "new.py"), ("amy", "pic.PNG"),
        ("origin", "a.py"), ("origin", "b.py"), ("origin", "gone.py")]
    dests = O.plan_destinations(novel.select("course", "assignment", "login", "path"), flatten=True)
    assert rows(dests, "path", "dst") == [("gone.py", "amy/gone.py"), ("new.py", "amy/new.py")]
    single = novel.filter("path = 'new.py'").select("course", "assignment", "login", "path")
    assert rows(O.plan_destinations(single), "dst") == [("amy.py",)]


def test_filter_paths_law(spark):
    df = spark.createDataFrame([(p,) for p in ["a.csv.md", "a.PNG", "x~", ".gitignore", "d/.gitignore",
                                               "FETCH_HEAD", "b.pyc", "c.py"]], "path string")
    assert rows(O.filter_paths(df, "artifacts")) == [("a.csv.md",), ("c.py",), ("d/.gitignore",)]
    assert len(rows(O.filter_paths(df, "images"))) == 7


def test_sync_plan_and_summary(spark):
    wanted = spark.createDataFrame([("c", "hw", "amy", "a", "1"), ("c", "hw", "amy", "b", "2"),
                                    ("c", "hw", "bob", "a", "3")],
                                   f"{A}, login string, path string, blob_sha string")
    stored = spark.createDataFrame([("c", "hw", "amy", "a", "1"), ("c", "hw", "amy", "b", "9"),
                                    ("c", "hw", "amy", "old", "5")],
                                   f"{A}, login string, path string, blob_sha string")
    actions = O.sync_actions(wanted, stored)
    assert rows(actions, "login", "path", "action") == [
        ("amy", "a", "unchanged"), ("amy", "b", "update"), ("bob", "a", "add")]
    plan = O.sync_plan(wanted, stored)
    assert ("amy", "old", None, "delete") in rows(plan, "login", "path", "blob_sha", "action")
    # applying the plan gives the wanted tree
    after = {(r.login, r.path): r.blob_sha for r in stored.collect()}
    for r in plan.collect():
        if r.action == "delete":
            after.pop((r.login, r.path))
        else:
            after[(r.login, r.path)] = r.blob_sha
    assert after == {(r.login, r.path): r.blob_sha for r in wanted.collect()}
    subs = spark.createDataFrame([("c", "hw", "r1", "amy"), ("c", "hw", "r2", "bob"),
                                  ("c", "hw", "r3", "cy")], f"{A}, repo_id string, login string")
    summary = rows(O.sync_summary(subs, actions), "login", "status", "paths")
    assert summary == [("amy", "updated", ["b"]), ("bob", "updated", ["a"]), ("cy", "no_files", [])]


def test_compare_identical_and_collate(spark):
    def f(login, path, content):
        return ("c", "hw", login, path, bytearray(content.encode()))
    stored = spark.createDataFrame([
        f("origin", "a.py", "a"), f("origin", "b.py", "b"), f("origin", "e", ""),
        f("amy", "a.py", "a"), f("amy", "renamed.py", "b"), f("amy", "e", ""),
        f("bob", "a.py", "A"), f("bob", "data/in.csv", "x")],
        f"{A}, login string, path string, content binary")
    specs = spark.createDataFrame([("c", "hw", "origin")], f"{A}, starter_folder string")
    hashed = O.hash_files(stored)
    compared = rows(O.compare_to_origin(hashed, specs), "login", "path", "status")
    assert compared == [("amy", "a.py", "unchanged"), ("amy", "b.py", "missing"),
                        ("amy", "e", "unchanged"), ("amy", "renamed.py", "added"),
                        ("bob", "a.py", "changed"), ("bob", "b.py", "missing"),
                        ("bob", "data/in.csv", "added"), ("bob", "e", "missing")]
    assert rows(O.identical_files(hashed, specs), "login", "path") == [("amy", "a.py"), ("amy", "e")]
    collated = rows(O.collated_paths(O.compare_to_origin(hashed, specs)), "collated_path")
    assert collated == [("a/bob.py",)]


def test_mod_times_and_changed_files(spark):
    t = datetime(2020, 1, 1)
    sc = spark.createDataFrame([
        ("c", "hw", "amy", "amy/hw", "s1", t, ["a.py", "b.py"]),
        ("c", "hw", "amy", "amy/hw", "s2", datetime(2020, 1, 2), ["a.py", "x.csv"]),
    ], f"{A}, login string, repo_id string, sha string, committed_at timestamp, files array<string>")
    times = M.file_mod_times(sc)
    assert rows(times, "path", "modified_at", "n_commits") == [
        ("a.py", datetime(2020, 1, 2), 2), ("b.py", t, 1), ("x.csv", datetime(2020, 1, 2), 1)]
    heads = spark.createDataFrame([("amy/hw", "a.py", "1"), ("amy/hw", "b.py", "2"),
                                   ("org/hw", "a.py", "1"), ("org/hw", "b.py", "3")],
                                  "repo_id string, path string, blob_sha string")
    subs = spark.createDataFrame([("c", "hw", "amy/hw", "amy")], f"{A}, repo_id string, login string")
    specs = spark.createDataFrame([("c", "hw", "org/hw")], f"{A}, origin_repo string")
    changed = M.changed_file_times(times, heads, subs, specs)
    assert rows(changed, "path") == [("b.py",)]   # a.py equals the starter, x.csv is data
    ranks = rows(M.natural_order(times.withColumn("path", F.concat(F.lit("day"), F.col("n_commits").cast("string")))), "path", "rank")
    assert ranks == [("day1", 1), ("day2", 2)]
