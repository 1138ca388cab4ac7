import os

import pytest
from pyspark.sql import functions as F

from forklore.operators import files as FO
from forklore.plans import sinks

from table_rows import rows


def test_report_and_documents(spark, scratch_dir):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "z", 3)],
                               "slug string, student string, n int")
    sinks.write_report(df, f"{scratch_dir}/polls", ["slug"], ["student"])
    back = spark.read.option("header", True).csv(f"{scratch_dir}/polls")
    assert rows(back, "slug", "student") == [("a", "x"), ("a", "y"), ("b", "z")]
    assert {"slug=a", "slug=b"} <= set(os.listdir(f"{scratch_dir}/polls"))
    docs = spark.createDataFrame([("c", "# Doc\n\ntext")], "assignment string, document string")
    sinks.write_documents(docs, f"{scratch_dir}/docs", ["assignment"], "document")
    text = spark.read.text(f"{scratch_dir}/docs", wholetext=True).first()[0]
    assert text.startswith("# Doc\n\ntext")


def test_collected_files_round_trip(spark, scratch_dir):
    def f(login, path, content):
        return ("c", "hw", login, path, bytearray(content))
    stored = spark.createDataFrame([f("origin", "a.py", b"A"), f("amy", "b.py", b"old")],
                                   "course string, assignment string, login string, path string, "
                                   "content binary")
    wanted = stored.filter("login = 'origin'").select(
            "course", "assignment", F.lit("amy").alias("login"), "path",
            FO.git_blob_sha(F.col("content")).alias("blob_sha"))
    actions = FO.sync_actions(wanted, FO.hash_files(stored))
    missing = sinks.write_collected_files(actions, stored, scratch_dir)
    assert missing.count() == 0
    with open(os.path.join(scratch_dir, "c", "hw", "amy", "a.py"), "rb") as fh:
        assert fh.read() == b"A"
    rewritten = stored.unionByName(spark.createDataFrame(
        [f("amy", "a.py", b"A")], stored.schema))
    again = FO.sync_actions(wanted, FO.hash_files(rewritten))
    assert rows(again, "action") == [("unchanged",)]


def test_mod_time_csv(spark):
    from datetime import datetime
    times = spark.createDataFrame(
        [("c", "hw", "amy", "day2.py", datetime(2020, 1, 2), 1),
         ("c", "hw", "bob", "day10,x.py", datetime(2020, 1, 3), 2)],
        "course string, assignment string, login string, path string, modified_at timestamp, "
        "path_rank int")
    csv = sinks.mod_time_csv(times).first().csv
    assert csv == ('student,day2.py,"day10,x.py"\n'
                   "amy,2020-01-02 00:00:00,\n"
                   "bob,,2020-01-03 00:00:00\n")


def test_file_tree_round_trip(spark, scratch_dir):
    from forklore.sources.file_tree import read_file_tree
    names = ["a.py", "__init__.py", ".gitignore", "empty.txt", "_notes/x.md", "deep/er/f.csv"]
    data = [("c", "hw", login, name, bytearray(b"" if name == "empty.txt" else name.encode()))
            for login in ["amy", "origin", "bob"] for name in names]
    files = spark.createDataFrame(data, "course string, assignment string, login string, "
                                        "path string, content binary")
    sinks.write_files(files, scratch_dir)
    back = read_file_tree(spark, scratch_dir, folders_per_partition=2)
    assert back.rdd.getNumPartitions() == 2
    assert rows(back, "course", "assignment", "login", "path", "content") == rows(files)
    # after writing, the stored tree makes the same plan `unchanged`
    wanted = FO.hash_files(files)
    actions = FO.sync_actions(wanted, FO.hash_files(back))
    assert {r.action for r in actions.collect()} == {"unchanged"}


def test_many_tasks_write_one_document(spark, scratch_dir):
    pieces = spark.range(5000).selectExpr("if(id % 10 < 9, 'long', 'short') name", "cast(id % 7 as int) a", "cast(id as int) b",
                                          "repeat('é', cast(id % 5 as int)) || id text").repartition(9)
    sinks.write_long_documents(pieces, scratch_dir, ("name",), ["a", "b"])
    for name in ("long", "short"):
        texts = [(r.a, r.b, r.text) for r in pieces.filter(F.col("name") == name).collect()]
        with open(f"{scratch_dir}/{name}", encoding="utf-8") as file:
            assert file.read() == "".join(t for *_, t in sorted(texts))
    assert sorted(os.listdir(scratch_dir)) == ["long", "short"]


def test_a_stopped_run_leaves_the_old_document(spark, scratch_dir):
    pieces = spark.createDataFrame([("a.txt", 1, "old")], "name string, n int, text string")
    sinks.write_long_documents(pieces, scratch_dir, ("name",), ["n"])
    # Made up for the test: a path outside the folder stops the run after others were written.
    broken = pieces.selectExpr("name", "n", "'new' text").unionByName(
        spark.createDataFrame([("../out.txt", 1, "x")], pieces.schema))
    with pytest.raises(Exception, match="is not below"):
        sinks.write_long_documents(broken, scratch_dir, ("name",), ["n"])
    with open(f"{scratch_dir}/a.txt") as file:
        assert file.read() == "old"
    assert not os.path.exists(os.path.join(scratch_dir, "..", "out.txt"))


def test_paths_that_leave_the_folder_are_refused():
    assert sinks.path_below("/data/out/", "a/../b") == "/data/out/b"
    for target in ("../x", "/etc/x", "a/../../x", ""):
        with pytest.raises(ValueError):
            sinks.path_below("/data/out", target)
