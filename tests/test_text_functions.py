from pyspark.sql import functions as F

from forklore.functions.text import (file_extension, first_line, html_escape, is_blank, strip,
                                     strip_extension)
from forklore.operators.files import git_blob_sha
from forklore.operators.modtimes import natural_key


def test_strip_matches_python(spark):
    samples = ["  a b \n", "\t\n", "", "x", " é ", "\x1c x \x1f", "a\n"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]
    blank = [r[0] for r in df.select(is_blank(F.col("s"))).collect()]
    assert blank == [s.strip() == "" for s in samples]


def test_first_line_and_extensions(spark):
    df = spark.createDataFrame([("a/b.c/d.tar.gz",), (".gitignore",), ("data/in.csv",),
                                ("Makefile",), ("x.",)], "p string")
    got = df.select(file_extension(F.col("p")), strip_extension(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [(".gz", "a/b.c/d.tar"), ("", ".gitignore"),
                                       (".csv", "data/in"), ("", "Makefile"), (".", "x")]
    lines = spark.createDataFrame([("a\nb",), ("c",)], "t string")
    assert [r[0] for r in lines.select(first_line(F.col("t"))).collect()] == ["a", "c"]


def test_git_blob_ids(spark):
    df = spark.createDataFrame([(bytearray(b"hello\n"),), (bytearray(b""),)], "c binary")
    got = [r[0] for r in df.select(git_blob_sha(F.col("c"))).collect()]
    assert got == ["ce013625030ba8dba906f756967f9e9ca394464a",
                   "e69de29bb2d1d6434b8b29ae775ad8c2e48c5391"]


def test_natural_order_key(spark):
    paths = ["day10.py", "day2.py", "day.py", "1.py", "day02.py", "day2", "day2x"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    ordered = [r[0] for r in df.orderBy(natural_key(F.col("path")), "path").collect()]
    assert ordered == ["1.py", "day2", "day02.py", "day2.py", "day2x", "day10.py", "day.py"]


def test_html_escape(spark):
    df = spark.createDataFrame([("<a href=\"x\">Tom & 'Jo'</a>",)], "s string")
    assert df.select(html_escape(F.col("s"))).first()[0] == \
        "&lt;a href=&quot;x&quot;&gt;Tom &amp; &#x27;Jo&#x27;&lt;/a&gt;"


def test_values_of_any_length(spark):
    # made-up values that exceed the usual limits
    from forklore.operators.enrollment import course_sections
    from forklore.operators.modtimes import natural_order
    from forklore.sources.csv_text import split_records
    assert split_records(f'a,"{"x" * 200_000}"')[0][1] == "x" * 200_000
    paths = ["v2", "v" + "9" * 40, "v" + "1" * 41, "v010"]
    ranks = natural_order(spark.createDataFrame([("c", "a", p) for p in paths], "course string, assignment string, path string"))
    assert [r["path"] for r in ranks.orderBy("rank").collect()] == ["v2", "v010", "v" + "9" * 40, "v" + "1" * 41]
    title = "Fall Term - 2016 | x | CS1-0{} | Name"
    titles = spark.createDataFrame([(1, title.format(1)), (2, title.format("9" * 20))], "page_id long, title string")
    assert [r["page_id"] for r in course_sections(titles).collect()] == [1]
