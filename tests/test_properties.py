"""Properties: expressions agree with Python on random input, and jobs treat
courses independently (removing one course changes no other course's rows)."""

import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forklore.functions.text import is_blank, strip
from forklore.operators.modtimes import natural_key
from forklore.plans import files, notebook_answers, submissions
from forklore.tables import TABLE_NAMES

from table_rows import rows

TEXT = st.text(alphabet=st.sampled_from(list("ab 0129.\t\n\r\x1c\x85\xa0 é") + ["　"]),
               max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_agrees_with_python(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [tuple(r) for r in df.select(strip(F.col("s")), is_blank(F.col("s"))).collect()]
    assert got == [(s.strip(), s.strip() == "") for s in samples]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.0129/")), max_size=8),
                min_size=1, max_size=15, unique=True))
def test_natural_order_agrees_with_python(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.orderBy(natural_key(F.col("path")), "path").collect()]

    def key(p):
        runs = re.split(r"([0-9]+)", p)
        pairs = [(runs[i], int(runs[i + 1]) if i + 1 < len(runs) else None)
                 for i in range(0, len(runs), 2)]
        return [(t, (n is not None, n or 0)) for t, n in pairs], p
    assert got == sorted(paths, key=key)


@pytest.fixture(scope="module")
def without_one_course(data_dir, tmp_path_factory):
    """A copy of the small table set without one course's rows."""
    src = os.path.join(data_dir, "sf0.001")
    dst = str(tmp_path_factory.mktemp("tables"))
    specs = pq.read_table(os.path.join(src, "assignment_specs.parquet"))
    dropped = sorted(set(specs.column("course").to_pylist()))[0]
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if "course" in table.column_names:
            keep = [c != dropped for c in table.column("course").to_pylist()]
            table = table.filter(keep)
        pq.write_table(table, os.path.join(dst, f"{name}.parquet"))
    return src, dst, dropped


@pytest.mark.parametrize("job", [submissions.submission_lateness, files.file_mod_times,
                                 files.compare_to_origin, notebook_answers.answer_status],
                         ids=lambda f: f.__name__)
def test_courses_are_independent(spark, without_one_course, job):
    full_dir, part_dir, dropped = without_one_course
    full = job(spark, full_dir).filter(F.col("course") != dropped)
    part = job(spark, part_dir)
    assert rows(part) == rows(full)
    assert len(rows(part)) > 0


def test_spread_join_equals_plain_join(spark):
    from forklore.functions.joins import spread_join
    many = spark.createDataFrame([("hot", f"s{i}") for i in range(200)] + [("cold", "s0")],
                                 "k string, login string")
    few = spark.createDataFrame([("hot", "a.py"), ("hot", "b.py"), ("cold", "c.py"), ("none", "d.py")],
                                "k string, path string")
    spread = spread_join(many, few, ["k"], "login", buckets=8)
    assert rows(spread) == rows(many.join(few, ["k"]))
    assert len(rows(spread)) == 401
