"""Exact nearest vectors against sorting all inner products."""

import math
import random

import pytest

from forklore.llm import nearest_vectors as nv
from forklore.session import stored_table


def made_up_vectors(n, size, spread, seed=2):
    rng = random.Random(seed)
    rows = [(k, [rng.gauss(0, spread) for _ in range(size)], "x") for k in range(n)]
    copy = rows[3][1]
    rows += [(n + k, copy, None) for k in range(40)]  # ties
    rows += [(2 * n, None, None), (2 * n + 1, [0.5, None], None), (2 * n + 2, [float("nan")] * size, None),
             (2 * n + 3, [float("inf")] * size, None), (None, copy, None), (2 * n + 10, [], None), (2 * n + 20, [1.5, -2.25], None),
             (7, copy, None), rows[10], rows[10]]
    return rows


def expected(rows, most):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    asked = {}
    for i, v in sorted(whole, reverse=True):
        if i % 10 == 0:
            asked[i] = v
    out = set()
    for i, q in asked.items():
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:most]
        out |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    return out


@pytest.mark.parametrize("size, spread, block", [(7, 0.3, 100), (64, 0.1, 1 << 16), (1, 90.0, 64)])
def test_neighbours_equal_a_full_search(spark, size, spread, block):
    rows = made_up_vectors(300, size, spread)
    vectors = nv.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(3))
    # As stored, in single precision.
    rows = [tuple(r) for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").collect()]
    index = stored_table(nv.build_index(vectors, block), "vectors")
    found = nv.nearest(index, vectors.where("vec_id % 10 = 0"), 5, 16).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 5)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    search = lambda rows: sorted(map(tuple, nv.nearest(stored_table(nv.build_index(nv.quantised(spark.createDataFrame(rows, schema))), "vectors"),
                                                       nv.quantised(spark.createDataFrame(rows, schema))).collect()))
    assert search([]) == [] and search([(1, [0.5])]) == []
    assert search([(1, [0.5]), (2, [-1.0])]) == [(1, 1, 2, -32768), (2, 1, 1, -32768)]
