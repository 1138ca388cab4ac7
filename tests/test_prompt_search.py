"""Prompts are found in edited texts exactly as by comparing all pairs."""

import random

import pytest

from forklore.operators import prompts as P
from test_notebooks_bruteforce import distance


def edited(rng, text, edits):
    """`text` with up to so many random edits, often close together."""
    chars, at = list(text), rng.randrange(len(text) + 1)
    for _ in range(edits):
        at = rng.choice([at, rng.randrange(len(chars) + 1)])
        chars[at:at + rng.randrange(2)] = rng.choice(["", "x", "é", "😀"])
        at = min(at, len(chars))
    return "".join(chars)


@pytest.mark.parametrize("limit", [10, 3, 0])
def test_candidates_equal_all_pairs(spark, limit):
    rng = random.Random(limit)
    prompts = ["".join(rng.choices("ab 日", k=n)) for n in (0, 1, 5, limit, limit + 1, 12, 21, 23, 40, 90)]
    texts = [edited(rng, rng.choice(prompts), rng.randint(0, limit + 3)) for _ in range(250)] + prompts
    asked = spark.createDataFrame([("c", "a", nb, k, t) for nb in "xy" for k, t in enumerate(prompts[nb == "y":])],
                                  "course string, assignment string, notebook string, prompt_idx int, start_text string")
    cells = spark.createDataFrame([("c", "a", "xy"[k % 2], f"s{k % 7}", k, t) for k, t in enumerate(texts)],
                                  "course string, assignment string, notebook string, login string, cell_idx int, text string")
    found = [(r.notebook, r.prompt_idx, r.cell_idx, r.distance) for r in P.prompt_candidates(asked, cells, limit).collect()]
    expected = {("xy"[k % 2], i, k, d) for k, t in enumerate(texts) for i, p in enumerate(prompts[k % 2:])
                if (d := distance(p, t, limit)) is not None}
    assert len(found) == len(set(found)) and set(found) == expected
