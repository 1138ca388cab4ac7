"""Match a notebook's prompts with a student's cells in order, each to a cell of its own.

Which cells a prompt may take comes from the edit-distance search. The choice among
them is made per student notebook, in a small helper over arrays.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from forklore.functions.joins import large_join
from forklore.functions.shipping import ship_by_value
from forklore.operators.prompts import NB, judged_answer

ship_by_value(__name__)


def align(near: list[tuple[int, int, int]]) -> list[dict]:
    """Pairs of prompts and cells out of `near` (prompt, cell, distance), both in ascending order:
    as many as possible, then with the least summed distance, then the first in order, where
    a lower cell comes before a higher one and any cell before none. `next_idx` is the
    next paired cell."""
    prompts, cells = sorted({p for p, _, _ in near}), sorted({c for _, c, _ in near})
    distance = {(p, c): d for p, c, d in near}
    # best[i][k]: pairs and negative distance to be had from prompt i and cell k onward.
    best = [[(0, 0)] * (len(cells) + 1) for _ in range(len(prompts) + 1)]

    def taken(i: int, k: int) -> tuple[int, int]:
        d = distance.get((prompts[i], cells[k]))
        return (-1, 0) if d is None else (best[i + 1][k + 1][0] + 1, best[i + 1][k + 1][1] - d)

    for i in reversed(range(len(prompts))):
        for k in reversed(range(len(cells))):
            best[i][k] = max(best[i][k + 1], best[i + 1][k], taken(i, k))
    out, k = [], 0
    for i, prompt in enumerate(prompts):
        at = next((j for j in range(k, len(cells)) if taken(i, j) == best[i][k]), None)
        if at is not None:
            if out:
                out[-1]["next_idx"] = cells[at]
            out.append({"prompt_idx": prompt, "cell_idx": cells[at], "distance": distance[prompt, cells[at]], "next_idx": None})
            k = at + 1
    return out


PAIRS = T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("prompt_idx", "cell_idx", "distance", "next_idx")]))


@pandas_udf(PAIRS)
def _aligned(near: pd.Series) -> pd.Series:
    return near.map(lambda pairs: align([(x["prompt_idx"], x["cell_idx"], x["distance"]) for x in pairs]))


def aligned_answers(prompts: DataFrame, candidates: DataFrame, student_notebooks: DataFrame,
                    student_cells: DataFrame) -> DataFrame:
    """One row per prompt and student notebook: the cell paired with the prompt, the texts between
    it and the next paired cell (only the first of them for `next_cell` prompts), and whether
    they are `answered`, `blank` or `missed`."""
    keys = [*NB, "prompt_idx", "login"]
    pairs = (candidates.groupBy(*NB, "login")
             .agg(_aligned(F.collect_list(F.struct("prompt_idx", "cell_idx", "distance"))).alias("pairs"))
             .select(*NB, "login", F.inline("pairs")))
    grid = prompts.select(*NB, "prompt_idx", "stop_mode").join(student_notebooks.select(*NB, "login", "n_cells"), NB)
    grid = large_join(grid, pairs, keys, "left")
    first = F.col("cell_idx") + 1
    end = F.coalesce(F.col("next_idx"), F.col("n_cells"))
    last = F.when(F.col("stop_mode") == "next_cell", F.least(first, end - 1)).otherwise(end - 1)
    places = grid.where(last >= first).select(*keys, F.explode(F.sequence(first, last)).alias("at"))
    cells = student_cells.select(*NB, "login", F.col("cell_idx").alias("at"), "text")
    texts = (large_join(places, cells, [*NB, "login", "at"])
             .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("cells"))
             .select(*keys, F.transform("cells", lambda c: c["text"]).alias("answer")))
    answer = F.coalesce("answer", F.array().cast("array<string>"))
    return (large_join(grid, texts, keys, "left")
            .select(*keys, "cell_idx", "distance", answer.alias("answer"), judged_answer(answer).alias("status")))
