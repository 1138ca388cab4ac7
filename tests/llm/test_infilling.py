"""Fill-in-the-middle texts against plain slicing."""

import hashlib
import re

from odd_documents import odd_documents, odd_texts
from pyspark.sql import functions as F

from forklore.llm import infilling

EXTRA = ["a <M> b", "<P", "S><", "é<S", "日本😀" * 400, "x y\n" * 50_000]


def expected(doc_id, text):
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    i, j = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if d % 100 < 20:
        return len(text), "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return len(text), "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_texts_are_cut_at_the_drawn_code_points_and_restored(spark):
    docs = odd_documents(spark, [*odd_texts(), *EXTRA])
    rows = (infilling.fill_in_middle(docs)
            .withColumn("restored", infilling.restored_text(F.col("fill.form"), F.col("fill.output"))).collect())
    assert len(rows) == docs.count() and {r["fill"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r["fill"]) == expected(r["doc_id"], r["text"] or "")
        assert r["restored"] == (r["text"] or "")
    assert infilling.fill_in_middle(odd_documents(spark, [])).count() == 0


def test_cuts_fall_between_words(spark):
    texts = [f"  one two{k}, three  four\nfive" for k in range(60)]
    rows = infilling.fill_in_middle(odd_documents(spark, texts), unit=r"\S+\s*").collect()
    moved = [r["fill"] for r in rows if r["text"] and r["fill"]["form"] != "plain"]
    assert moved and all(f["n_units"] == 5 for f in moved)
    for r in rows:
        f = r["fill"]
        if r["text"] and f["form"] != "plain":
            for cut in (f["prefix_chars"], f["prefix_chars"] + f["middle_chars"]):
                assert cut in (0, len(r["text"])) or re.match(r"\s\S", r["text"][cut - 1:cut + 1])


def test_every_rank_of_a_skip_list_has_its_place():
    import numpy as np
    widths = np.random.default_rng(3).integers(1, 9, 1000)
    units = infilling.SkipList(widths)
    assert len(units.lanes) == 3
    assert [units.place(k) for k in range(1001)] == [0, *np.cumsum(widths).tolist()]
