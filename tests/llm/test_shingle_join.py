"""Groups of similar documents against a comparison of all pairs."""

import random

import pytest
from odd_documents import odd_documents, odd_texts

from forklore.llm import shingle_join


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)  # 60 splits groups into blocks
    rng, texts = random.Random(3), odd_texts(2, 10)
    for base in [t for t in texts[:8] if t]:
        for _ in range(4):  # near copies, some on either side of the limit
            words = base.split()
            words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    docs = odd_documents(spark, texts)
    rows = [(r["doc_id"], shingles(r["text"], 4)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: [rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None] for g in group}
    expected = [(d, len(s), min(ids[g]) if ids[g] else None) for (d, s), g in zip(rows, group)]
    found = [tuple(r)[:3] for r in shingle_join.link_similar(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert shingle_join.link_similar(odd_documents(spark, [])).count() == 0
