"""Repeated byte strings and word passages against a direct count of all windows."""

import hashlib
from collections import Counter

import pytest
from odd_documents import odd_documents

from forklore.llm import chunks
from forklore.llm.repeated_bytes import remove_repeated_bytes
from forklore.llm.repeated_passages import remove_repeated_passages


def covered(items, size, counts):
    hit = [False] * len(items)
    for k in range(len(items) - size + 1):
        if counts[tuple(items[k:k + size])] > 1:
            hit[k:k + size] = [True] * size
    return hit


def window_counts(sequences, size):
    return Counter(tuple(s[k:k + size]) for s in sequences for k in range(len(s) - size + 1))


@pytest.mark.parametrize("size", [9, 40])
def test_repeated_bytes_equal_a_direct_count(spark, size):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    counts = window_counts([t for _, t in rows], size)
    expected = []
    for doc_id, text in rows:
        hit = covered(text, size, counts)
        spans = sum(h and not before for h, before in zip(hit, [False, *hit]))
        left = bytes(b for b, h in zip(text, hit) if not h)
        expected.append((doc_id, len(text), sum(hit), spans, hashlib.sha256(left).hexdigest()))
    found = [tuple(r)[:5] for r in remove_repeated_bytes(docs, size).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("size", "many"), [(4, 2000), (12, 2000), (12, 0)])
def test_repeated_passages_equal_a_direct_count(spark, monkeypatch, size, many):
    monkeypatch.setattr(chunks, "MANY_CHUNKS", many)  # 0 sends every window by itself
    docs = odd_documents(spark)
    rows = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    counts = window_counts([w for _, w in rows], size)
    expected = []
    for doc_id, words in rows:
        hit = covered(words, size, counts)
        left = b" ".join(w for w, h in zip(words, hit) if not h)
        expected.append((doc_id, len(words), sum(hit), hashlib.sha256(left).hexdigest()))
    result = remove_repeated_passages(docs, size)
    found = result.select("doc_id", "passages.*", "text").collect()
    assert sorted([tuple(r)[:4] for r in found], key=str) == sorted(expected, key=str)
    assert all(hashlib.sha256(b" ".join(r["text"].encode().split())).hexdigest() == r["kept_sha256"] for r in found)
    assert result.columns == [*docs.columns, "passages"]


def test_empty_tables(spark):
    empty = odd_documents(spark, [])
    assert remove_repeated_bytes(empty).count() == remove_repeated_passages(empty).count() == 0


def test_long_words_with_swapped_bytes_have_different_names():
    from forklore.llm import words
    one, other = words.word_names([b"a" + b"x" * 63 + b"b", b"b" + b"x" * 63 + b"a"])
    assert one[0] != other[0]
