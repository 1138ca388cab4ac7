"""Each stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from odd_documents import odd_texts
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

EXTRA = ["quality", "_key", "key", "leaks", "passages", "row", "words", "n_chars"]


def prose(name, n=60):
    return " ".join(f"{name}{k} says that day {k} was fine." for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose("anna"), prose("anna") + " Really.", prose("ben"), prose("carl") + "\nHome | News | About", prose("dora"),
             prose("emil") + " " + prose("shared"), prose("fay") + " " + prose("shared"), prose("long", 40_000), *odd_texts()]
    rows = [(k, t, *[f"{c}{k}" for c in EXTRA[:-1]], 7) for k, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, prose("gus"), *[None] * len(EXTRA)), (None, prose("hal"), *[None] * len(EXTRA))]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in EXTRA[:-1]) + ", n_chars long")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(prose("dora").split()[20:50])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run(spark, docs, root, stage):
    found = stage(spark, docs, root)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), root).count() == 0
    rows = found.collect()
    for r in rows:  # other columns stay with their document
        assert r.doc_id is None or [r[c] for c in EXTRA[:-1]] == [f"{c}{r.doc_id}" for c in EXTRA[:-1]]
    return rows


def test_lines(spark, docs, root):
    rows = run(spark, docs, root, pipeline.clean_lines)
    found = {r.doc_id: r for r in rows}
    assert found[3].text == prose("carl") and found[3].n_chars == len(prose("carl")) and found[7].text == prose("long", 40_000)
    assert Counter(r.doc_id for r in rows)[2] == 3 and all(r.text for r in rows)


def test_similar_documents(spark, docs, root):
    counts = Counter((r.doc_id, r.text) for r in run(spark, docs, root, pipeline.drop_similar))
    assert set(counts.values()) == {1} and ((0, prose("anna")) in counts) != ((1, prose("anna") + " Really.") in counts)
    assert all((k, t) in counts for k, t in [(2, prose("ben")), (None, prose("gus")), (None, prose("hal"))])


def test_passages(spark, docs, root):
    found = {r.doc_id: r.text for r in run(spark, docs, root, pipeline.drop_repeated_passages)}
    assert 2 not in found and found[4] == prose("dora")
    # The last six words before the shared passage are the same in both too.
    assert found[5].split() == prose("emil").split()[:-6] and found[6].split() == prose("fay").split()[:-6]


def test_benchmark_text(spark, docs, root):
    rows = run(spark, docs, root, pipeline.drop_benchmark_text)
    assert len(rows) == docs.count() - 1 and 4 not in {r.doc_id for r in rows}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabulary files")
def test_sequences(spark, docs, root):
    places = pipeline.pack_sequences(spark, docs, root).collect()
    assert {r.doc_id for r in places} == {r.doc_id for r in docs.select("doc_id").collect()}
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    pieces = {(r.doc_id, r.piece): r for r in places}
    for doc in docs.where("doc_id not in (2)").collect():
        ids, parts = np.array([*encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4"), []
        while (doc.doc_id, len(parts)) in pieces:
            piece = pieces[doc.doc_id, len(parts)]
            parts.append(np.frombuffer(piece.ids, "<u4"))
            assert piece.start == sum(map(len, parts[:-1])) and piece.length == len(parts[-1]) and piece.ids_crc32 == zlib.crc32(piece.ids)
        assert (np.concatenate(parts) == ids).all()
    filled = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert pipeline.pack_sequences(spark, docs.limit(0), root).count() == 0
