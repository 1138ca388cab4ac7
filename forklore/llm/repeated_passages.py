"""Remove word passages that occur more than once in a corpus.

Consecutive windows of words that share a minimiser form a super-k-mer: one string a
few words longer than a window that stands for all of them. A first round asks which
minimisers and which whole super-k-mers are repeated, by name; most text is settled
then. The super-k-mers that may be repeated in part travel as packed strings to the
bucket of their minimiser, where sorting brings equal windows together.
"""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks, windows, words
from forklore.llm.repeated_bytes import settled_runs

ship_by_value(__name__)

SIZE, MINIMISER = 35, 8
PACKED = "_bucket long, _chunk long, pieces array<binary>, repeated binary"
#: A word with the white space after it.
PLACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _texts(rows: pa.Table) -> list[bytes]:
    return [(x or "").encode("utf-8", "surrogatepass") for x in rows.column("text").to_pylist()]


def _runs(texts: list[bytes], size: int) -> windows.Runs:
    return windows.runs_of(words.word_names(texts), size, min(MINIMISER, size))


class _Pieces:
    """The packed strings that a chunk sends, each distinct one once, in order of bucket and
    name. A super-k-mer whose minimiser very many chunks hold is sent as single windows,
    each to a bucket of its own, so no bucket gets all that surrounds a common phrase."""

    def __init__(self, runs: windows.Runs, answers: pa.Table, buckets: int, size: int, texts: list[bytes]):
        self.repeated, open_ = settled_runs(runs, answers, buckets)
        names, _, back = chunks.value_of(np.concatenate([runs.anchor, runs.whole]))
        common = chunks.read_answers(answers, names, buckets, np.uint8)[back][:len(runs.anchor)] & chunks.COMMON > 0
        left, single, known = runs[open_], common[open_], self.repeated[open_]
        times = np.where(single, left.count, 1)
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        self.doc = np.repeat(left.doc, times)
        self.first = np.repeat(left.first, times) + within
        self.count = np.where(np.repeat(single, times), 1, np.repeat(left.count, times))
        self.known = np.repeat(known, times)
        split = {d: texts[d].split() for d in set(self.doc.tolist())}
        self.strings = [b" ".join(split[d][a:a + n + size - 1])
                        for d, a, n in zip(self.doc.tolist(), self.first.tolist(), self.count.tolist())]
        anchor = np.repeat(left.anchor, times)
        own = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little") if n == 1 and c else 0
               for s, n, c in zip(self.strings, self.count, np.repeat(single, times))]
        key = np.where(np.repeat(single, times), np.array(own, np.uint64), anchor)
        self.bucket = (key % np.uint64(buckets)).astype(np.int64)
        self.sent: dict[int, dict[bytes, bool]] = {}
        for b, s, r in zip(self.bucket.tolist(), self.strings, self.known.tolist()):
            pieces = self.sent.setdefault(b, {})
            pieces[s] = r or s in pieces  # twice in this chunk is repeated too


def _count_windows(size: int):
    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        pieces = [p for row in rows.column("pieces").to_pylist() for p in row]
        known = np.frombuffer(b"".join(rows.column("repeated").to_pylist()), bool)
        found, owner, place = [], [], []
        for k, piece in enumerate(pieces):
            edges = [0, *accumulate(len(w) + 1 for w in piece.split(b" "))]
            for j in range(len(edges) - size):
                found.append(piece[edges[j]:edges[j + size] - 1])
                owner.append(k)
                place.append(j)
        order = sorted(range(len(found)), key=found.__getitem__)
        owners, again = np.array(owner, np.int64), np.zeros(len(found), bool)
        start = 0
        for end in range(1, len(order) + 1):
            if end == len(order) or found[order[end]] != found[order[start]]:
                group = order[start:end]
                again[group] = end - start > 1 or known[owners[group[0]]]
                start = end
        answers = np.zeros(len(pieces), np.uint64)
        np.bitwise_or.at(answers, owners, again.astype(np.uint64) << np.array(place, np.uint64))
        edges = np.cumsum([0] + [len(x) for x in rows.column("pieces").to_pylist()])
        return pa.table({"_chunk": rows.column("_chunk"), "_bucket": rows.column("_bucket"),
                         "answers": pa.array([answers[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})
    return meet


def remove_repeated_passages(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Remove each word of `docs` (doc_id, text and any other columns) that lies in a window of
    `size` words which also starts anywhere else. The text changes accordingly, and a
    struct `passages` (replacing any column of that name) has n_words, n_removed and
    kept_sha256, the SHA-256 of the remaining words joined by single blanks.

    Words stand between ASCII white space. Windows are judged on the input and never cross
    documents. A null text has no words. Repeated rows are copies of one another."""
    if size - min(MINIMISER, size) >= 64:
        raise ValueError("a super-k-mer holds at most 64 windows; use a window of fewer words")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "passages")]
    dealt, buckets = chunks.in_chunks(docs, F.struct(*others).alias("row"))
    told = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                         T.StructField("kept_sha256", T.StringType())])
    schema = T.StructType([dealt.schema["row"], T.StructField("text", T.StringType()), T.StructField("passages", told)])

    def ask_runs(key: tuple, rows: pa.Table) -> pa.Table:
        runs = _runs(_texts(rows), size)
        names, values, _ = chunks.value_of(np.concatenate([runs.anchor, runs.whole]),
                                           np.concatenate([runs.whole, np.zeros_like(runs.whole)]))
        return chunks.ask(key[0].as_py(), names, values, buckets)

    def send(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(rows)
        sent = sorted(_Pieces(_runs(texts, size), answers, buckets, size, texts).sent.items())
        return pa.table({
            "_bucket": pa.array([b for b, _ in sent], pa.int64()),
            "_chunk": pa.array([key[0].as_py()] * len(sent), pa.int64()),
            "pieces": pa.array([sorted(p) for _, p in sent], pa.list_(pa.binary())),
            "repeated": pa.array([bytes(p[s] for s in sorted(p)) for _, p in sent], pa.binary())})

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(rows)
        last = np.array(answers.column("last").to_pylist(), bool)
        runs = _runs(texts, size)
        pieces = _Pieces(runs, answers.filter(pa.array(~last)), buckets, size, texts)
        replies = answers.filter(pa.array(last))
        bits: dict[tuple[int, bytes], int] = {}
        for b, answer in zip(replies.column("_bucket").to_pylist(), replies.column("answers").to_pylist()):
            bits.update(zip(((b, s) for s in sorted(pieces.sent[b])), np.frombuffer(answer, np.uint64).tolist()))
        gone: dict[int, list[tuple[int, int]]] = {}
        for d, a, n in zip(*(x[pieces.repeated].tolist() for x in (runs.doc, runs.first, runs.count))):
            gone.setdefault(d, []).append((a, n))
        for d, a, b, s in zip(pieces.doc.tolist(), pieces.first.tolist(), pieces.bucket.tolist(), pieces.strings):
            mask, j = bits[b, s], 0
            while mask >> j:
                if mask >> j & 1:
                    gone.setdefault(d, []).append((a + j, 1))
                j += 1
        left, out = [], []
        for d, text in enumerate(texts):
            found = text.split()
            kept, clean = found, text
            if d in gone:
                starts, counts = np.array(gone[d]).T
                hit = windows.covered(starts, counts, size, len(found)).tolist()
                kept = [w for w, h in zip(found, hit) if not h]
                clean = b"".join(w for w, h in zip(PLACE.findall(text), hit) if not h)
            left.append(clean.decode("utf-8", "surrogatepass"))
            out.append({"n_words": len(found), "n_removed": len(found) - len(kept),
                        "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        passages = pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))
        return pa.table({"row": rows.column("row"), "text": pa.array(left, pa.string()), "passages": passages})

    texts = dealt.groupBy("_chunk")
    settled = chunks.settle(texts.applyInArrow(ask_runs, chunks.ASKED), np.uint64, chunks.repeats)
    packed = texts.cogroup(settled.groupBy("_chunk")).applyInArrow(send, PACKED)
    counted = packed.groupBy("_bucket").applyInArrow(_count_windows(size), chunks.ANSWERED)
    answers = settled.withColumn("last", F.lit(False)).unionByName(counted.withColumn("last", F.lit(True)))
    cleaned = texts.cogroup(answers.groupBy("_chunk")).applyInArrow(remove, schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "passages"],
                          "passages")


def corpus_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages of 35 words from all documents below `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "passages.*")
