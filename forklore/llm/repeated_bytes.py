"""Remove long byte strings that occur more than once in a corpus.

This is suffix-array deduplication by prefix doubling. Positions are ranked by what
follows them over growing lengths, and those whose string is unique drop out. Two
rounds over the corpus are enough, since only one position in each run of windows is
ranked by a short string (its anchor), and a run whose whole string is already past
the threshold and repeated needs no more ranking. The few positions left, at the
edges of repeated passages, are ranked by exactly `size` bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks, windows

ship_by_value(__name__)

SIZE = 200
#: Bytes of the short string that a run of windows is ranked by first.
ANCHOR = 32
RESULT = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
          "spans array<struct<start: long, end: long>>")


def _symbols(rows: pa.Table) -> tuple[list[bytes], list[np.ndarray]]:
    texts = [(x or "").encode("utf-8", "surrogatepass") for x in rows.column("text").to_pylist()]
    return texts, [np.frombuffer(x, np.uint8) for x in texts]


def _runs(data: list[np.ndarray], size: int) -> windows.Runs:
    """As windows.runs_of, with few texts in memory as 64-bit symbols at a time."""
    found, before = [], 0
    for block in chunks.blocks_of(data, len, 1 << 20):
        runs = windows.runs_of([windows.BYTES[x] for x in block], size, min(ANCHOR, size))
        runs.doc += before
        found.append(runs)
        before += len(block)
    return windows.Runs(*(np.concatenate(x) for x in zip(*(vars(r).values() for r in found))))


def _first_question(runs: windows.Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the strings around them, and those strings by themselves."""
    return chunks.value_of(np.concatenate([runs.anchor, runs.whole]),
                           np.concatenate([runs.whole, np.zeros_like(runs.whole)]))


def settled_runs(runs: windows.Runs, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Which runs are repeated as a whole, and which take part in the last round: those that
    may be repeated in part, and one example of each string that they may share a part with."""
    names, _, back = _first_question(runs)
    answer = chunks.read_answers(answers, names, buckets, np.uint8)[back]
    anchor, whole = answer[:len(runs.anchor)] & 3, answer[len(runs.anchor):]
    repeated = (anchor == chunks.REPEATED) | ((anchor == chunks.MIXED) & (whole & 3 == chunks.REPEATED))
    return repeated, (anchor == chunks.MIXED) & ((whole & 3 == chunks.ONCE) | (whole & chunks.FIRST > 0))


def _last_question(data: list[np.ndarray], runs: windows.Runs, size: int) -> np.ndarray:
    """Names of all windows of `runs`, one after the other."""
    out = []
    for doc, first, count in zip(runs.doc.tolist(), runs.first.tolist(), runs.count.tolist()):
        out.append(data[doc][first:first + count + size - 1])
    named = []
    for block in chunks.blocks_of(out, len, 1 << 16):
        names = windows.Names(windows.BYTES[np.concatenate(block)], size).of(size)
        lengths = np.array([len(x) for x in block])
        starts, counts = np.cumsum(lengths) - lengths, lengths - size + 1
        named.append(names[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
    return np.concatenate(named) if named else np.empty(0, np.uint64)


def remove_repeated_bytes(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Find each byte of `docs` (doc_id, text; other columns are ignored) that lies in a string
    of `size` bytes which also starts anywhere else, and return for each document its
    length, the bytes and maximal spans removed, and the SHA-256 of what is left.

    Strings are judged on the input and never cross documents. A null text is empty.
    Repeated rows are copies of one another, so their long strings all go."""
    dealt, buckets = chunks.in_chunks(docs)

    def ask_runs(key: tuple, rows: pa.Table) -> pa.Table:
        names, values, _ = _first_question(_runs(_symbols(rows)[1], size))
        return chunks.ask(key[0].as_py(), names, values, buckets)

    def ask_windows(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        data = _symbols(rows)[1]
        runs = _runs(data, size)
        names, values, _ = chunks.value_of(_last_question(data, runs[settled_runs(runs, answers, buckets)[1]], size))
        return chunks.ask(key[0].as_py(), names, values, buckets)

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts, data = _symbols(rows)
        runs = _runs(data, size)
        last = np.array(answers.column("last").to_pylist(), bool)
        repeated, open_ = settled_runs(runs, answers.filter(pa.array(~last)), buckets)
        left = runs[open_]
        names, _, back = chunks.value_of(_last_question(data, left, size))
        again = (chunks.read_answers(answers.filter(pa.array(last)), names, buckets, np.uint8)[back] & 3) > 0
        within = np.arange(len(again)) - np.repeat(np.cumsum(left.count) - left.count, left.count)
        doc = np.concatenate([runs.doc[repeated], np.repeat(left.doc, left.count)[again]])
        first = np.concatenate([runs.first[repeated], (np.repeat(left.first, left.count) + within)[again]])
        count = np.concatenate([runs.count[repeated], np.ones(int(again.sum()), np.int64)])
        order = np.argsort(doc, kind="stable")
        doc, first, count = doc[order], first[order], count[order]
        edges = np.searchsorted(doc, np.arange(len(texts) + 1))
        out = []
        for k, text in enumerate(texts):
            a, b = edges[k], edges[k + 1]
            if a == b:
                out.append((len(text), 0, 0, hashlib.sha256(text).hexdigest(), []))
                continue
            gone = windows.covered(first[a:b], count[a:b], size, len(text))
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            out.append((len(text), int(gone.sum()), len(turns), hashlib.sha256(data[k][~gone].tobytes()).hexdigest(),
                        [{"start": s, "end": e} for s, e in turns.tolist()]))
        columns = list(zip(*out))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), span]
        return pa.table([rows.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    texts = dealt.groupBy("_chunk")
    settled = chunks.settle(texts.applyInArrow(ask_runs, chunks.ASKED), np.uint64, chunks.repeats)
    asked = texts.cogroup(settled.groupBy("_chunk")).applyInArrow(ask_windows, chunks.ASKED)
    final = chunks.settle(asked, np.uint8, chunks.repeats)
    answers = settled.withColumn("last", F.lit(False)).unionByName(final.withColumn("last", F.lit(True)))
    return texts.cogroup(answers.groupBy("_chunk")).applyInArrow(remove, RESULT)


def corpus_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated strings of 200 bytes from all documents below `root`."""
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).drop("spans")
