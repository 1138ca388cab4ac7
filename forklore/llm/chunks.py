"""Ask the whole corpus about short names, without moving a row for each of them.

A job that has to know whether a string of one document occurs anywhere else would
send a row for every position of every text. Here documents are first dealt into
chunks of a few megabytes. A chunk sends each distinct 64-bit name once, packed with
others of the same bucket; the bucket meets all chunks, settles every name, and
answers in the order in which it was asked. However common a name is, its bucket
gets it at most once from each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)

CHUNK_BYTES = 4_000_000
ASKED = "_bucket long, _chunk long, names binary, values binary"
ANSWERED = "_chunk long, _bucket long, answers binary"


def in_chunks(docs: DataFrame, *more: Column, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text and `more` of `docs` with a column _chunk, and the number of chunks.
    Chunks hold about `chunk_bytes` of text each; a longer text stays whole."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), *more)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(size // chunk_bytes) + 1
    return docs.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))), count


def by_bucket(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that groups `names` by bucket, the buckets, and where each begins."""
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return order, found, np.append(first, len(names))


def ask(chunk: int, names: np.ndarray, values: np.ndarray, buckets: int, width: int = 8) -> pa.Table:
    """Rows that carry distinct sorted `names`, each with a value, to their buckets. Names below
    256 ** `width` take only so many bytes."""
    order, found, edges = by_bucket(names, buckets)
    names, values = names[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width], values[order]
    return pa.table({
        "_bucket": pa.array(found, pa.int64()), "_chunk": pa.array(np.full(len(found), chunk), pa.int64()),
        "names": pa.array([names[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        "values": pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def read_answers(rows: pa.Table, names: np.ndarray, buckets: int, kind: type) -> np.ndarray:
    """The answers to `names` as they were asked."""
    order, found, edges = by_bucket(names, buckets)
    answers = dict(zip(rows.column("_bucket").to_pylist(), rows.column("answers").to_pylist()))
    out = np.empty(len(names), kind)
    for bucket, a, b in zip(found.tolist(), edges, edges[1:]):
        out[order[a:b]] = np.frombuffer(answers[bucket], kind)
    return out


def settle(asked: DataFrame, value_kind: type,
           answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
           width: int = 8, summary: tuple[Callable[[np.ndarray, np.ndarray, np.ndarray], object], pa.DataType, str] | None = None,
           ids: Callable[[np.ndarray], bytes] | None = None) -> DataFrame:
    """Bring equal names together. `answer` gets all names of a bucket in sorted order, their
    values, and the index at which each distinct name begins; it returns one answer for
    each entry. A `summary` (function, Arrow type, SQL type) of the same input fills the
    column summary in one row of each bucket. With `ids`, which turns numbers into bytes, the
    column ids has the place of each name among the distinct ones of its bucket."""
    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint8).reshape(-1, width) for x in rows.column("names").to_pylist()]
        wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
        wide[:, :width] = np.concatenate(parts)
        names = wide.view("<u8").ravel()
        values = np.concatenate([np.frombuffer(x, value_kind) for x in rows.column("values").to_pylist()])
        # Chunks in a fixed order, so that a repeated task gives the same answers.
        chunk = np.repeat(rows.column("_chunk").to_numpy(), [len(x) for x in parts])
        order = np.lexsort((chunk, names))
        names = names[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.empty(0, np.int64)
        found = answer(names, values[order], first)
        out = np.empty_like(found)
        out[order] = found
        edges = np.cumsum([0] + [len(x) for x in parts])
        table = pa.table({"_chunk": rows.column("_chunk"), "_bucket": rows.column("_bucket"),
                          "answers": pa.array([out[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})
        if summary:
            told = [summary[0](names, values[order], first)] + [None] * (len(table) - 1)
            table = table.append_column("summary", pa.array(told, summary[1]))
        if ids:
            places = np.empty(len(names), np.int64)
            places[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(names))))
            table = table.append_column("ids", pa.array([ids(places[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()))
        return table

    return asked.groupBy("_bucket").applyInArrow(
        meet, ANSWERED + (f", summary {summary[2]}" if summary else "") + (", ids binary" if ids else ""))


#: Answers to whether a name is repeated: ONCE, or REPEATED with equal values or MIXED ones.
#: FIRST is added for one of the chunks that hold it, COMMON if very many do.
ONCE, REPEATED, MIXED, FIRST, COMMON = 0, 1, 2, 4, 8
#: A value that makes a name MIXED by itself, and a value's lowest bit that says the chunk
#: holds the name more than once.
DIFFER = np.uint64(2)
MANY_CHUNKS = 2000


def value_of(names: np.ndarray, contents: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct `names`, a value for each that says how often and with what contents it
    occurs here, and where each of `names` went."""
    distinct, back, counts = np.unique(names, return_inverse=True, return_counts=True)
    if contents is None:
        return distinct, (counts > 1).astype(np.uint8), back
    order = np.argsort(back, kind="stable")
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    content = (contents[order] | np.uint64(3)) ^ np.uint64(3)
    if len(names):
        low, high = np.minimum.reduceat(content, first), np.maximum.reduceat(content, first)
        content = np.where(low == high, low, DIFFER)
    return distinct, content | (counts > 1).astype(np.uint64), back


def repeats(names: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """An answer function for settle(): which names are repeated, and with what contents."""
    if not len(names):
        return np.empty(0, np.uint8)
    one = values.dtype.type(1)
    sizes = np.diff(np.append(first, len(names)))
    content = values & ~one
    same = (np.minimum.reduceat(content, first) == np.maximum.reduceat(content, first)) & (content[first] != DIFFER)
    again = (sizes > 1) | np.logical_or.reduceat((values & one) > 0, first)
    answer = np.where(again, np.where(same, REPEATED, MIXED), ONCE) + COMMON * (sizes > MANY_CHUNKS)
    out = np.repeat(answer, sizes)
    out[first] += FIRST
    return out.astype(np.uint8)


def blocks_of(items: list, size: Callable[[object], int], most: int) -> Iterator[list]:
    """Consecutive items in lists of about `most` in size."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += size(item)
        if total >= most:
            yield block
            block, total = [], 0
    if block:
        yield block
