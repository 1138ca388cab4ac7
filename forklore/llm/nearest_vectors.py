"""Exact nearest vectors by inner product, through a bit-sliced index.

Components are quantised to whole numbers. The index keeps, for a block of vectors, one
bitmap for each binary digit of each component: bit i of the bitmap is the digit of vector
i. A query adds up such slices with bitwise operations, 64 vectors at a time, and gets its
scores as slices too. The best rows are then found from the most significant slice
downward, and of the rows that tie at the boundary those with the smallest ids are taken.

Index blocks meet blocks of queries, so neither side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.session import stored_table

ship_by_value(__name__)

SCALE, NEIGHBOURS = 256, 5
#: Vectors of one index block, and queries that meet it in one task.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 16, 256
#: 64-bit words of a bitmap and queries that are worked on at once, to stay in the processor's cache.
WORDS, TOGETHER = 64, 32
#: Components whose sums are prepared for every choice of them.
SUMMED = 4
#: Quantised components are smaller than this, so that scores fit 64 bits.
LARGEST = 1 << 24

ALL = ~np.uint64(0)


def add(a: list[np.ndarray], b: list[np.ndarray], carry: np.ndarray | None = None, width: int | None = None) -> list[np.ndarray]:
    """The slices of the sum of two unsigned numbers, least significant first: all digits, or `width`."""
    out = []
    for k in range(width or max(len(a), len(b))):
        digits = [x for x in (a[k] if k < len(a) else None, b[k] if k < len(b) else None, carry) if x is not None]
        if len(digits) == 3:
            half = digits[0] ^ digits[1]
            out.append(half ^ carry)
            carry = (digits[0] & digits[1]) | (half & carry)
        elif len(digits) == 2:
            out.append(digits[0] ^ digits[1])
            carry = digits[0] & digits[1]
        else:
            out.append(digits[0] if digits else np.zeros_like(out[0]))
            carry = None
    return out if width or carry is None else [*out, carry]


def slices_of(values: np.ndarray, digits: int) -> np.ndarray:
    """Bitmaps of the columns of `values` (whole numbers from 0): component, digit, words."""
    rows = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    rows[:len(values)] = values
    return np.stack([np.packbits(((rows >> k) & 1).astype(np.uint8), 0, "little").T.copy().view(np.uint64) for k in range(digits)], 1)


def _choices(slices: np.ndarray) -> list[np.ndarray]:
    """For each few components, the slices of the sum of every choice of them: choice, digit, words."""
    found = []
    for at in range(0, len(slices), SUMMED):
        part = slices[at:at + SUMMED]
        sums = [[np.zeros_like(part[0, 0])]]
        for component in part:
            sums += [add(x, list(component)) for x in sums]
        digits = max(map(len, sums))
        table = np.zeros((len(sums), digits, part.shape[2]), np.uint64)
        for k, x in enumerate(sums):
            table[k, :len(x)] = x
        found.append(table)
    return found


def score_slices(slices: np.ndarray, queries: np.ndarray, digits: int) -> list[np.ndarray]:
    """The inner products of all indexed vectors with `queries`, as slices of two's complement
    numbers: digit, then query and words. `digits` is the length of a query's components,
    the last digit being their sign."""
    choices, total = _choices(slices), None
    width = digits + slices.shape[1] + len(slices).bit_length() + 1
    for digit in range(digits - 1, -1, -1):
        on = (queries >> digit) & 1
        parts = []
        for k, table in enumerate(choices):
            own = on[:, k * SUMMED:(k + 1) * SUMMED]
            chosen = table[own @ (1 << np.arange(own.shape[1]))]
            parts.append([chosen[:, d] for d in range(table.shape[1])])
        while len(parts) > 1:
            parts = [add(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        part = parts[0]
        if total is None:  # the sign's digit counts negative: its complement and one
            ones = np.full_like(part[0], ALL)
            total = add([~x for x in part] + [ones] * (width - len(part)), [], ones, width)
        else:
            total = add([np.zeros_like(total[0]), *total[:-1]], part, None, width)
    return total


def best_rows(scores: list[np.ndarray], allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the `most` best scores of each query among the `allowed` rows, a bitmap for
    each query. Of rows that tie at the boundary the first ones are taken."""
    better, equal = np.zeros_like(allowed), allowed.copy()
    for digit in range(len(scores) - 1, -1, -1):
        high = scores[digit] ^ (ALL if digit == len(scores) - 1 else np.uint64(0))  # no sign is the greater sign
        high = high & equal
        enough = np.bitwise_count(better | high).sum(1, dtype=np.int64)[:, None] >= most
        better = np.where(enough, better, better | high)
        equal = np.where(enough, high, equal & ~high)
    bits = lambda x: np.unpackbits(x.view(np.uint8), 1, bitorder="little").view(bool)
    first, ties = bits(better), bits(equal)
    room = most - first.sum(1)
    return np.nonzero(first | (ties & (np.cumsum(ties, 1) <= room[:, None])))


def _read_scores(scores: list[np.ndarray], query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The scores at some places, read back from their slices."""
    out = np.zeros(len(row), np.int64)
    for digit, x in enumerate(scores):
        bit = ((x[query, row // 64] >> (row % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64)
        out += (-bit if digit == len(scores) - 1 else bit) << digit
    return out


def search_block(ids: np.ndarray, slices: np.ndarray, low: int, query_ids: np.ndarray, queries: np.ndarray,
                 most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the best vectors of one index block for each query. Indexed
    components are less by `low` than stored; `ids` ascend. A query's own id is left out."""
    size = max(slices.shape[0], queries.shape[1])
    if queries.shape[1] < size:
        queries = np.pad(queries, ((0, 0), (0, size - queries.shape[1])))
    own = queries[:, :len(slices)]
    digits = int(max(queries.max(initial=0), -1 - queries.min(initial=0))).bit_length() + 1
    found = []
    for start in range(0, slices.shape[2], WORDS):
        part = np.ascontiguousarray(slices[:, :, start:start + WORDS])
        here = ids[start * 64:(start + WORDS) * 64]
        for q in range(0, len(queries), TOGETHER):
            asked, asked_ids = own[q:q + TOGETHER], query_ids[q:q + TOGETHER]
            scores = score_slices(part, asked, digits)
            allowed = np.zeros((len(asked), part.shape[2] * 64), np.uint8)
            allowed[:, :len(here)] = here != asked_ids[:, None]
            query, row = best_rows(scores, np.packbits(allowed, 1, "little").view(np.uint64), most)
            value = _read_scores(scores, query, row) + low * asked.sum(1)[query]
            found.append((asked_ids[query], here[row], value))
    query, vector, value = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((vector, -value, query))
    first = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1])) if len(order) else np.empty(0, np.int64)
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    order = order[place < most]
    return query[order], vector[order], value[order]


INDEX = "partition int, number int, ids binary, slices binary, components int, digits int, low long"


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """`vec_id` and the components of each embedding as whole numbers, floor(`scale` * x). Left out are
    vectors without an id, null ones, and those with a component that is null, not finite, or
    LARGEST or more in size after scaling."""
    x = lambda v: v.cast("double") * scale
    usable = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(x(v)) < LARGEST), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda v: F.floor(x(v)).cast("int")).alias("embedding")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The bit-sliced index of quantised `vectors`: one row for each block of up to `block_rows`.
    Blocks are made where the vectors are read, so that no row moves. Store the result
    before searching it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        partition, number, waiting = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).sort_by("vec_id")
            values = _matrix(rows.column("embedding"))
            low = int(values.min(initial=0))
            digits = max(1, int(values.max(initial=0) - low).bit_length())
            return pa.RecordBatch.from_pydict({
                "partition": pa.array([partition], pa.int32()), "number": pa.array([number], pa.int32()),
                "ids": [rows.column("vec_id").to_numpy().tobytes()], "slices": [slices_of(values - low, digits).tobytes()],
                "components": pa.array([values.shape[1]], pa.int32()), "digits": pa.array([digits], pa.int32()), "low": [low]})

        for batch in batches:
            while batch.num_rows:
                room = block_rows - sum(x.num_rows for x in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if waiting[-1].num_rows == room:
                    yield block()
                    waiting, number = [], number + 1
        if waiting:
            yield block()

    return vectors.mapInArrow(build, INDEX)


def nearest(index: DataFrame, queries: DataFrame, most: int = NEIGHBOURS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The `most` vectors of a stored `index` with the highest inner product for each of the
    quantised `queries`: query_id, rank, vec_id, score. Ties go to smaller ids.

    Vectors with the query's own id are left out. A query id that occurs more than once asks
    once, with its least vector; repeated vectors of the index each count. Where one vector
    is longer than the other, the missing components count as 0."""
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_blocks = -(-queries.count() // block_queries)
    partitions, numbers = index.agg(F.max("partition") + 1, F.max("number") + 1).first()
    n_places = (partitions or 0) * (numbers or 0)
    result = "query_id long, vec_id long, score long"
    if not n_blocks or not n_places:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        values = _matrix(rows.column("embedding"))
        return pa.table({"block": [key[0].as_py()], "ids": [rows.column("vec_id").to_numpy().tobytes()],
                         "vectors": [values.tobytes()], "components": pa.array([values.shape[1]], pa.int32())})

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        for block in indexed.to_pylist():
            slices = np.frombuffer(block["slices"], np.uint64).reshape(block["components"], block["digits"], -1)
            for part in asked.to_pylist():
                ids = np.frombuffer(part["ids"], np.int64)
                found.append(np.stack(search_block(np.frombuffer(block["ids"], np.int64), slices, block["low"], ids,
                                                   np.frombuffer(part["vectors"], np.int64).reshape(len(ids), -1), most)))
        return pa.table(list(np.concatenate(found, 1)), names=["query_id", "vec_id", "score"])

    # Every index block meets every query block, each pair in a group of its own.
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).groupBy("block")
              .applyInArrow(pack, "block long, ids binary, vectors binary, components int").withColumn("place", every(n_places)))
    placed = (index.withColumn("place", F.col("number").cast("long") * partitions + F.col("partition"))
              .withColumn("block", every(n_blocks)))
    found = placed.groupBy("place", "block").cogroup(packed.groupBy("place", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def corpus_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding below `root`, among all others."""
    vectors = quantised(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest(stored_table(build_index(vectors), "vector-index"), vectors.where(F.col("vec_id") % 50 == 0))
