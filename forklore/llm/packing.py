"""Pack tokenised documents into training sequences by vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). All pieces of one length are alike, so sequences are
chosen on the histogram of lengths, which has at most as many entries as a
sequence has tokens, however large the corpus. A new sequence takes, again and
again, the length that scores best among those that fit every capacity; the
finished pattern of lengths is then used as often as the pieces last. Documents
get their places in one join with the resulting plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.llm import tokens
from forklore.session import stored_table

ship_by_value(__name__)

END_ID = 0
#: Groups that each length's pieces are numbered in, so that a length that very
#: many documents share is not numbered by one task.
RANK_BUCKETS = 64


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most. By default only tokens bind."""
    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


def token_pieces(docs: DataFrame, definition: str, most: int, with_ids: bool = False) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and cut documents of more than `most` ids, END_ID
    included: doc_id, piece, start, length, ids_crc32, and `with_ids` also ids, little-endian
    unsigned 32-bit integers. A null text is an empty one."""
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.binary()} if with_ids else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.shared_encoder(definition)
        for batch in batches:
            out: list[tuple] = []
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.append(ids, np.uint32(END_ID))
                for k, start in enumerate(range(0, len(ids), most)):
                    piece = ids[start:start + most]
                    out.append((doc_id, k, start, len(piece), tokens.crc32_of(piece), *([piece.astype("<u4").tobytes()] if with_ids else [])))
            columns = list(zip(*out)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def choose_patterns(counts: dict[int, int], capacity: Capacity,
                    score: str = "dot") -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths and how many sequences follow each: [(times, {length: copies})].

    `score` "dot" prefers the piece whose demands have the largest weighted dot product
    with what the sequence has left; "norm" the one that leaves the smallest residual.
    Each capacity weighs by how much of it the pieces need on average."""
    lengths = np.array(sorted(counts), np.float64)
    left = np.array([counts[int(x)] for x in lengths], np.int64)
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    demand = np.stack([lengths, np.ones_like(lengths), lengths ** 2], 1) / limits
    weights = (demand * left[:, None]).sum(0) / max(left.sum(), 1)
    if (demand > 1 + 1e-12).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    patterns = []
    while left.any():
        first = int(np.flatnonzero(left)[-1])  # the longest opens the sequence
        taken = np.zeros_like(left)
        taken[first] = 1
        room = 1 - demand[first]
        while True:
            fits = (taken < left) & (demand <= room + 1e-12).all(1)
            if not fits.any():
                break
            value = demand @ (weights * room) if score == "dot" else -(((room - demand) ** 2) @ weights)
            best = int(np.argmax(np.where(fits, value, -np.inf)))
            taken[best] += 1
            room = room - demand[best]
        used = taken > 0
        times = int((left[used] // taken[used]).min())
        left -= taken * times
        patterns.append((times, {int(lengths[i]): int(taken[i]) for i in np.flatnonzero(used)}))
    return patterns


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), score: str = "dot") -> DataFrame:
    """Add sequence_id and offset to `pieces` (doc_id, piece, length, ...). `pieces` is read
    more than once and should be a stored table. Pieces of equal length are
    interchangeable; repeated rows are separate pieces."""
    spark = pieces.sparkSession
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int")
    pieces = pieces.withColumn("_bucket", bucket)
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("n"))
    # At most one row for each length up to a sequence's tokens.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, sequence = [], 0
    ranked = dict.fromkeys(counts, 0)
    for times, pattern in choose_patterns(counts, capacity, score):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            plan.append((length, ranked[length], ranked[length] + copies * times, copies, sequence, offset))
            ranked[length] += copies * times
            offset += copies * length
        sequence += times
    places = spark.createDataFrame(
        plan, "length long, from_rank long, to_rank long, copies long, first_sequence long, first_offset long")
    within = Window.partitionBy("length").orderBy("_bucket")
    starts = sizes.select("length", "_bucket", (F.sum("n").over(within) - F.col("n")).alias("_before"))
    row = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    numbered = (pieces.withColumn("_row", row - 1).join(F.broadcast(starts), ["length", "_bucket"])
                .withColumn("_rank", F.col("_row") + F.col("_before")))
    inside = F.col("_rank") - F.col("from_rank")
    return (numbered.join(F.broadcast(places), "length")
            .where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.expr("(_rank - from_rank) div copies"))
            .withColumn("offset", F.col("first_offset") + (inside % F.col("copies")) * F.col("length"))
            .select(*[c for c in pieces.columns if c != "_bucket"], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, definition: str, capacity: Capacity = Capacity(), with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack `docs`: the columns of token_pieces(), sequence_id, offset."""
    return pack(stored_table(token_pieces(docs, definition, capacity.tokens, with_ids), "token-pieces"), capacity)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents below `root` into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          tokens.tokenizer_definition("word_bpe_49k.json"))
