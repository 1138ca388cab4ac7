"""Tokenised corpora as ORC files that readers can prune and read by stripe.

Rows are sorted by document id over all files. ORC stores the token ids in
integer run-length encoding and keeps, for every few thousand rows, the range of
document ids and a Bloom filter of them, so a reader that wants a few documents
skips all other stripes, and many readers can share one file by stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.llm import tokens
from forklore.session import scratch_path

ship_by_value(__name__)

#: Ends every document in the files.
END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 << 20),
}


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Write `docs` (doc_id, text; other columns are ignored) to ORC files at `path`:
    doc_id, part (number of the file's range of ids), before and after (ids in that range
    up to this document, and with it) and ids, which end with END_ID. A null text is an empty one. Null
    ids come first; rows with equal ids are separate documents in any order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = tokens.shared_encoder(definition), 0
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, len(texts), 500):
                rows = batch.slice(start, 500)
                ids = [np.append(x, np.uint32(END_ID)) for x in encoder.encode(rows.column("text").to_pylist())]
                ends = np.cumsum([0] + [len(x) for x in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(before + ends[:-1]), pa.array(before + ends[1:]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                ], names=["doc_id", "before", "after", "ids"])
                before += int(ends[-1])

    (docs.select("doc_id", F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, before long, after long, ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("part"), "before", "after", "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files at `path` hold of each document: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32, the checksum of its ids as unsigned
    little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, edges = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            sums = [tokens.crc32_of(values[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("before"),
                 pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    files = spark.read.schema("doc_id long, part int, before long, after long, ids array<int>").orc(path)
    rows = files.select("doc_id", "part", "before", "ids").mapInArrow(digest, "doc_id long, part int, before long, n_tokens long, ids_crc32 long")
    # One row for each range of ids, as many as there are files.
    sizes = files.groupBy("part").agg(F.max("after").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    return rows.join(starts, "part").select("doc_id", (F.col("part_start") + F.col("before")).alias("start"),
                                            "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise all documents below `root` into ORC files and return their index."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path,
                      tokens.tokenizer_definition("byte_bpe_50k.json"))
    return read_token_index(spark, path)
