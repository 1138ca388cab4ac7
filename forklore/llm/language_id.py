"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts of up to three bytes, counted on labelled
documents and then frozen. A text's code length in a language is the sum over its
bytes of what the longest known context charges for them, plus an escape for every
longer context that never saw the byte. The language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forklore.functions.shipping import Shipped, ship_by_value

ship_by_value(__name__)

ORDER = 3
#: Stands before each text, so that its first bytes have contexts too.
LEAD = b"\n" * ORDER
#: Labelled documents learned from for each language, and the length in characters up to which
#: they are preferred. A language's sample has at most their product in characters, or one document.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 20_000
#: Byte pairs that have a place in the direct table; other contexts are looked up by search.
MOST_PAIRS = 3000
#: Bytes of text that are scored together.
BLOCK_BYTES = 4_000_000
#: Letters, and number signs such as a half, which has_letter() tells apart.
LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(x.group().isalpha() for x in LETTER_OR_NUMBER.finditer(text or ""))


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """The strings of `size` bytes that end at each byte from ORDER on, as integers."""
    out = np.zeros(max(len(data) - ORDER, 0), np.uint32)
    for k in range(size):
        out = (out << np.uint32(8)) | data[ORDER - size + 1 + k:len(data) - size + 1 + k]
    return out


class ContextTree:
    """Frozen counts of one language. With `total` symbols and `kinds` distinct ones seen in
    a context, a symbol seen `count` times costs count / (total + kinds) and an escape
    kinds / (total + kinds)."""

    def __init__(self, texts: list[bytes]):
        data = [np.frombuffer(LEAD + x, np.uint8).astype(np.uint32) for x in texts]
        self.levels = []
        for order in range(ORDER + 1):
            grams, counts = np.unique(np.concatenate([_grams(x, order + 1) for x in data]), return_counts=True)
            contexts, first = np.unique(grams >> np.uint32(8), return_index=True)
            self.levels.append((grams, counts, contexts, np.add.reduceat(counts, first),
                                np.diff(np.append(first, len(grams)))))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each string of ORDER + 1 bytes."""
        cost, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
        for order in range(ORDER, -1, -1):
            known, counts, contexts, totals, kinds = self.levels[order]
            gram = grams & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, gram >> np.uint32(8)), len(contexts) - 1)
            there = open_ & (contexts[at] == gram >> np.uint32(8))
            symbol = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            seen = there & (known[symbol] == gram)
            size = np.log2(totals[at] + kinds[at])
            cost += np.where(seen, size - np.log2(counts[symbol]), np.where(there, size - np.log2(kinds[at]), 0))
            open_ &= ~seen
        return cost + open_ * 8.0


class LanguageModel:
    """Code lengths in all languages at once. Strings met in training are found in a direct
    table; the rest are worked out from the trees, once for each distinct string."""

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        self.trees = [ContextTree(texts[x]) for x in self.languages]
        grams, counts = np.unique(np.concatenate([t.levels[ORDER][0] for t in self.trees]), return_counts=True)
        pairs, n = np.unique(np.concatenate([grams >> np.uint32(16), grams & np.uint32(65535)]), return_counts=True)
        pairs = pairs[np.argsort(-n, kind="stable")[:MOST_PAIRS]]
        self.pair = np.zeros(65536, np.int32)
        self.pair[pairs] = np.arange(1, len(pairs) + 1)
        self.width = len(pairs) + 1
        high, low = self.pair[grams >> np.uint32(16)], self.pair[grams & np.uint32(65535)]
        kept = (high > 0) & (low > 0)
        self.row = np.zeros(self.width ** 2, np.int32)
        self.row[high[kept].astype(np.int64) * self.width + low[kept]] = np.arange(1, kept.sum() + 1)
        self.bits = [np.append(0, t.bits(grams[kept])).astype(np.float32) for t in self.trees]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """One row of bits for each text, one column for each language."""
        data = np.frombuffer(b"".join(LEAD + x for x in texts), np.uint8).astype(np.uint16)
        ends = np.cumsum([len(x) + ORDER for x in texts])
        pairs = (data[:-1] << np.uint16(8)) | data[1:]
        places = self.pair[pairs]
        row = self.row[places[:-2].astype(np.int64) * self.width + places[2:]]
        new = np.flatnonzero(row == 0)
        grams, back = np.unique((pairs[new].astype(np.uint32) << np.uint32(16)) | pairs[new + 2], return_inverse=True)
        starts = np.concatenate([[0], ends[:-1]])
        out = np.empty((len(texts), len(self.languages)))
        for k, tree in enumerate(self.trees):
            bits = self.bits[k][row].astype(np.float64)
            if len(new):
                bits[new] = tree.bits(grams)[back]
            sums = np.concatenate([[0], np.cumsum(bits)])
            out[:, k] = sums[ends - ORDER] - sums[starts]
        return out

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        block, size = [], 0
        for text in texts:
            block.append(text.encode("utf-8", "surrogatepass") if has_letter(text) else b"")
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield from self._predict(block)
                block, size = [], 0
        yield from self._predict(block)

    def _predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        if not texts:
            return
        lengths = self.code_lengths(texts)
        chance = np.exp2(lengths.min(1, keepdims=True) - lengths)
        for text, best, total in zip(texts, lengths.argmin(1), chance.sum(1)):
            yield (self.languages[best], float(1 / total)) if text else (UNKNOWN, 0.0)


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from `labelled` (doc_id, text, lang): for each language, up to `sample_docs` documents,
    those of moderate length in the order of their hashes, then longer ones from the
    shortest on. None when there is nothing to learn from."""
    usable = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text", F.xxhash64("doc_id", "text").alias("_key")))
    length = F.length("text").cast("long")
    first = Window.partitionBy("lang").orderBy("_longer", "_key")
    chosen = (usable.select("lang", "_key", length.alias("_length"), F.greatest(length - SAMPLE_CHARS, F.lit(0)).alias("_longer"))
              .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= sample_docs)
              .withColumn("_total", F.sum("_length").over(first.rowsBetween(Window.unboundedPreceding, 0)))
              .where((F.col("_rank") == 1) | (F.col("_total") <= sample_docs * SAMPLE_CHARS)))
    found = usable.join(F.broadcast(chosen.select("lang", "_key").distinct()), ["lang", "_key"]).dropDuplicates(["lang", "_key"])
    texts: dict[str, list[bytes]] = {}
    for row in found.collect():
        texts.setdefault(row["lang"], []).append(row["text"].encode("utf-8", "surrogatepass"))
    return LanguageModel({k: sorted(v) for k, v in texts.items()}) if texts else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `language`, a struct of lang_pred and score (0 to 1), to `docs` (text and any other
    columns; one named language is replaced). Null texts and texts without letters are "und"
    with score 0, as is everything without a model."""
    docs = docs.drop("language")
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("language", result)])
    shared = docs.sparkSession.sparkContext.broadcast(Shipped(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = list(shared.value.predict(texts)) if shared.value else [(UNKNOWN, 0.0)] * len(texts)
            language = pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["lang_pred", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, language], names=schema.names)

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept out of training: its id's checksum leaves 2 modulo `parts`."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 2


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document below `root`, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"), 4)).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "language.lang_pred", "language.score")
