"""Find benchmark text in documents with Wu-Manber search over words.

All windows of one length are searched at once. The scan looks at the two words
that end the current position. A shift table says how far the scan can move
because no window has these two words any nearer to its end; where the shift is
zero, the windows that end in them are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forklore.functions.shipping import ship_by_value
from forklore.session import stored_table

ship_by_value(__name__)

WINDOW = 10
#: Characters of benchmark text that one pass over the documents searches for. A
#: larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000
#: Lower-cases ASCII letters and blanks all ASCII but letters and digits.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType()))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WindowSearch:
    """Finds every window of the given items, `[(item_id, text)]`, in lists of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                owners[size][tuple(words[k:k + size])].add(item_id)
        self.tables = []
        for size, windows in sorted(owners.items()):
            block = min(2, size)
            shifts: dict[tuple, int] = {}
            buckets: dict[tuple, dict] = defaultdict(dict)
            for words, ids in windows.items():
                for end in range(block, size + 1):
                    part = words[end - block:end]
                    shifts[part] = min(size - end, shifts.get(part, size))
                buckets[words[-block:]][words] = sorted(i for i in ids if i is not None)
            self.tables.append((size, block, shifts, size - block + 1, dict(buckets)))

    def find(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Positions of the words inside any occurrence, and the items that occur."""
        hits: set[int] = set()
        items: set[str] = set()
        for size, block, shifts, furthest, buckets in self.tables:
            end, n = size, len(words)
            while end <= n:
                last = tuple(words[end - block:end])
                shift = shifts.get(last, furthest)
                if not shift:
                    owners = buckets[last].get(tuple(words[end - size:end]))
                    if owners is not None:
                        hits.update(range(end - size, end))
                        items.update(owners)
                    shift = 1
                end += shift
        return hits, items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to `docs` (text and any other columns) a struct `leaks`: n_words, hits (positions
    of the words inside benchmark windows) and items (ids of the items found).

    `benchmark` has item_id and text; the search takes it in blocks of bounded size.
    Null and empty texts have no words. Items without an id cause hits but are not
    listed. A column of `docs` named leaks is replaced."""
    docs = docs.drop("leaks")
    schema = T.StructType([*docs.schema.fields, T.StructField("leaks", RESULT)])
    spark = docs.sparkSession
    result = None
    for block in _blocks(benchmark):
        search = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], search=search, first=result is None) -> Iterator[pa.RecordBatch]:
            finder = WindowSearch(search.value)
            for batch in batches:
                texts = batch.column("text")
                before = [None] * len(texts) if first else batch.column("leaks").to_pylist()
                found = []
                for text, old in zip(texts, before):
                    words = words_of(text.as_py())
                    hits, items = finder.find(words)
                    if old:
                        hits.update(old["hits"])
                        items.update(old["items"])
                    found.append({"n_words": len(words), "hits": sorted(hits), "items": sorted(items)})
                leaks = pa.array(found, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                                   ("items", pa.list_(pa.string()))]))
                columns = batch.columns if first else batch.columns[:-1]
                yield pa.RecordBatch.from_arrays([*columns, leaks], names=schema.names)

        result = (docs if result is None else stored_table(result, "searched")).mapInArrow(scan, schema)
    return result


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text in every document below `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "leaks.n_words", F.size("leaks.hits").cast("long").alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leaks.hits") > 0).alias("contaminated"))
