"""Find all documents whose sets of word shingles overlap strongly, exactly.

Two sets can only reach the required similarity if they share one of their rarest
shingles. Sets that do, directly or through others, form a candidate group, and each
group is searched by T-occurrence: a set's short inverted lists are merged to find
who shares any of them, and the long lists are only probed for those found, since no
set can reach the required overlap on long lists alone (DivideSkip).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks, windows, words
from forklore.llm.components import components
from forklore.session import stored_table

ship_by_value(__name__)

SHINGLE, PERCENT = 4, 85
#: Bytes by which shingles are told apart when they are counted. The counts only decide the
#: order in which shingles are compared, never the result.
COUNTED_BYTES = 6
SETS = "doc_id long, n_shingles long, set_id long, rare array<long>, shingles binary"
#: Shingles of a group that one task searches. Larger groups are searched in pairs of blocks.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted names of the distinct shingles of each text. A text with fewer words is one
    shingle; one without words has none."""
    out = []
    for names in words.word_names([(x or "").encode("utf-8", "surrogatepass").lower() for x in texts]):
        if len(names) >= size:
            out.append(np.unique(windows.Names(names, size).of(size)))
        else:
            out.append(np.unique(windows.mix(np.array([np.bitwise_xor.reduce(windows.mix(
                names + np.arange(1, len(names) + 1, dtype=np.uint64)))]))) if len(names) else names)
    return out


def set_name(shingles: np.ndarray) -> int | None:
    """A name for a whole set, as a signed number."""
    return int(windows.mix(np.array([windows.mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0]) \
        if len(shingles) else None


def _commonness(names: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """An answer function for chunks.settle(): 0 for a shingle that occurs once, and more the more
    often it occurs, by steps of an eighth of a doubling."""
    if not len(names):
        return np.empty(0, np.uint8)
    steps = np.ceil(8 * np.log2(np.add.reduceat(counts.astype(np.int64), first)))
    return np.repeat(np.minimum(steps, 255).astype(np.uint8), np.diff(np.append(first, len(names))))


def _rarest(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document its set's size and name, and the shared ones among the shingles that any
    similar set has one of: all but as many as must be shared, less one, rarest first.
    Sets that have any come with all their shingles."""
    dealt, buckets = chunks.in_chunks(docs)
    mask = np.uint64((1 << 8 * COUNTED_BYTES) - 1)

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        found = np.concatenate(shingle_sets(rows.column("text").to_pylist(), size)) & mask
        names, counts = np.unique(found, return_counts=True)
        return chunks.ask(key[0].as_py(), names, counts.astype(np.uint32), buckets, COUNTED_BYTES)

    def choose(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(rows.column("text").to_pylist(), size)
        names, back = np.unique(np.concatenate(sets) & mask, return_inverse=True)
        common = chunks.read_answers(answers, names, buckets, np.uint8)[back]
        rare, end = [], 0
        for s in sets:
            start, end = end, end + len(s)
            level = common[start:end]
            first = np.lexsort((s, level))[:len(s) - -(-percent * len(s) // 100) + 1]
            rare.append(s[first[level[first] > 0]].view(np.int64))
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_name(s) for s in sets], pa.int64()), "rare": pa.array(rare, pa.list_(pa.int64())),
            "shingles": pa.array([s.tobytes() if len(r) else None for s, r in zip(sets, rare)], pa.binary())})

    texts = dealt.groupBy("_chunk")
    settled = chunks.settle(texts.applyInArrow(count, chunks.ASKED), np.uint32, _commonness, COUNTED_BYTES)
    return texts.cogroup(settled.groupBy("_chunk")).applyInArrow(choose, SETS)


def _candidate_edges(rows: DataFrame) -> DataFrame:
    """Join each set to the least set that shares one of its rare shingles."""
    held = rows.select("set_id", F.explode("rare").alias("shingle")).distinct()
    least = held.groupBy("shingle").agg(F.min("set_id").alias("b"), F.max("set_id").alias("most")).where("b < most")
    return held.join(least, "shingle").select(F.col("set_id").alias("a"), "b")


def t_occurrence_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that each of `sets` (sorted distinct shingles) is linked with, directly or
    through others. Sets that are linked already are not compared again."""
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = holder[np.argsort(shingle, kind="stable")]
    begin = np.cumsum(lengths) - lengths
    edges = np.append(0, np.cumsum(sizes))
    root = np.arange(len(sets))
    for k in range(1, len(sets)):
        if (root[:k] == root[0]).all() and root[k] == root[0]:
            continue
        own = shingle[edges[k]:edges[k + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = -(-percent * len(own) // 100)
        short, long = own[:len(own) - needed + 1], np.sort(own[len(own) - needed + 1:])
        short = short[lengths[short] > 1]
        spans = lengths[short]
        at = np.repeat(begin[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        found, count = np.unique(lists[at], return_counts=True)
        before = found < k
        for other, merged in zip(found[before].tolist(), count[before].tolist()):
            if root[other] == root[k] or 100 * min(sizes[other], sizes[k]) < percent * max(sizes[other], sizes[k]):
                continue
            theirs = shingle[edges[other]:edges[other + 1]]
            probe = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            overlap = merged + int((theirs[probe] == long).sum())
            if 100 * overlap >= percent * (sizes[other] + sizes[k] - overlap):
                low, high = sorted((root[other], root[k]))
                root[root == high] = low
    return root


def _search(members: DataFrame, percent: int) -> DataFrame:
    """Links within the groups of `members` (grp, set_id, n_shingles, shingles), as edges to a
    linked set. A group of up to BLOCK_SHINGLES is one task; a larger one is a task for
    each pair of its blocks."""
    sizes = members.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block, others = F.pmod(F.xxhash64("set_id"), "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tasks = (members.join(sizes, "grp").withColumn("block", block).withColumn("other", F.explode(others))
             .select("grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_id", "shingles"))

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows.column("set_id").to_numpy()
        root = t_occurrence_links([np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()], percent)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return tasks.groupBy("grp", "i", "j").applyInArrow(search, "a long, b long")


def link_similar(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group the documents of `docs` (doc_id, text; other columns are ignored) that are linked,
    directly or through others, by sets of `size`-word shingles with a Jaccard similarity
    of at least `percent` hundredths: doc_id, n_shingles, component_id (the smallest
    doc_id of the group), set_id (equal for equal sets).

    Null texts and texts without words have no shingles and stand alone. Repeated rows are
    separate members of one group."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = stored_table(_rarest(docs, size, percent), "shingle-sets")
    candidates = components(_candidate_edges(rows)).select(F.col("node").alias("set_id"), F.col("root").alias("grp"))
    # Equal sets are one member, whichever document it comes from.
    sets = rows.where("shingles is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles"))
    linked = components(_search(stored_table(sets.join(candidates, "set_id"), "candidates"), percent))
    owners = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    least = owners.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = least.join(smallest, "root").select("set_id", "component_id")
    return rows.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id")


def corpus_similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents below `root`."""
    return link_similar(spark.read.parquet(f"{root}/documents.parquet")).drop("set_id")
