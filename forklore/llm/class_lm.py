"""Score texts with a class-based bigram model (Brown et al.).

A text's probability is the product, over its words, of how likely the word's class
follows the class before it and how likely that class produces the word. Classes come
from exchange clustering: each word moves to the class that raises the likelihood of
the training text most. To start with, only frequent words move by themselves, and all
others together with the words that end in the same byte. Then, in sweeps over the
whole corpus, every training word moves by itself, until a sweep hardly gains. Word
counts and class transitions are taken from every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.functions.shipping import Shipped, ship_by_value
from forklore.llm import chunks, words
from forklore.llm.language_id import held_out
from forklore.session import remove_scratch, scratch_path, stored_table, written_table

ship_by_value(__name__)

FREQUENT, CLASSES, SWEEPS = 400, 40, 12
#: A sweep over the corpus that raises the log likelihood by a smaller share is the last one.
LEAST_GAIN = 1e-3
#: Follows the last word of every text, and stands before the first.
END = np.uint64(0x454E44)
#: Weight of a class's overall share in each row of transitions.
SMOOTHING = 5.0
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _tokens(texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Names and endings of the lower-cased words of each text, with END after them."""
    names, endings = words.named_words([(x or "").encode("utf-8", "surrogatepass").lower() for x in texts])
    return [np.append(x, END) for x in names], [np.append(x, np.uint8(0)) for x in endings]


@dataclass
class Units:
    """What moves between classes at the start: END, each frequent word, and one unit for each last byte."""
    frequent: np.ndarray  # sorted names

    @property
    def size(self) -> int:
        return 1 + len(self.frequent) + 256

    def of(self, names: np.ndarray, endings: np.ndarray) -> np.ndarray:
        rest = 1 + len(self.frequent) + endings.astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, names), len(self.frequent) - 1)
            rest = np.where(self.frequent[at] == names, 1 + at, rest)
        return np.where(names == END, 0, rest)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit, given how often unit i is followed by unit j. Unit 0, the end of a
    text, has class 0 to itself."""
    totals = pairs.sum(0)
    order = np.argsort(-totals, kind="stable")
    order = order[order != 0]
    member = np.zeros(len(pairs), np.int64)
    member[order] = 1 + np.arange(len(order)) % (classes - 1)
    belongs = np.eye(classes)[member]
    table, each = belongs.T @ pairs @ belongs, np.arange(classes)

    def entropy(counts: np.ndarray, axes: tuple | int) -> np.ndarray:
        return (counts * np.log(np.maximum(counts, 1))).sum(axes)

    for _ in range(sweeps):
        moved = 0
        for unit in order[totals[order] > 0]:
            old = member[unit]
            belongs[unit] = 0
            after, before, twice = pairs[unit] @ belongs, pairs[:, unit] @ belongs, pairs[unit, unit]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            trial = np.repeat(table[None], classes, 0)  # the unit in each of the classes
            trial[each, each] += after
            trial[each, :, each] += before
            trial[each, each, each] += twice
            fit = entropy(trial, (1, 2)) - entropy(trial.sum(1), 1) - entropy(trial.sum(2), 1)
            fit[0] = -np.inf
            best = int(fit.argmax())
            new = best if fit[best] > fit[old] + 1e-6 else old
            table, member[unit], belongs[unit, new] = trial[new], new, 1
            moved += new != old
        if not moved:
            break
    return member


class ClassModel:
    """Log probabilities, to base 10, from how often each class follows each other one. The
    units' classes are where words start, and where words stay that training never saw."""

    def __init__(self, units: Units, pairs: np.ndarray, classes: int = CLASSES):
        self.units, self.member = units, exchange_classes(pairs.astype(np.float64), classes)
        belongs = np.eye(classes)[self.member]
        # Each group of words with one ending keeps one count for words never seen.
        self.unseen = (np.arange(units.size) > len(units.frequent)) @ belongs
        self.learn(belongs.T @ pairs @ belongs)

    def learn(self, follows: np.ndarray) -> None:
        size = follows.sum(0) + self.unseen
        size[0] = max(size[0], 1)  # texts end, also when none was learned from
        with np.errstate(divide="ignore"):
            self.moves = np.log10((follows + SMOOTHING * size / size.sum()) / (follows.sum(1, keepdims=True) + SMOOTHING))
            self.size = np.log10(size)

    def log10(self, now: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each token of texts in a row, given its class and how often it occurs in training."""
        before = np.append(0, now[:-1])
        return self.moves[before, now] + np.log10(np.maximum(counts, 1)) - self.size[now]


def _weigh(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def likelihood(follows: np.ndarray, word_part: float) -> float:
    """Log likelihood of the training text, given how often classes follow each other and the
    part that does not depend on classes."""
    return float(_weigh(follows).sum() - _weigh(follows.sum(0)).sum() - _weigh(follows.sum(1)).sum() + word_part)


def better_classes(old: np.ndarray, word: np.ndarray, place: np.ndarray, n: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The best class for each word while all others stay. Word `word[i]`, in ascending order, stands
    `n[i]` times before class `place[i]`, or after class `place[i]` - classes if that is not negative.
    Words without entries and those of class 0 stay."""
    new, classes = old.copy(), len(follows)
    if not len(word):
        return new
    cells, sizes = np.concatenate([follows.T, follows]).astype(np.float64), follows.sum(0).astype(np.float64)

    def gain(base: np.ndarray, own: np.ndarray, more: np.ndarray) -> np.ndarray:
        base[np.arange(len(own)), own] -= more  # the word has left its class
        return _weigh(base + more[:, None]) - _weigh(base)

    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    there = word[first]
    total = np.add.reduceat(np.where(place < classes, n, 0), first).astype(np.float64)
    fit = np.add.reduceat(gain(cells[place], old[word], n.astype(np.float64)), first)
    fit -= 2 * gain(np.repeat(sizes[None], len(there), 0), old[there], total)
    fit[:, 0] = -np.inf
    best, each = fit.argmax(1), np.arange(len(there))
    moves = (old[there] != 0) & (fit[each, best] > fit[each, old[there]] + 1e-6)
    new[there[moves]] = best[moves]
    return new


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())


def _in_planes(values: np.ndarray) -> bytes:
    """Numbers below 2 ** 32 as all their lowest bytes, then all their second ones, and so on. Files and
    shuffles compress the upper bytes, which are nearly all alike, to almost nothing."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def cluster_words(texts: DataFrame, assigned: DataFrame, classes: int, word_part: float) -> tuple[DataFrame, np.ndarray]:
    """Let every word move by itself. `texts` has for each chunk its distinct words, bucket after bucket,
    as ids within the bucket, and its training tokens as places among these words. `assigned` has the
    classes of the words in the form of answers. Returns the best assignment and how often its classes
    follow each other."""
    def tally(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, tokens = (_from_planes(rows.column(x)[0].as_py()) for x in ("ids", "tokens"))
        answers = answers.sort_by("_bucket")
        found, parts = answers.column("_bucket").to_numpy(), answers.column("answers").to_pylist()
        edges, member = np.cumsum([0, *map(len, parts)]), np.frombuffer(b"".join(parts), np.uint8)
        now, at = member[tokens].astype(np.int64), tokens.astype(np.int64) * (2 * classes)
        before = np.roll(now, 1)  # the last token is an end, which also stands before the first
        entries, n = np.unique(np.concatenate([at + np.roll(now, -1), at + classes + before]), return_counts=True)
        sizes = np.bincount(entries // (2 * classes), minlength=len(ids))
        parts = np.append(0, np.cumsum(sizes))[edges]
        pairs = np.bincount(before * classes + now, minlength=classes ** 2)
        return pa.table({
            "_bucket": pa.array(found, pa.int64()), "_chunk": pa.array(np.full(len(found), key[0].as_py()), pa.int64()),
            "ids": pa.array([_in_planes(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
            "classes": _binary(member, edges),
            "sizes": _binary(sizes.astype(np.uint8), edges), "places": _binary((entries % (2 * classes)).astype(np.uint8), parts),
            "counts": _binary(n.astype(np.uint32), parts),
            "pairs": pa.array([pairs.tolist()] + [None] * (len(found) - 1), pa.list_(pa.int64()))})

    def choose(key: tuple, rows: pa.Table) -> pa.Table:
        read = lambda column, kind: np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)
        lengths = [len(x) for x in rows.column("classes").to_pylist()]
        ids = np.concatenate([_from_planes(x) for x in rows.column("ids").to_pylist()])
        _, first, back = np.unique(ids, return_index=True, return_inverse=True)
        entries = np.repeat(back, read("sizes", np.uint8)) * (2 * classes) + read("places", np.uint8)
        entries, where = np.unique(entries, return_inverse=True)
        n = np.bincount(where, read("counts", np.uint32), len(entries))
        new = better_classes(read("classes", np.uint8)[first].astype(np.int64), entries // (2 * classes),
                             entries % (2 * classes), n, follows)
        return pa.table({"_chunk": rows.column("_chunk"), "_bucket": rows.column("_bucket"),
                         "answers": _binary(new.astype(np.uint8)[back], np.cumsum([0, *lengths]))})

    spark, best, path = texts.sparkSession, None, None
    for _ in range(SWEEPS + 1):
        told_path = scratch_path(spark, "class-neighbours")
        told = written_table(texts.groupBy("_chunk").cogroup(assigned.groupBy("_chunk")).applyInArrow(
            tally, "_bucket long, _chunk long, ids binary, classes binary, sizes binary, places binary, "
                   "counts binary, pairs array<long>"), told_path)
        remove_scratch(spark)  # what was shuffled for this table is not needed any more
        follows = np.zeros(classes ** 2, np.int64)
        for pair, n in told.select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col")).collect():
            follows[pair] = n
        follows = follows.reshape(classes, classes)
        fit = likelihood(follows, word_part)
        last = best is not None and fit - best[0] <= LEAST_GAIN * abs(best[0])
        beaten = path
        if best is None or fit > best[0]:
            beaten = best and best[3]
            best = fit, assigned, follows, path
        if not last:
            path = scratch_path(spark, "word-classes")
            assigned = written_table(told.drop("pairs").groupBy("_bucket").applyInArrow(choose, chunks.ANSWERED), path)
        # Only the best classes and those of the next sweep stay on disk.
        del told
        remove_scratch(spark, told_path, *[x for x in [beaten] if x])
        if last:
            break
    return best[1], best[2]


def _count_words(names: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    if not len(names):
        return np.empty(0, np.uint64)
    return np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(names)))).astype(np.uint64)


def _summary(frequent: int):
    def tell(names: np.ndarray, counts: np.ndarray, first: np.ndarray) -> dict:
        total = np.add.reduceat(counts, first) if len(names) else np.empty(0, np.uint64)
        top = np.argsort(total, kind="stable")[::-1][:frequent]
        return {"tokens": int(total.sum()), "types": int((total > 0).sum()), "weight": float(_weigh(total.astype(np.float64)).sum()),
                "words": [{"name": int(n), "count": int(c)} for n, c in
                          zip(names[first[top]].view(np.int64), total[top]) if c]}
    arrow = pa.struct([("tokens", pa.int64()), ("types", pa.int64()), ("weight", pa.float64()),
                       ("words", pa.list_(pa.struct([("name", pa.int64()), ("count", pa.int64())])))])
    return tell, arrow, "struct<tokens: long, types: long, weight: double, words: array<struct<name: long, count: long>>>"


def _count_pairs(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one in `docs`: one small table for each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(units.size ** 2, np.int64)
        for batch in batches:
            for block in chunks.blocks_of(batch.column("text").to_pylist(), lambda x: len(x or ""), 2_000_000):
                names, endings = _tokens(block)
                now = units.of(np.concatenate(names), np.concatenate(endings))
                found, times = np.unique(np.append(0, now[:-1]) * units.size + now, return_counts=True)
                table[found] += times
        pairs = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(table[pairs])], names=["pair", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "pair long, n long")
    rows = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most one row for two units
    pairs = np.zeros(units.size ** 2, np.int64)
    pairs[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return pairs.reshape(units.size, units.size)


def score_texts(docs: DataFrame, learned: Column, frequent: int = FREQUENT, classes: int = CLASSES) -> DataFrame:
    """Train on the documents of `docs` (doc_id, text) for which `learned` holds, and score all:
    tokens (words and one end), tokens known from training, all training tokens, the
    add-one unigram score, and the class model's log10 probability.

    Words are lower-cased (A-Z) and stand between ASCII white space. A null text has only
    its end. Without training documents every token is unknown."""
    learned = F.coalesce(learned, F.lit(False))
    dealt, buckets = chunks.in_chunks(docs, learned.alias("learned"))

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        names = _tokens(rows.column("text").to_pylist())[0]
        weight = np.repeat(rows.column("learned").to_numpy().astype(np.int64), [len(x) for x in names])
        distinct, back = np.unique(np.concatenate(names), return_inverse=True)
        return chunks.ask(key[0].as_py(), distinct, np.bincount(back, weight, len(distinct)).astype(np.uint64), buckets)

    texts = dealt.groupBy("_chunk")
    settled = stored_table(chunks.settle(texts.applyInArrow(ask, chunks.ASKED), np.uint64, _count_words,
                                         summary=_summary(frequent), ids=_in_planes), "word-counts")
    remove_scratch(docs.sparkSession)  # texts and names that were shuffled for this table
    told = settled.select("summary.*").where("tokens is not null")
    total, types, weight = told.agg(F.sum("tokens"), F.sum("types"), F.sum("weight")).first()
    total, types = total or 0, types or 0
    top = (told.select(F.explode("words").alias("w")).select("w.*").where(F.col("name") != int(END))
           .orderBy(F.desc("count"), "name").limit(frequent).collect())
    units = Units(np.sort(np.array([r["name"] for r in top], np.int64).view(np.uint64)))
    model = ClassModel(units, _count_pairs(docs.where(learned), units), classes)
    start = docs.sparkSession.sparkContext.broadcast(Shipped(model))

    def encode(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        names, endings = _tokens(rows.column("text").to_pylist())
        used = np.repeat(rows.column("learned").to_numpy(), [len(x) for x in names])
        names, endings = np.concatenate(names), np.concatenate(endings)
        distinct, first, back = np.unique(names, return_index=True, return_inverse=True)
        order, found, edges = chunks.by_bucket(distinct, buckets)
        place = np.empty(len(distinct), np.int64)
        place[order] = np.arange(len(distinct))
        member = start.value.member[start.value.units.of(distinct, endings[first])][order].astype(np.uint8)
        ids = np.concatenate([_from_planes(x) for x in asked.sort_by("_bucket").column("ids").to_pylist()])
        return pa.table({
            "_chunk": pa.array([key[0].as_py()], pa.int64()), "ids": [_in_planes(ids)], "tokens": [_in_planes(place[back[used]])],
            "classes": [[{"_bucket": n, "answers": member[a:b].tobytes()} for n, a, b in zip(found.tolist(), edges, edges[1:])]]})

    encoded = stored_table(texts.cogroup(settled.select("_chunk", "_bucket", "ids").groupBy("_chunk")).applyInArrow(
        encode, "_chunk long, ids binary, tokens binary, classes array<struct<_bucket: long, answers: binary>>"), "word-places")
    remove_scratch(docs.sparkSession)  # the texts that were shuffled for this table
    assigned = encoded.select("_chunk", F.explode("classes").alias("asked")).select("_chunk", "asked.*")
    assigned, follows = cluster_words(encoded.drop("classes"), assigned, classes, weight or 0.0)
    model.learn(follows)
    model = docs.sparkSession.sparkContext.broadcast(Shipped(model))
    known = settled.drop("summary", "ids").join(assigned.withColumnRenamed("answers", "classes"), ["_chunk", "_bucket"])

    def score(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        names = _tokens(rows.column("text").to_pylist())[0]
        lengths = np.array([len(x) for x in names])
        distinct, back = np.unique(np.concatenate(names), return_inverse=True)
        member = chunks.read_answers(answers.select(["_bucket", "classes"]).rename_columns(["_bucket", "answers"]),
                                     distinct, buckets, np.uint8)[back]
        counts = chunks.read_answers(answers, distinct, buckets, np.uint64)[back].astype(np.float64)
        first = np.cumsum(lengths) - lengths
        base = np.log10(counts + 1) - np.log10(total + types + 1)
        return pa.table({
            "doc_id": rows.column("doc_id"), "held_out": pa.array(~rows.column("learned").to_numpy()),
            "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
            "train_tokens": np.full(len(lengths), total), "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(model.value.log10(member, counts), first)})

    return texts.cogroup(known.groupBy("_chunk")).applyInArrow(score, RESULT)


def corpus_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents below `root` with a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, ~held_out(F.col("doc_id"), 7))
