"""Audit how the wording of a corpus differs between its sources.

Terms are counted for each language and source. A term of up to 8 bytes is packed into one
64-bit word and one of up to 16 bytes into two; packed terms are sorted digit by digit and
counted by runs of equal words. Longer terms are sorted as bytes, in buckets of similar
length. Only these counts are shuffled. From them come the distance between any two
sources of a language and the terms that a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks
from forklore.session import stored_table

ship_by_value(__name__)

#: Documents of a language that a term must occur in, and terms listed for each source.
LEAST_DOCS, MOST_TERMS = 3, 200
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Characters of text whose terms are sorted together.
BLOCK_CHARS = 8_000_000
GROUP = ["lang", "source"]
#: A byte's lower-case form where it belongs to a term, else 0: letters A to Z, and every byte of other characters.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
#: What is left of a big-endian word after so many bytes of a term.
KEPT = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)


def radix_order(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """`order` sorted by `words`, the first one counting most; equal entries keep their order.
    Each pass sorts by 16 bits, for which numpy has a radix sort."""
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray], doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of equal `keys` and group, given entries in that order with documents ascending: where
    each begins, its length, and its number of documents."""
    new = np.ones(len(doc), bool)
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(np.append(first, len(doc))), np.add.reduceat(new.astype(np.int64), first)


def count_terms(texts: list[str | None], groups: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of `texts`, whose `groups` ascend, in several parts: each term with its group, how
    often it occurs there, and in how many texts."""
    coded = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = LOWER[np.frombuffer(b" ".join([b"", *coded, b" " * 16]), np.uint8)]
    inside = data > 0
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, size = turns[::2], turns[1::2] - turns[::2]
    doc = np.searchsorted(np.cumsum([len(x) + 1 for x in coded]), start)
    # The eight bytes from any place on, read as one number.
    word = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    for words in (1, 2):
        chosen = np.flatnonzero((size > 8 * words - 8) & (size <= 8 * words))
        keys = [word[start[chosen] + 8 * k].astype(np.uint64) for k in range(words)]
        keys[-1] &= KEPT[size[chosen] - 8 * (words - 1)]
        order = radix_order(keys, np.arange(len(chosen)))
        keys, own = [k[order] for k in keys], doc[chosen[order]]
        if len(own):
            first, n, docs = _runs(keys, own, groups[own])
            packed = np.stack([k[first] for k in keys], 1).astype(">u8").view(f"S{8 * words}").ravel()
            yield packed.tolist(), groups[own[first]], n, docs
    wide = np.flatnonzero(size > 16)
    bucket = np.frexp(size[wide])[1]  # lengths up to the same power of two
    for b in np.unique(bucket):
        chosen = wide[bucket == b]
        terms = np.array([data[a:a + n].tobytes() for a, n in zip(start[chosen], size[chosen])])
        order = np.argsort(terms, kind="stable")
        terms, own = terms[order], doc[chosen[order]]
        first, n, docs = _runs([terms], own, groups[own])
        yield terms[first].tolist(), groups[own[first]], n, docs


def source_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each group of `docs` (text, lang, source; other columns are
    ignored), and in how many of its documents: lang, source, term, n, docs. Every group has
    a row for the term '' too, with zeros. Nulls count as ''; repeated rows as documents
    of their own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([(c, "ascending") for c in GROUP])
            rows = list(zip(*(table.column(c).to_pylist() for c in ("text", *GROUP))))
            for block in chunks.blocks_of(rows, lambda r: len(r[0]), BLOCK_CHARS):
                names = sorted({r[1:] for r in block})
                place = {name: k for k, name in enumerate(names)}
                empty = np.zeros(len(names), np.int64)
                for terms, group, n, in_docs in [([b""] * len(names), np.arange(len(names)), empty, empty),
                                                 *count_terms([r[0] for r in block], np.array([place[r[1:]] for r in block]))]:
                    lang, source = (pa.array([x[k] for x in names]).take(pa.array(group)) for k in (0, 1))
                    yield pa.RecordBatch.from_arrays([lang, source, pa.array(terms, pa.binary()).cast(pa.string()),
                                                      pa.array(n), pa.array(in_docs)], names=[*GROUP, "term", "n", "docs"])

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all `total` occurrences, in parts of SCALE, from 1."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", (wide(n) + 1) * F.lit(SCALE).cast("decimal(10,0)"), wide(total) + wide(terms)) + 1


def _distances(shares: DataFrame) -> DataFrame:
    """Sums of (p - q)^2 / q over the terms of each language, for any two of its sources, from
    rows of lang and the term's `shares` by source. A task keeps one square table a language."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                rows = batch.column("shares").filter(pa.array(langs == lang))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                table = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
                for k in range(p.shape[1]):
                    away = p[:, k, None] - p
                    table[k] += (away * away // p).sum(0)
        for lang, table in sums.items():
            at = np.indices(table.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * table.size, pa.string()), pa.array(at[0]), pa.array(at[1]),
                                              pa.array(table.ravel())], names=["lang", "one", "other", "value"])

    return (shares.mapInArrow(add, "lang string, one long, other long, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Compare the sources of each language of `docs` (text, lang, source): lang, source, part,
    item, value, rank.

    Terms count that occur in at least `least_docs` documents of the language. With p and q
    the smoothed shares of a term, part `pair` has for each other source the sum of
    (p - q)^2 / q over all terms, q being the other's. Part `term` has up to `most_terms` terms
    that the source uses more than its language, by (p - q)^2 / q, q being the language's.
    Ties go by item. Nulls count as ''. A language without terms has distances of 0."""
    counts = stored_table(source_terms(docs), "source-terms")
    kept = stored_table(
        counts.where("term != ''").groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("n"))
        .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    used = kept.select("lang", F.explode("n").alias("source", "n")).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    entry = F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))
    # One row for each language, as long as its list of sources.
    langs = (counts.where("term = ''").select(*GROUP).join(used, GROUP, "left").groupBy("lang")
             .agg(F.array_sort(F.collect_list(entry)).alias("sources"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left"))
    langs = stored_table(langs, "languages")

    placed = kept.join(langs, "lang")
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("n", s["source"]), F.lit(0)), s["total"], F.col("terms")))
    name = lambda k: F.col("sources")[F.col(k).cast("int")]["source"]
    groups = langs.select("lang", "sources", F.posexplode("sources").alias("one", "_"))
    pairs = (groups.select("lang", "sources", "one", F.posexplode("sources").alias("other", "_")).where("one != other")
             .join(_distances(placed.select("lang", shares.alias("shares"))), ["lang", "one", "other"], "left")
             .select("lang", name("one").alias("source"), F.lit("pair").alias("part"), name("other").alias("item"),
                     F.coalesce("value", F.lit(0)).cast("long").alias("value")))

    by_source = F.map_from_entries("sources")
    p, q = F.col("p"), F.col("q")
    terms = (placed.select("lang", "term", "terms", by_source.alias("totals"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
                           F.explode("n").alias("source", "n"))
             .withColumn("p", _share(F.col("n"), F.try_element_at("totals", "source"), F.col("terms")))
             .where((F.col("n") > 0) & (p > q))
             .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value")))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms)))


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents below `root`."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
