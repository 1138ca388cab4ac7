"""Prepare a text corpus for training: clean it, remove duplicates and benchmark text,
and pack what is left into training sequences.

Each stage takes (spark, docs, folder of input tables) and returns a DataFrame. `run` writes
each result as a table before the next stage reads it. A null text counts as an empty one
in every stage; an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklore.llm import decontamination, line_rules, packing, repeated_passages, shingle_join, tokens
from forklore.session import stored_table

#: Near duplicates share this many hundredths of their shingles of so many words.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def _in_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a struct `row` of all columns but the text, so that no column of `docs`
    clashes with those that the operators add."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _out_of_rows(found: DataFrame, columns: list[str], text: str | None = None) -> DataFrame:
    """`columns` as they were, or with a new `text` and its length as n_chars."""
    changed = {"text": F.col(text or "text")}
    if text:
        changed["n_chars"] = F.length(text).cast("long")
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that are no running text, and documents that fail the quality rules."""
    judged = line_rules.judge_lines(_in_rows(docs)).where("quality.kept")
    return _out_of_rows(judged, docs.columns, "quality.clean_text")


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Documents are told apart by id and
    text together, so repeated rows leave one and clashing or missing ids lose none."""
    keyed = _in_rows(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    groups = shingle_join.link_similar(keyed.select(F.col("key").alias("doc_id"), "text"), SHINGLE_WORDS, SIMILAR_PERCENT)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return _out_of_rows(keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "doc_id", "text"]), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that occur more than once, and documents of which nothing is left."""
    found = repeated_passages.remove_repeated_passages(_in_rows(docs))
    return _out_of_rows(found.where("passages.n_words > passages.n_removed"), docs.columns, "text")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that hold text of the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.find_benchmark_text(_in_rows(docs), benchmark)
    return _out_of_rows(found.where(F.size("leaks.hits") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and give each piece, with its token ids, its place in a training sequence."""
    return packing.pack_documents(docs, tokens.tokenizer_definition("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("clean lines", clean_lines),
    ("drop similar documents", drop_similar),
    ("drop repeated passages", drop_repeated_passages),
    ("drop benchmark text", drop_benchmark_text),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents below `root` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
