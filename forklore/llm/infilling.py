"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and written with marks
so that the middle comes last. Cuts fall between units: code points, or the matches of a
pattern such as words. An indexable skip list finds them. Its lowest lane holds the units,
each higher lane one link for every few of the lane below, and a link knows how many units
and how many code points it passes. Going down from the top lane reaches a unit's place in
the text in a few steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Hundredths of the texts that are rearranged, and of those the ones whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Links of one lane that a link of the next higher lane passes.
STRIDE = 16
#: Characters of text that are rearranged before their rows are handed on.
BLOCK_CHARS = 8_000_000
FILL = T.StructType([
    T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType())])


class SkipList:
    """The units of a text by rank, given how many code points each has."""

    def __init__(self, chars: np.ndarray):
        units = np.ones(len(chars), np.int64)
        self.lanes = [(units, chars)]
        while len(units) > STRIDE:
            every = np.arange(0, len(units), STRIDE)
            units, chars = np.add.reduceat(units, every), np.add.reduceat(chars, every)
            self.lanes.append((units, chars))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank, or in all units if the rank is their number."""
        link = passed = place = 0
        for units, chars in reversed(self.lanes):
            link *= STRIDE
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                place += int(chars[link])
                link += 1
        return place


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit of `text`, matched from left to right. Text between matches
    belongs to the unit before it, and text before the first one to the first. Without a
    pattern every code point is a unit."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text) if m.end() > m.start()]
    if text:
        starts[:1] = [0]
    return np.diff(np.array([*starts, len(text)] if text else [0], np.int64))


def rearrange(text: str, key: str, unit: re.Pattern | None = None) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the new text. The first
    32 digits of the SHA-256 of `key` choose the cuts and the form: `plain` texts stay as they
    are, `psm` puts the suffix after the prefix and `spm` before it. Empty texts and texts
    that hold a mark are plain."""
    drawn = hashlib.sha256(key.encode("utf-8", "surrogatepass")).hexdigest()
    one, two, chance, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    widths = unit_widths(text, unit)
    if not text or chance % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(widths), "plain", None, None, text
    units = SkipList(widths)
    first, last = (units.place(rank) for rank in sorted(x % (len(widths) + 1) for x in (one, two)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < SUFFIX_FIRST:
        return len(widths), "spm", first, last - first, "".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return len(widths), "psm", first, last - first, "".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def restored_text(form: Column, output: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """Add a struct `fill` (n_units, form, prefix_chars, middle_chars, output) to `docs` (doc_id,
    text and any other columns; one named fill is replaced).

    Cuts depend on `seed` and the document's id alone, so repeated rows are cut alike, and a
    missing id counts as an empty one. A null text is an empty one: no units, plain."""
    docs = docs.drop("fill")
    schema = T.StructType([*docs.schema.fields, T.StructField("fill", FILL)])
    at = docs.columns.index("doc_id"), docs.columns.index("text")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(unit) if unit else None
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            start = 0
            sizes = pc.utf8_length(batch.column(at[1])).fill_null(0).to_pylist()
            for block in chunks.blocks_of(sizes, int, BLOCK_CHARS):
                part = batch.slice(start, len(block))
                start += len(block)
                found = [rearrange(text or "", f"{seed}:{'' if doc_id is None else doc_id}", pattern) for doc_id, text in
                         zip(part.column(at[0]).to_pylist(), part.column(at[1]).to_pylist())]
                result = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=FILL.names)
                yield pa.RecordBatch.from_arrays([*part.columns, result], names=schema.names)

    return docs.mapInArrow(fill, schema)


def corpus_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document below `root` at two code points: the sizes of the pieces, and digests
    of the rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(docs).select(
        "doc_id", F.col("fill.n_units").alias("n"), "fill.form", "fill.prefix_chars", "fill.middle_chars",
        digest(F.col("fill.output")).alias("output_sha256"),
        digest(restored_text(F.col("fill.form"), F.col("fill.output"))).alias("restored_sha256"))
