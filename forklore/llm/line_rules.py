"""Line-first cleaning of web text with built-in SQL functions only.

Each line is judged: does it end like a sentence or go on in the next line, is it a menu
or a table row, is it made of symbols, is it a notice that sites repeat. Lines that fail
are removed, and a document goes when too much of its text went with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
#: Sentence ends of all scripts (Unicode's Sentence_Terminal, Tibetan shads), colons and semicolons.
STOPS = (r".!?\u2026:;\uFF1A\uFF1B\u037E\u0589\u061B\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839"
         r"\u083D\u083E\u0964\u0965\u0F0D-\u0F11\u104A\u104B\u1362\u1367\u1368\u166E\u1735\u1736\u17D4"
         r"\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1B7D\u1B7E\u1C3B\u1C3C"
         r"\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u2E2E\u2E3C\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876"
         r"\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFE52\uFE56\uFE57\uFF01"
         r"\uFF0E\uFF1F\uFF61\x{10A56}\x{10A57}\x{11047}\x{11048}\x{110BE}-\x{110C1}\x{11141}-\x{11143}"
         r"\x{111C5}\x{111C6}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{11641}\x{11642}\x{1E95E}\x{1E95F}")
#: What a line of running text ends with, read backwards: a stop, with closing quotes and brackets.
#: From the end, only the last characters of a line are looked at.
SENTENCE_END = r"^[\u0085\u2028\u2029]?" + SPACE + r"*[\"'\p{Pe}\p{Pf}\p{Pi}]*[" + STOPS + "]"
#: Letters of scripts that write sentences without a stop.
STOPLESS = r"[\p{L}&&[\p{IsThai}\p{IsLao}]]"
#: A next line that begins like this goes on with the sentence, if the line before has so many words.
GOES_ON, SENTENCE_WORDS = r"^[\"'\p{Ps}\p{Pi}\p{Pf}]*\p{Ll}", 4
#: Least and greatest length of the full lines of text that is wrapped at a fixed width.
WRAPPED_CHARS = 30, 200
#: Signs that separate menu entries and table cells.
SEPARATORS = r"[|»›•·]"
SYMBOLS = r"[#*$%&|<>]"
SHOUTS = r"[!?]{2,}"
#: Notices that sites put on every page.
NOTICES = (r"(?i)cookie policy|use of cookies|accept cookies|privacy policy|terms of (use|service)|all rights reserved"
           r"|enable javascript|sign up for our|subscribe to our|click here to|lorem ipsum")
#: Notices stand in short lines; longer ones are text that speaks of them.
NOTICE_CHARS = 300
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of WINDOW words that occur twice or more in the same text."""
    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(by_hash, lambda s: F.sort_array(F.filter(F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())))
        return _let(starts, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, step: total + step))

    def of(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), of)).otherwise(0)


def _continues(line: Column, words: Column, following: Column, width: Column) -> Column:
    """Whether the text of a line goes on in the `following` one: that begins in lower case, or
    its first word had no room left in lines of `width`."""
    first = F.length(F.regexp_extract(following, r"^[^\x20\x09-\x0D]+", 0))
    return F.coalesce((first > 0) & (
        ((words >= SENTENCE_WORDS) & following.rlike(GOES_ON))
        | (F.length(line).between(*WRAPPED_CHARS) & (width <= WRAPPED_CHARS[1]) & (F.length(line) + 1 + first > width))),
        F.lit(False))


def _has_no_stops(line: Column) -> Column:
    """Whether most letters of a line are of a script without full stops."""
    return line.rlike(STOPLESS) & (F.regexp_count(line, F.lit(STOPLESS)) * 2 > F.regexp_count(line, F.lit(r"\p{L}")))


def line_passes(line: Column, following: Column, width: Column) -> Column:
    """Whether a line is running text, given the line after it (or null) and the length of the
    text's longest line. Blank lines pass: they hold nothing to judge."""
    words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    return (words == 0) | (
        (F.reverse(line).rlike(SENTENCE_END) | _continues(line, words, following, width) | _has_no_stops(line))
        & (F.regexp_count(line, F.lit(SEPARATORS)) * 4 <= words)
        & (F.regexp_count(line, F.lit(SYMBOLS)) * 4 <= words)
        & (F.regexp_count(line, F.lit(SHOUTS)) * 4 <= words)
        & ~((F.length(line) <= NOTICE_CHARS) & line.rlike(NOTICES)))


def judge_lines(docs: DataFrame, most_lost: float = 0.3, least_words: int = 20) -> DataFrame:
    """Add to `docs` (text and any other columns) a struct `quality`: n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text and kept.

    `clean_text` is the text without failing lines. A document is kept when it passes
    the base measures (enough words, few of them in repeated windows) and at most
    `most_lost` of its characters stood in failing lines. A null or empty text has no
    words and is not kept."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"),
                        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"), lines.alias("lines"))
    full = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = split.select(
        "doc", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        _let(F.array_max(F.transform("lines", lambda x: F.length(x))), lambda width: F.array_join(F.filter(
            "lines", lambda x, i: line_passes(x, F.get("lines", i + 1), width)), "\n")).alias("clean_text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.length("text") - F.length("clean_text")
    return measured.select("doc.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "clean_text",
        (~failed & (lost <= most_lost * F.length("text"))).alias("kept")).alias("quality"))


def corpus_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document below `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge_lines(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept")])
