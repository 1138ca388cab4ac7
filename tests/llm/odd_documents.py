"""Small made-up documents with the odd cases that every corpus operator must take."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    # Names that operators use for their own columns.
    T.StructField("n_words", T.StringType()), T.StructField("set_id", T.StringType())])


def odd_texts(seed=1, n=40):
    """Random texts that share passages, with null, empty, blank, periodic, accented and long ones."""
    rng = random.Random(seed)
    words = ["na", "ko", "Été", "run", "lo.", "日本", "a", "bé"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(6)]
    texts = [" ".join(rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=6))]) for _ in range(rng.randint(1, 6)))
             for _ in range(n)]
    return [*texts, texts[0], texts[1], None, "", "  \n\t ", "word", "ab " * 90, "\n".join(passages), "x" * 300,
            " ".join(rng.choices(words, k=3000))]


def odd_documents(spark, texts=None):
    texts = odd_texts() if texts is None else texts
    rows = [(k, t, "en", "other", None) for k, t in enumerate(texts)]
    if rows:
        rows += [rows[0], rows[0], (None, rows[1][1], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
