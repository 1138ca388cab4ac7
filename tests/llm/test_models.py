"""Language identification and the class model, by held-out accuracy and direct formulas."""

import math
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from odd_documents import odd_documents
from pyspark.sql import functions as F

from forklore.llm import class_lm, language_id


def made_up_languages(spark, n=120):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "tion", "qu"]}
    rows = [(k, " ".join("".join(rng.choices(sounds[x], k=3)) for _ in range(12)), x)
            for k in range(n) for x in [rng.choice(list(sounds))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages_are_recognised(spark):
    docs = made_up_languages(spark)
    unseen = language_id.held_out(F.col("doc_id"), 4)
    found = language_id.identify(docs.where(unseen), language_id.train(docs.where(~unseen))).collect()
    assert found and all(r["language"]["lang_pred"] == r["lang"] and 0 <= r["language"]["score"] <= 1 for r in found)


def test_texts_without_letters_or_a_model_are_undetermined(spark):
    model = language_id.train(made_up_languages(spark))
    found = {r["text"]: r["language"]["lang_pred"] for r in language_id.identify(odd_documents(spark), model).collect()}
    assert found[None] == found[""] == found["  \n\t "] == "und" != found["word"]
    assert language_id.train(odd_documents(spark, [])) is None
    assert {r["language"]["lang_pred"] for r in language_id.identify(odd_documents(spark), None).collect()} == {"und"}


def test_code_lengths_do_not_depend_on_the_direct_table(spark, monkeypatch):
    texts = {"a": [b"kalo milo kalo"], "b": [b"schung er schung"]}
    direct = language_id.LanguageModel(texts).code_lengths([b"kalo schu", b"zz", b""])
    monkeypatch.setattr(language_id, "MOST_PAIRS", 2)
    searched = language_id.LanguageModel(texts).code_lengths([b"kalo schu", b"zz", b""])
    assert abs(direct - searched).max() < 1e-3 and (direct[2] == 0).all()


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["½ ²", "①", "12_3", "½ kalo", "日"])], "doc_id long, text string")
    found = {r["text"]: r["language"]["lang_pred"] for r in language_id.identify(docs, language_id.train(made_up_languages(spark))).collect()}
    assert [t for t, lang in found.items() if lang == "und"] == ["½ ²", "①", "12_3"]


def test_a_language_with_long_texts_only_is_learned(spark):
    long = "zu wyx vyz " * 3000
    docs = made_up_languages(spark).union(spark.createDataFrame([(1000, long, "dd"), (1001, long * 500, "dd")], "doc_id long, text string, lang string"))
    model = language_id.train(docs)
    assert model.languages == ["aa", "bb", "cc", "dd"] and next(model.predict(["vyz zu wyx"]))[0] == "dd"


def test_code_lengths_equal_a_plain_model():
    texts = {"a": [b"kalo milo kalo", b"lo"], "b": [b"schung er schung"]}
    asked = [b"kalo schu", b"zz", b"er er"]
    expected = []
    for text in asked:
        expected.append([])
        for learned in texts.values():
            seen = defaultdict(Counter)
            for x in [b"\n\n\n" + x for x in learned]:
                for k in range(3, len(x)):
                    for order in range(4):
                        seen[x[k - order:k]][x[k]] += 1
            bits, x = 0, b"\n\n\n" + text
            for k in range(3, len(x)):
                for context in [seen.get(x[k - order:k]) for order in (3, 2, 1, 0)]:
                    if context:
                        size = sum(context.values()) + len(context)
                        bits -= math.log2((context[x[k]] or len(context)) / size)
                        if context[x[k]]:
                            break
                else:
                    bits += 8
            expected[-1].append(bits)
    assert abs(language_id.LanguageModel(texts).code_lengths(asked) - expected).max() < 1e-3


WITHOUT_PACKAGE = """
import sys
sys.path[:0] = sys.argv[1:3]  # for this process only; workers do not see it
from odd_documents import odd_documents
from pyspark.sql import functions as F
from forklore.llm import class_lm, language_id
from forklore.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
def visible(rows):
    import importlib.util
    return iter([importlib.util.find_spec("forklore") is not None])
assert spark.sparkContext.parallelize([0], 1).mapPartitions(visible).collect() == [False]
docs = odd_documents(spark)
assert language_id.identify(docs, language_id.train(docs)).where("language.lang_pred = 'en'").count() > 30
assert class_lm.score_texts(docs, F.lit(True), frequent=5, classes=4).count() == docs.count()
"""


def test_models_reach_workers_that_lack_the_package(tmp_path):
    here = os.path.dirname(os.path.abspath(__file__))
    (tmp_path / "job.py").write_text(WITHOUT_PACKAGE)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "job.py", os.path.dirname(os.path.dirname(here)), here], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]


def test_class_scores_and_their_counts(spark):
    docs = odd_documents(spark)
    learned = F.col("doc_id") % 3 != 0
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(w for d, words in rows if d is not None and d % 3 for w in words)
    total, types = sum(counts.values()), len(counts)
    expected = [(d, len(w), sum(counts[x] > 0 for x in w), total,
                 round(sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in w), 6)) for d, w in rows]
    found = class_lm.score_texts(docs, learned, frequent=5, classes=4).collect()
    assert sorted([(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found],
                  key=str) == sorted(expected, key=str)
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_without_training_texts_scores_are_finite(spark):
    found = class_lm.score_texts(odd_documents(spark), F.lit(False), frequent=5, classes=4).collect()
    assert found and all(math.isfinite(r["score"]) and r["n_known"] == 0 and r["held_out"] for r in found)


def test_sweeps_leave_one_table_of_classes(spark):
    from forklore import session
    before = set(session._WRITTEN)
    class_lm.score_texts(odd_documents(spark), F.lit(True), frequent=5, classes=4).collect()
    left = [path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in set(session._WRITTEN) - before]
    assert left.count("class-neighbours") == 0 and left.count("word-classes") <= 2


def test_sweeps_keep_short_ids_of_words(spark):
    # 64-bit names alone would take 8 bytes for each distinct word, in every sweep again.
    from forklore import session
    before = set(session._WRITTEN)
    docs = spark.createDataFrame([(n, " ".join(f"w{n}x{i}" for i in range(500))) for n in range(40)], "doc_id long, text string")
    class_lm.score_texts(docs, F.lit(True), frequent=5, classes=4).collect()
    places = next(Path(x) for x in set(session._WRITTEN) - before if "/word-places-" in x)
    assert 0 < sum(x.stat().st_size for x in places.glob("*.parquet")) < 8 * 40 * 500


def test_class_probabilities_sum_to_one():
    import numpy as np
    units = class_lm.Units(np.array([5, 9], np.uint64))
    pairs = np.zeros((units.size, units.size), np.int64)
    pairs[0, 1], pairs[1, 2], pairs[2, 0], pairs[0, 100], pairs[100, 0] = 3, 2, 2, 4, 4
    model = class_lm.ClassModel(units, pairs, 4)
    assert np.allclose((10 ** model.moves).sum(1), 1)


def test_rare_words_with_one_ending_move_by_themselves(spark):
    # Made-up words that all end alike; "a" words stand only after "ka", "b" words only after "lo".
    texts = [" ".join(f"ka fa lo go ka a{k + j}x lo b{k + j}x" for j in range(5)) for k in range(60)]
    right, wrong = "ka a30x lo b30x", "ka b30x lo a30x"
    docs = spark.createDataFrame(list(enumerate([*texts, right, wrong])), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in class_lm.score_texts(docs, F.col("doc_id") < 60, frequent=4, classes=5).collect()}
    assert scores[60] > scores[61] + 1


def test_token_places_compress():
    places = np.random.default_rng(0).integers(0, 2 ** 16, 100_000)
    stored = class_lm._in_planes(places)
    assert (class_lm._from_planes(stored) == places).all() and not len(class_lm._from_planes(b""))
    assert len(pa.compress(stored, "lz4", asbytes=True)) < 0.55 * 4 * len(places)
    assert len(pa.compress(places.astype("<u4").tobytes(), "lz4", asbytes=True)) > 0.7 * 4 * len(places)
