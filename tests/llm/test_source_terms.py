"""Differences between sources against plain counting."""

import re
from collections import Counter, defaultdict

from odd_documents import odd_texts

from forklore.llm import source_terms

WORDS = ["Etwas", "words", "of", "exactly16letters", "exactlyeight", "eightlet", "über", "ǅ", "日本語の長い言葉です", "a" * 17, "a" * 40, "b" * 300, "A", "x"]


def documents(spark):
    import random
    rng = random.Random(4)
    texts = [*odd_texts(), *[" ".join(rng.choices(WORDS, k=rng.randint(0, 30))) + ". 12-" for _ in range(120)], "Z" * 70_000]
    rows = [(t, rng.choice(["en", "de", "", None]), rng.choice(["a", "b", "ü", None]), "x") for t in texts]
    rows += [rows[0], rows[0], ("12", "fr", "a", None), (None, "fr", "b", None), ("only here", "nn", "a", None)]
    return spark.createDataFrame(rows, "text string, lang string, source string, n string"), rows


def expected(rows, least, most):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        gain = lambda a, b: (a - b) ** 2 // b
        for s, c in groups.items():
            pairs = [(o, sum(gain(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, gain(p[s][t], q[t])) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


def test_differences_equal_plain_counts(spark, monkeypatch):
    docs, rows = documents(spark)
    for block in (8_000_000, 300):
        monkeypatch.setattr(source_terms, "BLOCK_CHARS", block)
        found = [tuple(r) for r in source_terms.divergence(docs, 3, 6).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows, 3, 6)


def test_no_documents(spark):
    assert source_terms.divergence(documents(spark)[0].limit(0)).count() == 0
