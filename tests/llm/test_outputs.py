"""Line rules, benchmark search, token files, packing and shards on small made-up documents."""

import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from odd_documents import odd_documents, odd_texts

from forklore.llm import decontamination, line_rules, packing, sharding, token_files, tokens

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the vocabulary files")


def test_line_measures_equal_a_plain_reading(spark):
    docs = odd_documents(spark, [*odd_texts(), "# a | <b>\n* 5%\n" * 3])
    for row in line_rules.judge_lines(docs).collect():
        text, found = row["text"] or "", row["quality"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {j for k, w in enumerate(windows) if counts[w] > 1 for j in range(k, k + 8)}
        assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert found["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found["kept"] and found["base_failed"])


def test_lines_that_are_no_text_are_removed(spark):
    prose = " ".join(f"word{k}" for k in range(40)) + "."
    texts = [f"{prose}\nHome | News | Contact | About", f"{prose}\n{prose[::-1]}", "Home | News\n" * 30]
    found = {r["text"]: r["quality"] for r in line_rules.judge_lines(odd_documents(spark, texts)).collect()}
    assert found[texts[0]]["clean_text"] == prose and found[texts[0]]["kept"]
    assert not found[texts[1]]["kept"] and not found[texts[2]]["kept"]


def test_clean_text_of_any_script_or_width_is_kept(spark):
    # Made-up sentences, repeated with numbers so that no window of words occurs twice.
    lines = lambda sentence: "\n".join(sentence.format(k, k + 50) for k in range(8))
    wrapped = textwrap.fill(" ".join(f"On day {k} Anna and Ben walked {k + 50} miles to Lake {k + 90} and back." for k in range(12)), 60)
    texts = [lines("यह वाक्य {} साफ है और {} शब्द रखता है।"), lines("یہ جملہ {} صاف ہے اور {} الفاظ ہیں۔"), lines("「この 文 {} は {} きれい です。」"),
             lines("ประโยค นี้ {} สะอาด และ มี {} คำ"), wrapped]
    menu = "\n".join(f"Menu entry {k}" for k in range(30))
    found = {r["text"]: r["quality"] for r in line_rules.judge_lines(odd_documents(spark, [*texts, menu])).collect()}
    assert all(found[x]["kept"] and found[x]["clean_text"] == x for x in texts)
    assert not found[menu]["kept"]


@pytest.mark.parametrize("block", [20_000_000, 1])
def test_benchmark_windows_are_found_in_one_pass_or_many(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items = [(1, "na ko run lo a na ko run lo a na"), (2, "Word"), (3, None), (4, "--"), (None, "日本 bé"), (2, "Word")]
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in decontamination.find_benchmark_text(docs, benchmark).collect():
        words, hits, names = split(row["text"]), set(), set()
        for item, text in items:
            own = split(text)
            size = min(10, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                at = [j for j in range(len(words) - size + 1) if words[j:j + size] == own[k:k + size]]
                hits |= {p for j in at for p in range(j, j + size)}
                names |= {str(item)} if at and item else set()
        assert (row["leaks"]["n_words"], row["leaks"]["hits"], row["leaks"]["items"]) == (
            len(words), sorted(hits), sorted(names))


def test_shards_balance_bytes_and_grow_by_moving_slots(spark):
    rows = sharding.shard(odd_documents(spark), 4).collect()
    assert len(rows) == odd_documents(spark).count()
    for k in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert own == list(range(len(own)))
    sizes = spark.range(500).selectExpr("cast(id as int) vslot", "id % 7 n_docs", "100 + id % 13 n_bytes")
    before = sharding.assign_slots(sizes, 4)
    loads = [r[0] for r in before.groupBy("shard").sum("n_bytes").select("sum(n_bytes)").collect()]
    assert max(loads) - min(loads) < 113
    after = {r["vslot"]: r for r in sharding.add_shard(before, 4).collect()}
    moved = [r for r in before.collect() if after[r["vslot"]]["shard"] != r["shard"]]
    assert moved and {after[r["vslot"]]["shard"] for r in moved} == {4} and {r["version"] for r in after.values()} == {2}
    assert sharding.shard(odd_documents(spark, []), 4).count() == 0


def test_shards_have_sizes_and_checksums_of_whole_texts(spark):
    docs = odd_documents(spark)
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    rows = sharding.shard(docs, 4).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter((d, len(t) + 1, zlib.crc32(t)) for d, t in data)


def test_documents_move_only_when_the_stored_map_is_edited(spark, scratch_dir):
    path, docs = f"{scratch_dir}/map", spark.range(3000).selectExpr("id doc_id", "repeat('x', int(id % 50)) text")
    grown = docs.union(spark.range(3000, 4000).selectExpr("id", "repeat('y', 200)"))

    size = {}

    def deal(docs, shards, **options):
        rows = sharding.shard(docs, shards, path, **options).collect()
        for k in range(shards):
            assert sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows)))
        loads = Counter()
        for r in rows:
            loads[r["shard"]] += r["size"]
        size.update((r["doc_id"], r["size"]) for r in rows)
        return {r["doc_id"]: r["shard"] for r in rows}, {r["version"] for r in rows}, max(loads.values()) - min(loads.values())

    first, version, spread = deal(docs, 4)
    assert version == {1} and spread < 300
    later, version, _ = deal(grown, 4)
    assert version == {1} and first.items() <= later.items()
    even, version, spread = deal(grown, 4, balance=True)
    loads = [sum(size[d] for d in later if later[d] == k) for k in range(4)]
    over = sum(max(0, x - sum(loads) / 4) for x in loads)
    assert version == {2} and spread < 1000 and sum(size[d] for d in later if even[d] != later[d]) < over + 4 * 1000
    more, version, spread = deal(grown, 5)
    assert version == {3} and spread < 1000 and {more[d] for d in more if more[d] != even[d]} == {4}
    fewer, version, _ = deal(grown, 3)
    assert version == {4} and set(fewer.values()) == {0, 1, 2}


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_own(name):
    encoder = tokens.Encoder(tokens.tokenizer_definition(name))
    texts = ["a  b\n\n c\t d ", " x", "\n", "don't  stop\r\n", "é 日本  x \n y", "<|endoftext|> a", "!! ?\n?", "", None, "z" * 99 + " y",
             "one two\nthree two", "\x02a b", "a \x02a"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@needs_tokenizers
def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    definition, docs = tokens.tokenizer_definition("byte_bpe_50k.json"), odd_documents(spark)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", definition)
    rows = sorted(token_files.read_token_index(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r["start"])
    encoder = tokens.Encoder(definition)
    expected = Counter((r["doc_id"], tokens.crc32_of(np.append(ids, np.uint32(0))))
                       for r in docs.collect() for ids in encoder.encode([r["text"]]))
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in rows) == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in rows if r["doc_id"]] == sorted(r["doc_id"] for r in rows if r["doc_id"])


@needs_tokenizers
@pytest.mark.parametrize("score", ["dot", "norm"])
def test_sequences_keep_every_capacity(spark, score):
    capacity = packing.Capacity(tokens=64, documents=5, attention=64 * 50)
    pieces = packing.token_pieces(odd_documents(spark), tokens.tokenizer_definition("word_bpe_49k.json"), 50).cache()
    rows = packing.pack(pieces, capacity, score).collect()
    assert len(rows) == pieces.count()
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 64 and len(own) <= 5 and sum(n * n for _, n in own) <= 64 * 50
