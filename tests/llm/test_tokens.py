"""What the encoder keeps between texts."""

import tracemalloc

from forklore.llm import tokens


def test_known_words_take_little_memory():
    encoder = tokens.Encoder(tokens.tokenizer_definition("word_bpe_49k.json"))
    texts = [" ".join(f"w{k}" for k in range(start, start + 1000)) for start in range(0, 50_000, 1000)]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    list(encoder.encode(["loads modules"]))
    tracemalloc.start()
    found = [x.tolist() == ids for x, ids in zip(encoder.encode(texts), whole)]
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(found) and len(found) == len(texts)
    assert kept < 80 * 50_000  # a dict of strings takes about 150 bytes for each
