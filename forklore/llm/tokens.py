"""Encode whole texts with a tokenizer file, spending the tokenizer's time only
on word forms not seen before.

Both supported kinds of vocabulary split a text at white space before merging
pieces, so the ids of a text are the ids of its words in a row. Words repeat,
and looking one up is far cheaper than encoding it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)

#: White space that joins up in the tokenizers' own patterns, and the mark put before a
#: word that follows no blank, such as a text's first. Texts that have any are encoded in one piece.
JOINED = ("  ", "\n\n", "\n ", " \n")
OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
FIRST = "\x02"
#: The tokenizers always part letters from a full stop or comma, so these become words of
#: their own, without a blank before them, and `word,` needs no ids besides those of `word`.
STOP_AFTER_LETTER = "([a-zA-Z])([.,]) ", rf"\1 {FIRST}\2 "
#: Word forms and ids kept at most. A worker keeps them after a task, beside whatever it does next,
#: so words are known by 64-bit hashes, which take a tenth of the memory of their strings.
CACHE_SIZE, KEPT_IDS = 1_000_000, 16_000_000
#: Characters of text that are looked up together, which bounds memory.
BLOCK_CHARS = 2_000_000
#: Words that the tokenizer encodes together. It takes about a kilobyte for each until its ids are read.
LEARNED_AT_ONCE = 5_000


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file below `folder`, by default TOKENIZER_DIR.
    Jobs send this text to the executors, which need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """`encode(texts)` gives the tokenizer's own ids for each text, without special
    tokens; their strings in a text count as ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.int64)  # sorted
        self.place = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, "<u4")

    def _find(self, names: np.ndarray) -> np.ndarray:
        """The places of words in `starts`, -1 for unknown ones."""
        if not len(self.known):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.known, names), len(self.known) - 1)
        return np.where(self.known[at] == names, self.place[at], -1)

    def _learn(self, words: list[str], names: np.ndarray) -> None:
        # A word has the blank before it, unless it is marked or begins a line.
        forms = [w[1:] if w[0:1] == FIRST else w if w[0:1] == "\n" else " " + w for w in words]
        ids, sizes = [self.ids], []
        for k in range(0, len(forms), LEARNED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(forms[k:k + LEARNED_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), "<u4", sum(map(len, found))))
        ends = np.cumsum(sizes, dtype=np.int64) + self.starts[-1]
        order = np.argsort(names)
        at = np.searchsorted(self.known, names[order])
        self.known = np.insert(self.known, at, names[order])
        self.place = np.insert(self.place, at, order + len(self.starts) - 1)
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate(ids)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS:
                yield from self._block(block)
                block, chars = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole = [any(x in t for x in (FIRST, *JOINED, *OTHER_SPACE)) or t[:1].isspace() or t[-1:].isspace()
                 for t in texts]
        # Split into words and number them in Arrow; only distinct words become Python strings.
        marked = pa.array([FIRST if w else FIRST + t for t, w in zip(texts, whole)], pa.large_string())
        spaced = pc.replace_substring_regex(pc.replace_substring(marked, "\n", " \n"), *STOP_AFTER_LETTER)
        words = pc.split_pattern(spaced, " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHE_SIZE or len(self.ids) > KEPT_IDS:
            self._forget()
        names = np.fromiter(map(hash, distinct), np.int64, len(distinct))
        new = np.flatnonzero(self._find(names) < 0)
        if len(new):
            self._learn([distinct[i] for i in new], names[new])
        at = self._find(names)[coded.indices.to_numpy()]
        begin, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        edges = before[words.offsets.to_numpy()]
        for text, one, start, end in zip(texts, whole, edges, edges[1:]):
            yield self._whole(text) if one else ids[start:end]


def shared_encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that its known words outlive a task.
    It hangs on the tokenizers module, the one place that a worker keeps."""
    import tokenizers
    kept = getattr(tokenizers, "_kept_encoders", {})
    tokenizers._kept_encoders = kept
    key = zlib.crc32(definition.encode()), len(definition)
    if key not in kept:
        kept[key] = Encoder(definition)
    return kept[key]


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
