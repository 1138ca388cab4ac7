"""Words between ASCII white space, and a 64-bit name for each."""

from __future__ import annotations

import numpy as np

from forklore.functions.shipping import ship_by_value
from forklore.llm import chunks, windows

ship_by_value(__name__)

_PLACES = np.random.default_rng(7).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCK = 1 << 18


def _block_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and last bytes of all words, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = ~_SPACE[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    letters = np.flatnonzero(inside)
    place = letters - np.repeat(starts, ends - starts)
    factor = _PLACES[place & 63]
    far = np.flatnonzero(place > 63)
    factor[far] = windows.mix(place[far].astype(np.uint64)) * np.uint64(2) + np.uint64(1)
    value = windows.BYTES[data[letters]] * factor
    lengths = ends - starts
    names = np.add.reduceat(value, np.cumsum(lengths) - lengths) if len(starts) else np.empty(0, np.uint64)
    text_ends = np.cumsum([len(x) + 1 for x in texts]) + 1
    return windows.mix(names + lengths.astype(np.uint64)), data[ends - 1], np.diff(np.append(0, np.searchsorted(starts, text_ends)))


def named_words(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each UTF-8 text the names of its words, which are what bytes.split() gives, and
    the last byte of each word."""
    names, endings = [], []
    for block in chunks.blocks_of(texts, len, BLOCK):
        found, last, counts = _block_names(block)
        edges = np.cumsum(counts)[:-1]
        names += np.split(found, edges)
        endings += np.split(last, edges)
    return names, endings


def word_names(texts: list[bytes]) -> list[np.ndarray]:
    return named_words(texts)[0]
