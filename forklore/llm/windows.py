"""Names for all strings of one length in a text, and runs of windows that share an anchor.

A name is built by doubling: the name of 2n symbols comes from the names of its two
halves, n apart. Every window of `size` symbols has an anchor, the string of
`anchor` symbols in it whose name is smallest. Neighbouring windows mostly share it,
and equal windows have equal anchors at equal distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)

_RANDOM = np.random.default_rng(20240607)
#: A pair of odd factors for each doubling step, and a random number for each byte value.
FACTORS = _RANDOM.integers(0, 2**63, (32, 2), np.uint64) * np.uint64(2) + np.uint64(1)
BYTES = _RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Symbols handled at once; positions within a block take the low bits of a packed number.
BLOCK, POSITION_BITS = 1 << 16, 18


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Names:
    """Names of the strings in `symbols` (random 64-bit numbers for bytes or words)."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.levels = [symbols]
        while 2 << len(self.levels) - 1 <= longest and len(self.levels[-1]) > 1 << len(self.levels) - 1:
            step, names = 1 << len(self.levels) - 1, self.levels[-1]
            a, b = FACTORS[len(self.levels)]
            self.levels.append(names[:-step] * a + names[step:] * b)

    def of(self, size: int, at: np.ndarray | None = None) -> np.ndarray:
        """Names of all strings of `size` symbols, or of those that begin `at` some positions."""
        level = size.bit_length() - 1
        names, step = self.levels[level], size - (1 << level)
        if not step:
            return mix(names if at is None else names[at])
        if at is None:
            return mix(names[:len(names) - step] * FACTORS[0, 0] + names[step:] * FACTORS[0, 1])
        return mix(names[at] * FACTORS[0, 0] + names[at + step] * FACTORS[0, 1])


@dataclass
class Runs:
    """Consecutive windows with one anchor: document, first window, number of windows, name of
    the anchor, and a name of the whole string that the windows cover."""
    doc: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> "Runs":
        return Runs(*(x[chosen] for x in vars(self).values()))


def _block_runs(symbols: np.ndarray, lengths: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(index of the part, first, count, anchor, whole) over parts joined into `symbols`."""
    names = Names(symbols, size)
    small = names.of(anchor)
    low = (small >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(small), dtype=np.uint64)
    span, step = size - anchor + 1, 1
    while 2 * step <= span:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if step < span:
        low = np.minimum(low[:step - span], low[span - step:])
    ends = np.cumsum(lengths)
    windows = np.maximum(lengths - size + 1, 0)
    part = np.repeat(np.arange(len(lengths)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (ends - lengths)[part] + offset
    at = (low[start] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (part[1:] != part[:-1])))
    count = np.diff(np.append(first, len(start)))
    whole = mix(names.of(size, start[first]) * FACTORS[1, 0] + names.of(size, start[first + count - 1])
                + count.astype(np.uint64))
    return part[first], offset[first], count, small[at[first]], whole


def runs_of(texts: list[np.ndarray], size: int, anchor: int) -> Runs:
    """Runs of all windows of `size` symbols in each text. Long texts are cut into parts that
    overlap by all but one symbol of a window, so no window is lost or seen twice."""
    found: list[tuple] = []
    parts: list[tuple[int, int, np.ndarray]] = []
    total = 0

    def flush() -> None:
        nonlocal parts, total
        if parts:
            part, first, count, core, whole = _block_runs(
                np.concatenate([x for _, _, x in parts]), np.array([len(x) for _, _, x in parts]), size, anchor)
            found.append((np.array([d for d, _, _ in parts])[part], first + np.array([o for _, o, _ in parts])[part],
                          count, core, whole))
        parts, total = [], 0

    for doc, text in enumerate(texts):
        for offset in range(0, len(text) - size + 1, BLOCK):
            parts.append((doc, offset, text[offset:offset + BLOCK + size - 1]))
            total += len(parts[-1][2])
            if total >= BLOCK:
                flush()
    flush()
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return Runs(*(np.concatenate([x[k] for x in found]) if found else np.empty(0, kind) for k, kind in enumerate(kinds)))


def covered(starts: np.ndarray, counts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of `length` symbols lie in a window, for `counts` consecutive windows from `starts`."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts + size - 1, -1)
    return np.cumsum(edges[:-1]) > 0
