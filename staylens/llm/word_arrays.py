"""Words of a text as NumPy arrays: where they lie and 64-bit hashes of them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. UTF-8 keeps these bytes out of longer characters,
so the work is done on bytes, without a Python object for each word.
"""

from __future__ import annotations

import numpy as np

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes with A-Z lower-cased.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text asked for."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            size = 1 << max(16, length.bit_length())
            steps = np.full((2, size), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            cls.up, cls.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return cls.up[:length], cls.down[:length]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes: a polynomial read off running sums, then mixed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:-1])])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; none if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total += words[at:at + count] * _CODES[at]
    return mix(total)


def repeated_positions(words: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that the text holds twice or more."""
    windows = window_hashes(words, size)
    covered = np.zeros(len(words), bool)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.zeros(len(windows), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        for at in range(size):
            covered[at:at + len(windows)] |= again
    return covered
