"""Hashes of words and word shingles, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b" \t\n\x0b\x0c\r"


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(hash, byte offset) of each word; A-Z counts as a-z, words end at ASCII white space."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    values = _VALUES[data]
    solid = values != 0
    starts = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    n = len(data)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
    return mix(np.add.reduceat(values * up[:n], starts) * down[starts]), starts


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; a shorter text is one shingle, an empty one none."""
    width = min(width, len(words))
    if not width:
        return words
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mix(out)
