"""Words of many texts at once, as 64-bit hashes in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brigade.llm.arrays import mix, random_table

MULTIPLIER = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """``hashes``, one per word, and for text ``i`` the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random value for each, alike for both cases of A to Z."""
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    inside = (byte >= 128) | ((lower >= 97) & (lower <= 122)) | ((byte >= 48) & (byte <= 57))
    return inside, random_table(256, 7)[lower]


INSIDE, VALUE = _tables()


def powers(n: int, base: int = MULTIPLIER) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word: a run of ASCII letters and digits and of non-ASCII characters, A to Z lower-cased."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = INSIDE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    kept = np.flatnonzero(inside)
    at = np.searchsorted(kept, starts) if len(starts) < 16 else np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(at, len(kept)))
    place = np.arange(len(kept)) - np.repeat(at, lengths)
    parts = VALUE[data[kept]] * powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(parts, at)), first)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for j in range(n):
        out = out * np.uint64(MULTIPLIER) + words[j:j + size]
    return mix(out)
