"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last eight bytes ends a piece wherever it falls under
a threshold. Each piece gives a short hash, and the hashes in order form the
signature, so an edit changes only the signature's part around it. The
threshold halves from scale to scale; a text uses the scale that gives about
``PIECES`` pieces and also keeps the signature of the next one, so texts of
somewhat different length can still be compared.

``scale:signature:signature of the next scale`` is the fingerprint. Likeness
is one less the edit distance (insertions and deletions) as a share of both
signatures' length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.arrays import random_table

PIECES = 64
MOST_PIECES = 128
FINEST = 2
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
PAIRS = [a + b for a in ALPHABET for b in ALPHABET]
ROLL = (random_table(256, 5) >> np.uint64(32)).astype(np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At every byte, a hash of the eight bytes that end there."""
    h = ROLL[data]
    for step in (1, 2, 4):
        h[step:] = h[step:] * np.uint32(1) + h[:-step] * np.uint32(pow(0x01000193, step, 1 << 32))
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def _signature(raw: bytes, cuts: np.ndarray) -> str:
    edges = [0, *cuts.tolist()]
    if edges[-1] != len(raw):
        edges.append(len(raw))
    digest = xxhash.xxh3_64_intdigest
    return "".join([PAIRS[digest(raw[a:b]) & 4095] for a, b in zip(edges, edges[1:])])


def fingerprint_of(text: str) -> str:
    """The fingerprint of one text; that of the empty text is ``0::``."""
    raw = text.encode()
    if not raw:
        return "0::"
    rolled = rolling_hash(np.frombuffer(raw, np.uint8))
    scale = max(FINEST, (len(raw) // PIECES).bit_length())
    cuts = np.flatnonzero(rolled < 1 << (32 - scale)) + 1
    while len(cuts) > MOST_PIECES and scale < 32:
        scale += 1
        cuts = cuts[rolled[cuts - 1] < 1 << (32 - scale)]
    coarser = cuts[rolled[cuts - 1] < 1 << max(0, 31 - scale)]
    return f"{scale}:{_signature(raw, cuts)}:{_signature(raw, coarser)}"


def _common(a: str, b: str) -> int:
    """Length in pieces of the longest common subsequence, one step per piece of ``a``."""
    where: dict[str, int] = {}
    for i in range(0, len(b), 2):
        where[b[i:i + 2]] = where.get(b[i:i + 2], 0) | 1 << (i >> 1)
    full = (1 << (len(b) >> 1)) - 1
    free = full
    for i in range(0, len(a), 2):
        hit = free & where.get(a[i:i + 2], 0)
        free = ((free + hit) | (free - hit)) & full
    return (len(b) >> 1) - free.bit_count()


def likeness_of(a: str | None, b: str | None) -> float | None:
    """From 0 (no piece in common, or scales too far apart) to 1 (equal fingerprints)."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    scale_a, *sides_a = a.split(":")
    scale_b, *sides_b = b.split(":")
    best = 0.0
    for i, x in enumerate(sides_a):
        for j, y in enumerate(sides_b):
            if x and y and int(scale_a) + i == int(scale_b) + j:
                best = max(best, 4 * _common(x, y) / (len(x) + len(y)))
    return best


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each whole text; null counts as empty."""
    return pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: how alike two fingerprints are, 0 to 1; null if either is."""
    return pa.array(map(likeness_of, a.to_pylist(), b.to_pylist()), pa.float64())
