"""Find stretches of a text where the same words repeat over and over, and collapse them.

Words are appended one by one. For every power of two a catcher waits on each
pair of neighbouring completed blocks: when the suffix that a new word completes
equals those blocks, a square of that distance has appeared. Squares grow word
by word to both sides until the repetition breaks, which merges the squares of
one stretch into one run. Names for blocks come from the names of their halves,
so each new word costs one comparison a level, and a text of n words takes
n log n steps however it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.arrays import mix

LEAST_REPEATS = 4
LEAST_WORDS = 6
STEP = 64


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    seen = dict.fromkeys(words)
    number = dict(zip(seen, range(len(seen))))
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share, read in growing pieces."""
    n, at, step = min(len(a), len(b)), 0, STEP
    while at < n:
        end = min(n, at + step)
        differ = np.flatnonzero(a[at:end] != b[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, 2 * step
    return n


def squares(names: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The first square that each catcher of a level sees: where its blocks stand and how far on they return.

    ``names`` has a name for every ``block`` words in a row. Catchers stand half a block apart and see distances of more than half a block up to a whole one.
    """
    half = max(1, block // 2)
    ends = np.arange(half + 1 if block > 1 else 1, len(names))
    catcher = (-(-ends // half) - 2) * half if block > 1 else ends - 1
    hit = (catcher >= 0) & (names[ends] == names[np.maximum(catcher, 0)])
    ends, catcher = ends[hit], catcher[hit]
    first = np.diff(catcher, prepend=-1) != 0
    return catcher[first], (ends - catcher)[first]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by start and period.

    A run has its smallest period at least ``LEAST_REPEATS`` times and ``LEAST_WORDS`` words, and no neighbouring word prolongs it.
    """
    n, block = len(words), 1
    names = mix(words)
    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(n, np.int64)
    while block // 2 + 1 <= n // LEAST_REPEATS:
        starts, periods = squares(names, block)
        fresh = covered[starts] < starts + periods + block
        for at, period in zip(starts[fresh].tolist(), periods[fresh].tolist()):
            if covered[at] >= at + period + block:
                continue
            low = at - same_ahead(words[:at][::-1], words[:at + period][::-1])
            high = at + period + same_ahead(words[at + period:], words[at:])
            if high - low >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((low, high), period)
                covered[low:high] = np.maximum(covered[low:high], high)
        names = mix(names[:-block] * np.uint64(3) + names[block:]) if len(names) > block else names[:0]
        block *= 2
    return sorted((low, high - low, period) for (low, high), period in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([w for w, d in zip(words, np.cumsum(dropped)) if not d] if runs else words)


RUN = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(RUN)).add("text", T.StringType()))
def _collapsed(texts: pa.Array) -> pa.Array:
    runs, left = [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        some = find_runs(word_numbers(words))
        runs.append([dict(zip(("start", "length", "period"), run)) for run in some])
        left.append(collapse(words, some).decode() if text.is_valid else None)
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(kind)), pa.array(left, pa.string())], names=["runs", "text"])


def collapse_runs(docs: DataFrame, text: str | Column = "text", into: str = "collapsed") -> DataFrame:
    """Add a struct column ``into`` with a text's ``runs`` and its ``text`` without their repeated words.

    Words are what ASCII white space parts. Runs have start, length and period in words. A null text has no runs and
    stays null; an empty one stays empty. Each row is handled by itself.
    """
    return docs.withColumn(into, _collapsed.asNondeterministic()(F.col(text) if isinstance(text, str) else text))
