"""Numpy views of Arrow text columns, shared by the Python operators.

Texts are handled in slices of about a megabyte, so a task holds a few arrays
of that size whatever the batch or the number of rows. Nulls count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def utf8_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for runs of whole texts of about ``size`` bytes together.

    Text ``i`` of a run is ``bytes[offsets[i]:offsets[i + 1]]``; a longer text forms a run by itself.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, starts, values = texts.buffers()
    n = len(texts)
    if not n:
        return
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + n + 1]
    values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield values[starts[first]:starts[last]], starts[first:last + 1] - starts[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def random_table(size: int, seed: int) -> np.ndarray:
    """A fixed table of ``size`` pseudo-random 64-bit integers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(size, dtype=np.uint64) + np.uint64(1 + seed)) * np.uint64(0x9E3779B97F4A7C15))


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` takes the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
