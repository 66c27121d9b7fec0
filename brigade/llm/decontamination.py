"""Find passages of benchmark items inside training documents by winnowing.

Both sides are cut into words and hashed in runs of ``GRAM`` words. Of every
``WINDOW - GRAM + 1`` neighbouring runs the smallest hash is kept as a
fingerprint, so any ``WINDOW`` words that a document shares with an item put
the same fingerprint at the same place on both sides. Each fingerprint hit is
then extended along the two texts, which finds the whole shared span and drops
chance hits. Items shorter than ``WINDOW`` words are looked up whole.

The benchmark is the query set. It is read in blocks of bounded size; each
block's index is broadcast and every document is scanned against it where it
lies, so documents are never shuffled and no link between documents is formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.arrays import lists, utf8_slices
from brigade.llm.words import Words, gram_hashes, hash_words

WINDOW = 10
GRAM = 5
BLOCK_BYTES = 16 << 20
CROWD = 64
FOUND = "struct<n_words: bigint, starts: array<bigint>, ends: array<bigint>, items: array<string>>"


class Index(NamedTuple):
    """One block of benchmark items, ready for lookups."""

    ids: list[str]
    words: Words
    item_of: np.ndarray
    prints: np.ndarray
    places: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a word sequence and their places: the smallest hash of every window of runs."""
    grams = gram_hashes(words, GRAM)
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    kept = np.zeros(len(grams), bool)
    kept[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    return grams[kept], np.flatnonzero(kept)


def build_index(ids: list[str], texts: list[str]) -> Index:
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    words = hash_words(data, np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))
    counts = np.diff(words.first)
    item_of = np.repeat(np.arange(len(ids)), counts)
    prints, places = winnow(words.hashes)
    order = np.argsort(prints, kind="stable")
    short = {}
    for n in np.unique(counts[(counts > 0) & (counts < WINDOW)]).tolist():
        items = np.flatnonzero(counts == n)
        whole = np.array([gram_hashes(words.hashes[words.first[i]:words.first[i + 1]], n)[0] for i in items])
        by_hash = np.argsort(whole, kind="stable")
        short[n] = whole[by_hash], items[by_hash]
    return Index(ids, words, item_of, prints[order], places[order], short)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``wanted``, place in sorted ``keys``) with equal values."""
    low = np.searchsorted(keys, wanted, "left")
    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == wanted) if len(keys) else np.zeros(0, np.int64)
    counts = np.searchsorted(keys, wanted[hit], "right") - low[hit]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(hit, counts), np.repeat(low[hit], counts) + within


def crowded_pairs(prints: np.ndarray, texts: np.ndarray, index: Index) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Fingerprints with more than ``CROWD`` places on both sides, and the (text, item) pairs that share one.

    Repetitive texts have them. Pairing all places would take the product of their numbers, so such pairs are compared as a whole.
    """
    distinct, which, here = np.unique(prints, return_inverse=True, return_counts=True)
    low, high = (np.searchsorted(index.prints, distinct, side) for side in ("left", "right"))
    crowd = np.minimum(here, high - low) > CROWD
    pairs = set()
    for i in np.flatnonzero(crowd).tolist():
        items = np.unique(index.item_of[index.places[low[i]:high[i]]]).tolist()
        pairs.update((text, item) for text in np.unique(texts[which == i]).tolist() for item in items)
    return crowd[which], sorted(pairs)


def shared_spans(words: Words, index: Index) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which words lie in a shared window, and the (text, item) pairs that share one."""
    hashes, first = words
    inside = np.zeros(len(hashes), bool)
    pairs = set()
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    prints, places = winnow(hashes)
    crowded, repetitive = crowded_pairs(prints, text_of[places], index)
    for text, item in repetitive:
        windows = gram_hashes(hashes[first[text]:first[text + 1]], WINDOW)
        hit = np.flatnonzero(np.isin(windows, gram_hashes(index.words.hashes[index.words.first[item]:index.words.first[item + 1]], WINDOW)))
        if len(hit):
            inside[(first[text] + hit[:, None] + np.arange(WINDOW)).ravel()] = True
            pairs.add((text, item))
    prints, places = prints[~crowded], places[~crowded]
    mine, theirs = lookup(index.prints, prints)
    here, there = places[mine], index.places[theirs]
    lanes = np.unique(np.stack([text_of[here], index.item_of[there], here - there], axis=1), axis=0)
    for text, item, shift in lanes.tolist():
        low = max(first[text], index.words.first[item] + shift)
        high = min(first[text + 1], index.words.first[item + 1] + shift)
        same = np.zeros(max(0, high - low) + 2, bool)
        same[1:-1] = hashes[low:high] == index.words.hashes[low - shift:high - shift]
        turns = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for a, b in turns[turns[:, 1] - turns[:, 0] >= WINDOW].tolist():
            inside[low + a:low + b] = True
            pairs.add((text, item))
    for n, (whole, items) in index.short.items():
        at, found = lookup(whole, gram_hashes(hashes, n))
        within = text_of[at] == text_of[at + n - 1] if len(at) else np.zeros(0, bool)
        for start, item in zip(at[within].tolist(), items[found[within]].tolist()):
            inside[start:start + n] = True
            pairs.add((int(text_of[start]), item))
    return inside, sorted(pairs)


def _scan(texts: pa.Array, earlier: pa.Array, index: Index) -> Iterator[pa.Array]:
    done = 0
    for data, offsets in utf8_slices(texts):
        words = hash_words(data, offsets)
        n = len(offsets) - 1
        inside, pairs = shared_spans(words, index)
        items: list[list[str]] = [[] for _ in range(n)]
        for text, item in pairs:
            items[text].append(index.ids[item])
        for i, known in enumerate(earlier.slice(done, n).to_pylist()):
            if known and known["items"]:
                items[i] += known["items"]
                for a, b in zip(known["starts"], known["ends"]):
                    inside[words.first[i] + a:words.first[i] + b] = True
        edge = np.zeros(len(inside) + 1, bool)
        edge[words.first] = True
        before, after = np.append(False, inside), np.append(inside, False)
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        base = np.searchsorted(words.first, starts, "right") - 1
        spans = np.bincount(base, minlength=n)
        yield pa.StructArray.from_arrays([
            pa.array(np.diff(words.first), pa.int64()),
            lists(pa.array(starts - words.first[base], pa.int64()), spans),
            lists(pa.array(ends - words.first[base], pa.int64()), spans),
            pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
        ], names=["n_words", "starts", "ends", "items"])
        done += n


def scan_for(index) -> Column:
    """An Arrow function of (text, earlier result) that adds one block's hits."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts = list(_scan(texts, earlier, index.value))
        return pa.concat_arrays(parts)

    return scan.asNondeterministic()


def blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[Index]:
    """The items in blocks of about ``size`` bytes; an empty benchmark gives one empty block."""
    ids, texts, held, any_yet = [], [], 0, False
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), F.col(text))
    for name, words in rows.toLocalIterator():
        if name is None:
            continue
        ids.append(name)
        texts.append(words)
        held += len(words)
        if held >= size:
            yield build_index(ids, texts)
            ids, texts, held, any_yet = [], [], 0, True
    if ids or not any_yet:
        yield build_index(ids, texts)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", block_bytes: int = BLOCK_BYTES, into: str = "found") -> DataFrame:
    """Add a struct column ``into``: word count, hit word spans and ids of the items found.

    ``starts`` and ``ends`` number the document's words from 0 and never
    overlap. Every row keeps all its columns; repeated rows get equal results.
    A null or empty text has no words and no hits. Items without an id, a text
    or a word are never found. Equality is that of 64-bit word hashes.
    """
    spark = docs.sparkSession
    found = F.lit(None).cast(FOUND)
    for index in blocks(benchmark, item_id, item_text, block_bytes):
        docs = docs.withColumn(into, scan_for(spark.sparkContext.broadcast(index))(F.col(text), found))
        found = F.col(into)
    return docs


def hit_words(found: str = "found") -> Column:
    """How many words the spans of a result cover."""
    size = F.zip_with(f"{found}.ends", f"{found}.starts", lambda b, a: b - a)
    return F.aggregate(size, F.lit(0).cast("bigint"), lambda total, n: total + n)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with any benchmark item, columns unchanged."""
    name = "_benchmark_hits"
    found = find_benchmark_text(docs, benchmark, into=name, **options)
    return found.where(F.size(f"{name}.items") == 0).drop(name)
