"""Remove passages that repeat across documents, with content-defined chunks.

A gear hash rolls over each text's bytes, and the text is cut where the hash
of the last 16 bytes falls under a threshold. Cuts depend only on nearby
content, so a passage gives the same chunks wherever it stands and an
insertion shifts none of the later ones. Chunks are compared by digest: the
document with the smallest id keeps a chunk. In later documents, chunks in a
row that also stand in a row in one keeper form a stretch, even if other
documents keep some of them; a hash of the whole stretch then shows whether the
keeper really has it. Stretches grow at both ends, byte by byte, as far as the
keeper's text is the same. What is then at least ``min_bytes`` long goes.

Digests with ids are shuffled, and the kept text next to the ends of repeated
stretches. The smallest id per digest comes from a partial aggregate and is
joined back, so a chunk that a third of all documents share is never gathered
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.arrays import lists, random_table, utf8_slices
from brigade.llm.storage import stored
from brigade.llm.words import MULTIPLIER, powers

REACH = 16
CUT_ONE_IN = 16
LONGEST = 128
MIN_PASSAGE_BYTES = 128
MARGIN = 192
SPACES = (b" ", b"\n", b"\t")
GEAR = (random_table(256, 3) >> np.uint64(48)).astype(np.uint16)
LETTER = random_table(256, 4)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At every byte, the 16-bit gear hash of the ``REACH`` bytes that end there."""
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] = h[step:] + (h[:-step] << np.uint16(step))
    return h


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin, every non-empty text's first byte included.

    A cut needs ``REACH`` bytes of its own text before it, no other candidate
    within ``REACH`` bytes before it, and a whole character after it. Stretches
    without a cut are divided every ``LONGEST`` bytes.
    """
    cut = np.flatnonzero(gear_hash(data) < 65536 // CUT_ONE_IN) + 1
    cut = cut[cut < len(data)]
    cut = cut[(data[cut] & 0xC0) != 0x80]
    text_start = offsets[np.searchsorted(offsets, cut, "right") - 1]
    cut = cut[cut - text_start >= REACH]
    cut = cut[np.diff(cut, prepend=-REACH) >= REACH]
    begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], cut)
    ends = np.append(begins[1:], len(data))
    far = np.flatnonzero(ends - begins > LONGEST)
    more = [np.arange(a + LONGEST, b, LONGEST) for a, b in zip(begins[far], ends[far])]
    if not more:
        return begins
    extra = np.concatenate(more)
    for _ in range(3):
        extra += (extra < len(data)) & ((data[np.minimum(extra, len(data) - 1)] & 0xC0) == 0x80)
    return np.union1d(begins, extra[extra < len(data)])


def digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    ends = [*starts[1:].tolist(), len(raw)]
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(raw[a:b]) for a, b in zip(starts.tolist(), ends)), np.uint64, len(starts)).view(np.int64)


@F.arrow_udf(T.ArrayType(T.StructType().add("digest", T.LongType()).add("at", T.IntegerType())))
def chunk_digests(texts: pa.Array) -> pa.Array:
    """The distinct digests of each text's chunks, with the byte where each first stands."""
    parts = []
    for data, offsets in utf8_slices(texts):
        starts = chunk_starts(data, offsets)
        found = digests(data, starts)
        of = np.searchsorted(offsets, starts, "right") - 1
        order = np.lexsort([starts, found, of])
        found, of, at = found[order], of[order], (starts - offsets[of])[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
        pairs = pa.StructArray.from_arrays([pa.array(found[new]), pa.array(at[new], pa.int32())], names=["digest", "at"])
        parts.append(lists(pairs, np.bincount(of[new], minlength=len(offsets) - 1)))
    return pa.concat_arrays(parts)


def running_hash(raw: np.ndarray) -> np.ndarray:
    """For every place the hash of the bytes before it, from which the hash of any stretch follows."""
    out = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(LETTER[raw] * powers(len(raw)), out=out[1:])
    return out


def same_stretch(own: np.ndarray, start: int, end: int, there: tuple[int, int], shift: int) -> bool:
    """Whether a stretch equals the one between two places of another text, which stands ``shift`` bytes further on."""
    a, b = int(own[end]) - int(own[start]), there[1] - there[0]
    factor = pow(MULTIPLIER, abs(shift), 1 << 64)
    return (a * factor - b if shift >= 0 else a - b * factor) % (1 << 64) == 0


class Span(NamedTuple):
    """Chunks of a text that may stand in a row in one other text: own bytes, the other's id and its place there.

    With more than one of ``parts``, yet other texts keep what lies between them, so that it must be compared.
    """

    start: int
    end: int
    keeper: int
    there: int
    parts: list[tuple[int, int]]


OWN = -1 << 63


def repeated_spans(raw: np.ndarray, known: dict[str, np.ndarray]) -> list[Span]:
    """Where chunks of a text stand elsewhere or earlier in the text, in rows that one other text may hold as a whole.

    ``known`` has the digests kept by other texts, these texts' ids and the places there. Texts
    that repeat parts of themselves are their own keeper, named ``OWN``.
    """
    if not len(raw):
        return []
    starts = chunk_starts(raw, np.array([0, len(raw)]))
    found, ends = digests(raw, starts), np.append(starts[1:], len(raw))
    _, first, which = np.unique(found, return_index=True, return_inverse=True)
    keeper, there = np.full(len(found), OWN), starts[first][which]
    again = there < starts
    if len(known["digest"]):
        order = np.argsort(known["digest"])
        at = order[np.minimum(np.searchsorted(known["digest"], found, sorter=order), len(order) - 1)]
        other = known["digest"][at] == found
        keeper[other], there[other] = known["keeper"][at[other]], known["at"][at[other]]
        again |= other
    place = np.flatnonzero(again)
    run = np.cumsum(np.diff(place, prepend=-2) > 1)
    shift = there[place] - starts[place]
    order = np.lexsort([place, shift, keeper[place], run])
    place, run, shift = place[order], run[order], shift[order]
    turns = np.ones(len(place) + 1, bool)
    turns[1:-1] = (np.diff(run) != 0) | (np.diff(shift) != 0) | (np.diff(keeper[place]) != 0)
    edges = np.flatnonzero(turns)
    spans, reached = [], 0
    for a, b in zip(edges[:-1], edges[1:]):
        some = place[a:b]
        cuts = np.flatnonzero(np.diff(some, prepend=-2, append=len(found) + 1) != 1)
        parts = [(int(starts[some[i]]), int(ends[some[j - 1]])) for i, j in zip(cuts[:-1], cuts[1:])]
        spans.append(Span(parts[0][0], parts[-1][1], int(keeper[some[0]]), int(there[some[0]]), parts))
    kept = []
    for span in sorted(spans, key=lambda x: (x.start, -x.end)):
        if span.end > reached:
            kept.append(span)
            reached = span.end
    return kept


def numbers(known: pa.StructScalar | None) -> dict[str, np.ndarray]:
    names = ("digest", "keeper", "at")
    if known is None or not known.is_valid:
        return dict.fromkeys(names, np.zeros(0, np.int64))
    return {n: known.values.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names}


@F.arrow_udf(T.ArrayType(T.StructType().add("keeper", T.LongType()).add("place", T.IntegerType())))
def span_edges(texts: pa.Array, known: pa.Array) -> pa.Array:
    """The places in other texts where repeated stretches begin and end."""
    out = []
    for text, kept in zip(texts, known):
        spans = repeated_spans(np.frombuffer((text.as_py() or "").encode(), np.uint8), numbers(kept))
        edges = {(s.keeper, at) for s in spans if s.keeper != OWN for at in (s.there, s.there + s.end - s.start)}
        out.append([{"keeper": k, "place": at} for k, at in edges])
    return pa.array(out, pa.list_(pa.struct([("keeper", pa.int64()), ("place", pa.int32())])))


NEAR = T.StructType().add("place", T.IntegerType()).add("before", T.BinaryType()).add("after", T.BinaryType()).add("hash", T.LongType())


def around(raw: bytes, at: int) -> tuple[bytes, bytes]:
    return raw[max(0, at - MARGIN):at], raw[at:at + MARGIN]


@F.arrow_udf(T.ArrayType(NEAR))
def surroundings(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The text around each wanted place of a text, and the running hash there."""
    out = []
    for text, places in zip(texts, wanted):
        raw = (text.as_py() or "").encode()
        hashes = running_hash(np.frombuffer(raw, np.uint8)).view(np.int64)
        out.append([(at, *around(raw, at), int(hashes[at])) for at in places.as_py() if at <= len(raw)])
    kind = pa.struct([("place", pa.int32()), ("before", pa.binary()), ("after", pa.binary()), ("hash", pa.int64())])
    return pa.array([[dict(zip(NEAR.names, x)) for x in some] for some in out], pa.list_(kind))


def same_start(a: bytes, b: bytes) -> int:
    """How many bytes two strings share from their beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)) if n else []
    return int(differ[0]) if len(differ) else n


def _passages(raw: bytes, known: dict[str, np.ndarray], near: dict[tuple[int, int], tuple[bytes, bytes, int]],
              min_bytes: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of one text to remove, each of which stands as a whole in another text or earlier in this one.

    ``near`` has, for places of other texts, the text before and after and the running hash.
    """
    data = np.frombuffer(raw, np.uint8)
    spans = repeated_spans(data, known)
    hashes = running_hash(data) if spans else None
    found = []
    for start, end, keeper, there, parts in spans:
        if keeper == OWN:
            here = lambda at: (*around(raw, at), int(hashes[at]))
            low, high = here(there), here(there + end - start)
        else:
            low, high = near.get((keeper, there)), near.get((keeper, there + end - start))
        if low is None or high is None or len(parts) > 1 and not same_stretch(hashes, start, end, (low[2], high[2]), there - start):
            found += [(a, b) for a, b in parts if b - a >= min_bytes]
            continue
        start -= same_start(raw[max(0, start - len(low[0])):start][::-1], low[0][::-1])
        end += same_start(raw[end:end + len(high[1])], high[1])
        while start < end and raw[start] & 0xC0 == 0x80:
            start += 1
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        if end - start >= min_bytes:
            found.append((start, end))
    done = 0
    for start, end in sorted(found, key=lambda x: (x[0], -x[1])):
        if end > done:
            yield max(start, done), end
            done = end


def _whole_words(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a range so that it cuts no word in two, where white space is near."""
    if start and not raw[start - 1:start].isspace():
        gap = min((at for c in SPACES if (at := raw.find(c, start, min(end, start + LONGEST))) >= 0), default=-1)
        start = gap + 1 if gap >= 0 else start
    if end < len(raw) and not raw[end:end + 1].isspace():
        gap = max(raw.rfind(c, max(start, end - LONGEST), end) for c in SPACES)
        end = gap if gap >= 0 else end
    return start, end


def cutter(min_bytes: int) -> Column:
    """An Arrow function of (text, chunks kept elsewhere, text around them): the text left, and the bytes and passages removed."""

    @F.arrow_udf("struct<text: string, removed_bytes: bigint, passages: array<string>>")
    def cut(texts: pa.Array, elsewhere: pa.Array, edges: pa.Array) -> pa.Array:
        left, removed, passages = [], [], []
        for text, known, near in zip(texts, elsewhere, edges):
            if not text.is_valid:
                left.append(None)
                removed.append(0)
                passages.append([])
                continue
            raw = text.as_py().encode()
            there = {(x["keeper"], x["place"]): (x["before"], x["after"], x["hash"]) for x in near.as_py() or []}
            keep, gone, at = [], [], 0
            for start, end in _passages(raw, numbers(known), there, min_bytes):
                start, end = _whole_words(raw, start, end)
                keep.append(raw[at:start])
                gone.append(raw[start:end].decode())
                at = end
            left.append((b"".join(keep) + raw[at:]).decode())
            removed.append(sum(len(x.encode()) for x in gone))
            passages.append(gone)
        return pa.StructArray.from_arrays([
            pa.array(left, pa.string()), pa.array(removed, pa.int64()), pa.array(passages, pa.list_(pa.string()))],
            names=["text", "removed_bytes", "passages"])

    return cut.asNondeterministic()


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             min_bytes: int = MIN_PASSAGE_BYTES, into: str = "cut") -> DataFrame:
    """Add a struct column ``into`` with the ``text`` left, ``removed_bytes`` and the removed ``passages``.

    Each removed passage also stands, as a whole, in one document with a smaller id, or earlier in
    the same text. A repeated passage is found if it holds a whole chunk, and
    then goes up to its last whole word at either end. Null texts stay null, empty ones empty. Rows
    that share an id count as one document, so copies under one id all stay. A
    row without an id loses what any row with an id holds. Ids are integers.
    """
    nameless = F.when(F.col(doc_id).isNull(), F.xxhash64(text))
    texts = docs.select(F.col(doc_id).alias("_key"), nameless.alias("_copy"), F.col(text).alias("_text"))
    chunks = texts.select(F.col("_key").alias("_id"), "_copy", F.explode(chunk_digests("_text")).alias("_c")).select("_id", "_copy", "_c.*")
    first = chunks.groupBy("digest").agg(F.min(F.when(F.col("_id").isNotNull(), F.struct("_id", "at"))).alias("_first"),
                                         F.max("_id").alias("_last"), F.max(F.col("_id").isNull()).alias("_nameless"))
    first = first.where((F.col("_first._id") < F.col("_last")) | (F.col("_nameless") & F.col("_first").isNotNull())).select(
        "digest", F.col("_first._id").alias("keeper"), F.col("_first.at").alias("place"))
    later = chunks.join(first, "digest").where(F.col("_id").isNull() | (F.col("_id") > F.col("keeper")))
    known = stored(later.groupBy("_id", "_copy").agg(
        F.collect_set(F.struct("digest", "keeper", F.col("place").alias("at"))).alias("_elsewhere")), "repeated-chunks")
    same = lambda other: F.col("_key").eqNullSafe(other["_id"]) & texts["_copy"].eqNullSafe(other["_copy"])
    edges = texts.join(known, same(known)).select(known["_id"], known["_copy"], F.explode(span_edges("_text", "_elsewhere")).alias("_edge"))
    edges = stored(edges.select("_id", "_copy", "_edge.*").distinct(), "passage-edges")
    wanted = edges.groupBy("keeper").agg(F.collect_set("place").alias("_wanted"))
    near = texts.join(wanted, F.col("_key") == F.col("keeper")).select("keeper", F.explode(surroundings("_text", "_wanted")).alias("_near"))
    near = near.groupBy("keeper", "_near.place").agg(F.min(F.struct("_near.before", "_near.after", "_near.hash")).alias("_near"))
    near = edges.join(near, ["keeper", "place"]).groupBy(F.col("_id").alias("_near_id"), F.col("_copy").alias("_near_copy")).agg(
        F.collect_list(F.struct("keeper", "place", "_near.*")).alias("_edges"))
    known = known.join(near, F.col("_id").eqNullSafe(F.col("_near_id")) & F.col("_copy").eqNullSafe(F.col("_near_copy")), "left").select(
        "_id", "_copy", "_elsewhere", "_edges")
    joined = docs.join(known, docs[doc_id].eqNullSafe(known["_id"]) & nameless.eqNullSafe(known["_copy"]), "left")
    return joined.withColumn(into, cutter(min_bytes)(F.col(text), F.col("_elsewhere"), F.col("_edges"))).select(
        *[docs[c] for c in docs.columns if c != into], into)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: str = "n_chars",
                           min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """The same documents and columns with repeated passages cut out of ``text`` and ``length`` brought up to date."""
    cut = remove_repeated_passages(docs, doc_id, text, min_bytes, into="_cut")
    changed = F.col("_cut.removed_bytes") > 0
    new = {text: F.col("_cut.text")}
    if length in docs.columns:
        kind = docs.schema[length].dataType
        new[length] = F.when(changed, F.char_length("_cut.text")).otherwise(F.col(length)).cast(kind)
    return cut.withColumns(new).select(*docs.columns)
