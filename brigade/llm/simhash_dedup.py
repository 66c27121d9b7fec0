"""Near-duplicate documents by SimHash, joined through a binary trie of fingerprints.

A fingerprint bit is the majority vote of that bit over the hashes of a text's
word shingles, so texts that share most shingles differ in few bits. All
distinct fingerprints form a binary trie. Two nodes are walked together and
their differing bits counted; a node pair over the budget is dropped with all
that lies below it.

The top of the trie is walked in Spark: every fingerprint is sent to the node
pairs within the budget of its own top node, one group per node pair. The bits
that divide the fingerprints best come first, so a crowd of near copies, equal
in most bits, is split by the bits in which it differs. Each group walks the
rest of its two subtrees and returns a spanning forest of the links, not the
pairs. Exact copies share one fingerprint and enter the trie once.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.components import connected_components
from brigade.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
NODE_SIZE = 1024
HASH_SEED = 42


def simhash(text: bytes, words_each: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text as a signed integer; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(words_each)] if len(words) >= words_each else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*runs))
    count = max(1, len(words) - words_each + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(count, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, words_each: int = SHINGLE_WORDS) -> Column:
    """SimHash over all word shingles of a text, as a long; null and blank texts give 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or b"", words_each) for t in texts.to_pylist()], pa.int64())

    return of.asNondeterministic()(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _halves(ones: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where each sorted range passes from bit 0 to bit 1, given running counts of set bits."""
    return high - (ones[high] - ones[low])


def trie_join(left: np.ndarray, right: np.ndarray | None, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of values within ``budget`` differing bits; ``right`` None joins ``left`` with itself once.

    Both sides are sorted unsigned integers without repeats. A node is a range
    of a side; every step splits all live node pairs by the next bit.
    """
    alone = right is None
    right = left if alone else right
    pairs = np.array([[0, len(left), 0, len(right), 0, alone]], np.int64).T
    out = []
    for bit in range(63, -1, -1):
        small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= 4
        if small.any():
            out.append(_leaves(left, right, pairs[:, small], budget))
            pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            break
        ones_l = np.concatenate([[0], np.cumsum((left >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        ones_r = np.concatenate([[0], np.cumsum((right >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        a, b, c, d, spent, same = pairs
        m, n = _halves(ones_l, a, b), _halves(ones_r, c, d)
        apart = ~same.astype(bool)
        pairs = np.concatenate([
            np.stack([a, m, c, n, spent, same]),
            np.stack([m, b, n, d, spent, same]),
            np.stack([a, m, n, d, spent + 1, np.zeros_like(same)]),
            np.stack([m, b, c, n, spent + 1, np.zeros_like(same)])[:, apart],
        ], axis=1)
        pairs = pairs[:, (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= budget)]
    else:
        out.append(_leaves(left, right, pairs, budget))
    found = np.concatenate(out, axis=1) if out else np.zeros((2, 0), np.int64)
    return found[0], found[1]


def _leaves(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, budget: int) -> np.ndarray:
    """Compare all members of small node pairs directly."""
    a, b, c, d, _, same = pairs
    width = d - c
    counts = (b - a) * width
    of = np.repeat(np.arange(len(counts)), counts)
    k = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    i, j = a[of] + k // width[of], c[of] + k % width[of]
    near = np.bitwise_count(left[i] ^ right[j]) <= budget
    near &= (same[of] == 0) | (i < j)
    return np.stack([i[near], j[near]])


def spanning_forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` nodes and links (i, j), the smallest node that each node reaches."""
    root = np.arange(n)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(table: pa.Table, budget: int) -> pa.Table:
    """Links among the members of one node pair: each member with the first of its local component."""
    bits = table["bits"].to_numpy().view(np.uint64)
    member, upper = table["member"].to_numpy(), table["upper"].to_numpy(zero_copy_only=False)
    order = np.argsort(bits, kind="stable")
    bits, member, upper = bits[order], member[order], upper[order]
    if table["low"][0].as_py() == table["high"][0].as_py():
        i, j = trie_join(bits, None, budget)
    else:
        below, above = np.flatnonzero(~upper), np.flatnonzero(upper)
        i, j = trie_join(bits[below], bits[above], budget)
        i, j = below[i], above[j]
    root = spanning_forest(i, j, len(bits))
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return pa.table({"a": pa.array(member[linked]), "b": pa.array(member[root[linked]])})


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (a, b) that connect all ``member`` whose distinct ``bits`` differ in at most ``max_bits`` places."""
    counts = prints.agg(F.count(F.lit(1)), *[
        F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(1))) for i in range(64)]).first()
    total = counts[0]
    depth = max(0, math.ceil(math.log2(max(1, total) / node_size)))
    best = sorted(range(64), key=lambda i: (abs(2 * (counts[i + 1] or 0) - total), i))[:depth]
    node = F.lit(0).cast("bigint")
    for place, bit in enumerate(best):
        node = node + F.shiftleft(F.shiftrightunsigned("bits", bit).bitwiseAND(F.lit(1)), place)
    flips = [sum(1 << i for i in some) for n in range(max_bits + 1) for some in combinations(range(depth), n)]
    reach = prints.withColumn("node", node).withColumn(
        "other", F.explode(F.transform(F.lit(flips).cast("array<bigint>"), lambda f: f.bitwiseXOR(F.col("node")))))
    reach = reach.select("bits", "member", F.least("node", "other").alias("low"),
                         F.greatest("node", "other").alias("high"), (F.col("node") > F.col("other")).alias("upper"))
    kind = dict(prints.dtypes)["member"]
    return reach.groupBy("low", "high").applyInArrow(lambda t: _links(t, max_bits), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_each: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` (its fingerprint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Blank and null
    texts have fingerprint 0 and link like any other. Repeated rows give
    repeated results; a row without an id keeps a null ``doc_id`` but takes the
    component of its fingerprint (null if only such rows reach it).
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, words_each).alias("bits")), "simhash")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("member")), "simhash-distinct")
    groups = connected_components(near_links(distinct.where("member IS NOT NULL"), max_bits))
    labels = distinct.join(groups, distinct["member"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "member").alias("component_id"))
    return prints.join(labels, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, the one with the smallest id, columns unchanged.

    Rows that repeat that id are copies and count once; rows without an id are
    kept, for nothing tells which of them to keep.
    """
    found = near_duplicates(docs, doc_id, text, **options)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(extra, doc_id, "left_anti")
