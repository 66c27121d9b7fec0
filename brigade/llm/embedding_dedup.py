"""Near-duplicate embeddings by graph search, for vectors with the same label.

Vectors are dealt to the two nearest of a bounded number of pivots, so that
neighbouring shards overlap. Each shard builds a flat graph: every vector is
linked to near ones, without those that a nearer link already leads toward. The
links of all shards are united. A search then starts at each shard's medoid
and, as every vector is part of the graph, at the vector itself. It walks
greedily to the vector's neighbourhood and widens from there over all vectors
in range. An audit compares a sample of vectors with all others; where
it finds the search lacking, another round with other pivots adds its links.
Finally the members of each group are compared exactly, in tiles, so that the
number of links is right however large a group is.

Equal vectors are searched once and counted with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.components import connected_components
from brigade.llm.simhash_dedup import spanning_forest
from brigade.llm.storage import stored

LEAST_COSINE = 0.98
SHARD = 2048
MOST_PIVOTS = 4096
AUDITED = 256
LEAST_RECALL = 0.99
ROUNDS = 3
CANDIDATES = 40
LINKS = 16
DETOUR = 1.2
BEAM = 24
BLOCK = 256


def rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists have equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def usable(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """Vectors that can have neighbours, at unit length: (vec_id, space, vector). A space has one label and length of vectors."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x))
    some = vectors.select(F.col(vec_id).alias("vec_id"), F.concat_ws(":", label, F.size(embedding)).alias("space"),
                          parts.alias("parts"), norm.alias("norm")).where(F.col(label).isNotNull())
    some = some.where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    return some.select("vec_id", "space", F.transform("parts", lambda x: x / F.col("norm") + 0.0).alias("vector"))


def pivots_of(nodes: DataFrame, seed: int) -> dict[str, np.ndarray]:
    """A bounded sample of vectors by space, about two for every ``SHARD`` of them."""
    wanted = min(MOST_PIVOTS, -(-2 * nodes.count() // SHARD))
    some = nodes.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(wanted).select("space", "vector").toArrow()
    spaces = np.array(some["space"].to_pylist(), object)
    return {s: np.array(some["vector"].filter(pa.array(spaces == s)).to_pylist()) for s in set(spaces.tolist())}


def dealt(nodes: DataFrame, seed: int) -> DataFrame:
    """``nodes`` once for each shard that holds them; ``home`` is True in the nearest."""
    pivots = nodes.sparkSession.sparkContext.broadcast(pivots_of(nodes, seed))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def shards(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for space, vector in zip(spaces.to_pylist(), vectors):
            near = pivots.value.get(space)
            best = [0] if near is None else np.argsort(-(near @ vector.values.to_numpy()), kind="stable")[:2]
            out.append([f"{space}/{i}" for i in best])
        return pa.array(out, pa.list_(pa.string()))

    placed = nodes.select("node", "vector", F.posexplode(shards.asNondeterministic()("space", "vector")).alias("place", "shard"))
    return placed.select("node", "vector", "shard", (F.col("place") == 0).alias("home"))


def pruned_links(x: np.ndarray) -> np.ndarray:
    """For each vector up to ``LINKS`` near ones (-1: none), without those that a nearer link already leads toward."""
    n = len(x)
    size = min(CANDIDATES, n - 1)
    out = np.full((n, LINKS), -1)
    for a in range(0, n if size else 0, BLOCK):
        cosine = x[a:a + BLOCK] @ x.T
        rows = np.arange(len(cosine))
        cosine[rows, a + rows] = -2
        near = np.argpartition(-cosine, size - 1, axis=1)[:, :size]
        order = np.argsort(-np.take_along_axis(cosine, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(cosine, near, 1)))
        group = x[near]
        between = np.sqrt(np.maximum(0, 2 - 2 * group @ group.transpose(0, 2, 1)))
        open_ = np.ones(near.shape, bool)
        for k in range(LINKS):
            some = open_.any(axis=1)
            pick = open_.argmax(axis=1)
            out[a + rows[some], k] = near[rows, pick][some]
            open_ &= DETOUR * between[rows, pick] > far
            open_[rows, pick] = False
    return out


def shard_links(shard: pa.Table) -> pa.Table:
    """The graph of one shard as links in both directions."""
    ids, links = shard["node"].to_numpy(), pruned_links(rows_of(shard["vector"]))
    a, k = np.nonzero(links >= 0)
    b = links[a, k]
    return pa.table({"node": np.concatenate([ids[a], ids[b]]), "other": np.concatenate([ids[b], ids[a]])})


def neighbours(ids: np.ndarray, lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The united links of a shard's members within the shard: where each member's begin, and the members that they lead to."""
    column = lists.combine_chunks()
    counts = np.array(column.value_lengths().fill_null(0))
    of, to = np.repeat(np.arange(len(ids)), counts), column.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, to, sorter=order), len(ids) - 1)]
    here = ids[at] == to
    return np.searchsorted(of[here], np.arange(len(ids) + 1)), at[here]


def expand(first: np.ndarray, to: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links of ``nodes`` as (place in ``nodes``, member)."""
    counts = first[nodes + 1] - first[nodes]
    of = np.repeat(np.arange(len(nodes)), counts)
    return of, to[np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[nodes], counts)]


def search(x: np.ndarray, first: np.ndarray, to: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member) with at least the cosine ``least`` that a greedy, then widening search from the medoid and the query finds."""
    n, m = len(x), len(queries)
    seen = np.zeros((m, n), bool)
    medoid = int((x @ x.mean(axis=0)).argmax())
    seen[:, medoid] = True
    beam = np.full((m, BEAM), -1)
    score, done = np.full((m, BEAM), -3.0), np.ones((m, BEAM), bool)
    beam[:, 0], score[:, 0], done[:, 0] = medoid, x[queries] @ x[medoid], False
    apart = queries != medoid
    beam[apart, 1], score[apart, 1], done[apart, 1] = queries[apart], 1.0, False
    seen[np.arange(m), queries] = True
    while not done.all():
        rows = np.flatnonzero(~done.all(axis=1))
        pick = np.where(done[rows], -4.0, score[rows]).argmax(axis=1)
        done[rows, pick] = True
        of, member = expand(first, to, beam[rows, pick])
        fresh = ~seen[rows[of], member]
        keys = np.unique(rows[of[fresh]] * n + member[fresh])
        row, member = keys // n, keys % n
        seen[row, member] = True
        new = np.einsum("ij,ij->i", x[queries[row]], x[member])
        width = int(np.bincount(row).max()) if len(row) else 0
        if width:
            slot = np.arange(len(row)) - np.searchsorted(row, row)
            more, value = np.full((m, width), -1), np.full((m, width), -3.0)
            more[row, slot], value[row, slot] = member, new
            beam, score = np.hstack([beam, more]), np.hstack([score, value])
            done = np.hstack([done, more < 0])
            best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
            beam, score, done = (np.take_along_axis(v, best, 1) for v in (beam, score, done))
    row, slot = np.nonzero(score >= least)
    row, member = row, beam[row, slot]
    found = [(row, member)]
    inside = np.zeros((m, n), bool)
    inside[row, member] = True
    while len(row):
        of, near = expand(first, to, member)
        keys = np.unique(row[of] * n + near)
        row, member = keys // n, keys % n
        fresh = ~inside[row, member]
        row, member = row[fresh], member[fresh]
        near = np.einsum("ij,ij->i", x[queries[row]], x[member]) >= least
        row, member = row[near], member[near]
        inside[row, member] = True
        found.append((row, member))
    return queries[np.concatenate([r for r, _ in found])], np.concatenate([c for _, c in found])


def searcher(least: float):
    """A function that searches for the vectors at home in a shard, and links each found group to one of its members."""

    def of_shard(shard: pa.Table) -> pa.Table:
        ids, x = shard["node"].to_numpy(), rows_of(shard["vector"])
        first, to = neighbours(ids, shard["others"])
        queries = np.flatnonzero(shard["home"].to_numpy())
        low = np.arange(len(ids))
        for i in range(0, len(queries), BLOCK):
            a, b = search(x, first, to, queries[i:i + BLOCK], least)
            root = np.arange(len(ids))
            low = spanning_forest(np.concatenate([a, root]), np.concatenate([b, low]), len(ids))
        linked = low != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[low[linked]]})

    return of_shard


def found_links(nodes: DataFrame, least: float, seed: int) -> DataFrame:
    """Links (a, b) that join every group that a search over one set of shards finds."""
    placed = stored(dealt(nodes, seed), "vector-shards")
    links = placed.select("node", "vector", "shard").groupBy("shard").applyInArrow(
        lambda shard: shard_links(shard), "node bigint, other bigint")
    united = links.groupBy("node").agg(F.collect_set("other").alias("others"))
    return placed.join(united, "node", "left").groupBy("shard").applyInArrow(searcher(least), "a bigint, b bigint")


def audited_links(nodes: DataFrame, least: float, seed: int) -> DataFrame:
    """All links (a, b) of a sample of at most ``AUDITED`` vectors, found by comparing them with every vector."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(-seed)), "node").limit(AUDITED).select("node", "space", "vector").toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(
        [(i, s, np.array(v)) for i, s, v in zip(*(sample[c].to_pylist() for c in sample.column_names))])

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def near(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        by_space = {}
        for i, space, vector in shared.value:
            by_space.setdefault(space, []).append((i, vector))
        out = []
        for space, vector in zip(spaces.to_pylist(), vectors):
            some = by_space.get(space, [])
            hit = np.array([v for _, v in some]) @ vector.values.to_numpy() >= least if some else []
            out.append([i for (i, _), h in zip(some, hit) if h])
        return pa.array(out, pa.list_(pa.int64()))

    return nodes.select(F.col("node").alias("a"), F.explode(near.asNondeterministic()("space", "vector")).alias("b")).where("a != b")


def counted_links(members: DataFrame, least: float) -> DataFrame:
    """For each (component, node, vector, copies) the number of vectors within range, compared tile by tile."""
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("tiles"))
    tiled = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    left = tiled.select("component", "node", "vector", "copies", F.col("own").alias("i"), every, F.lit(True).alias("asks"))
    right = tiled.select("component", "node", "vector", "copies", every, F.col("own").alias("j"), F.lit(False).alias("asks"))

    def compare(tile: pa.Table) -> pa.Table:
        asks = tile["asks"].to_numpy()
        ids, x, copies = tile["node"].to_numpy(), rows_of(tile["vector"]), tile["copies"].to_numpy()
        there, of = x[~asks], np.flatnonzero(asks)
        n = np.zeros(len(of), np.int64)
        for i in range(0, len(of), BLOCK):
            near = (x[of[i:i + BLOCK]] @ there.T >= least) | (ids[of[i:i + BLOCK], None] == ids[~asks])
            n[i:i + BLOCK] = near @ copies[~asks]
        return pa.table({"node": ids[of], "n": n})

    both = left.withColumnRenamed("tile", "j").unionByName(right.withColumnRenamed("tile", "i"))
    return both.groupBy("component", "i", "j").applyInArrow(compare, "node bigint, n bigint").groupBy("node").agg(F.sum("n").alias("n"))


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Per vector ``vec_id``, ``n_links`` (others within range), ``component_id`` (smallest id reachable) and ``kept``.

    Only vectors with the same label and length are compared. A vector without label, or that is null, zero or has a
    part that is null or not finite, links with nothing. Ids are distinct integers; rows that repeat an id count as copies.
    """
    some = stored(usable(vectors, vec_id, embedding, label).withColumn(
        "print", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))), "unit-vectors")
    nodes = stored(some.groupBy("space", "print").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                                      F.first("vector").alias("vector")), "different-vectors")
    known = None
    for seed in range(1, ROUNDS + 1):
        links = found_links(nodes, least, seed)
        component = connected_components(links if known is None else links.union(known))
        exact = stored(audited_links(nodes, least, seed), "audited-links")
        of = lambda side: component.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        same = exact.join(of("a"), "a", "left").join(of("b"), "b", "left").agg(
            F.count(F.lit(1)), F.count_if(F.col("of_a") == F.col("of_b"))).first()
        if same[1] >= LEAST_RECALL * same[0]:
            break
        known = component.select("node", "component").union(exact)
    members = stored(component.join(nodes.select("node", "vector", "copies"), "node"), "group-members")
    counts = counted_links(members, least)
    groups = members.select("node", "component").join(counts, "node")
    found = some.select("vec_id", "space", "print").distinct().join(nodes.select("space", "print", "node", "copies"), ["space", "print"]).join(
        groups, "node", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("n", "copies") - 1).alias("n"), F.min(F.coalesce("component", "node")).alias("component"))
    mine = F.coalesce("component", F.col(vec_id)).cast("long")
    return vectors.select(vec_id).join(found.withColumnRenamed("vec_id", "_id"), F.col(vec_id) == F.col("_id"), "left").select(
        F.col(vec_id).alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), mine.alias("component_id"),
        F.coalesce(mine == F.col(vec_id), F.lit(True)).alias("kept"))
