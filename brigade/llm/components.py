"""Connected components of a large graph, by repeatedly linking neighbours to their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.storage import stored


def _toward_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours (all smaller ones, or all larger ones) to the smallest node it knows.

    ``links`` holds (node, other). The smallest is found by a partial
    aggregate and joined back, so a node with very many links stays spread out.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    moved = links.join(smallest, "node")
    if only_larger:
        moved = moved.where(F.col("other") > F.col("node"))
    moved = moved.select(F.col("other").alias("high"), "low")
    if not only_larger:
        moved = moved.union(smallest.select(F.col("node").alias("high"), "low"))
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per linked node, the smallest node it can reach: columns ``node`` and ``component``.

    Alternates the two star steps until no link changes. Every round is a
    stored table; nothing but a count and a checksum reaches the driver.
    Self-links, repeated links and nulls are ignored; no links give no rows.
    """
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct()
    links = stored(links, "component-links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        both = down.union(links.select("low", "high"))
        large = _toward_smallest(both, only_larger=True)
        small = _toward_smallest(large.select(F.col("high").alias("node"), F.col("low").alias("other")), False)
        links = stored(small, "component-links")
