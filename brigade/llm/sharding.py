"""Divide rows into shards that each hold every source in its share of the whole.

Rows are shuffled within their source by a seeded hash and ranked there. A
row's fractional rank, its place in the source as a share of the source's
size, spreads every source evenly over 0 to 1, so after sorting by it any
stretch of rows has the mixture of the whole. The order is cut into stretches
whose row counts differ by one at most.

Both rankings are exact and spread out: hashes and fractional ranks are evenly
distributed, so they are cut into as many slots as the square root of the row
count. Each slot is numbered by itself, and the slots' row counts give each its
first rank. A source with a third of all rows spans all slots.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16


def _ranked(rows: DataFrame, group: list[str], slot: str, order: list[str], into: str, total: str) -> DataFrame:
    """Add each row's exact rank from 0 within ``group`` and the group's size; ``slot`` must rise with ``order``."""
    before = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, slot).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*group, slot, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(*group)).alias(total))
    within = F.row_number().over(Window.partitionBy(*group, slot).orderBy(*order)) - 1
    return rows.withColumn(into, within).join(sizes, [*group, slot]).withColumn(
        into, F.col("_before") + F.col(into)).drop("_before", slot)


def assign_shards(rows: DataFrame, source: str | Column, key: str | Column, shards: int = SHARDS, seed: int = 0,
                  keep: dict[str, Column] | None = None) -> DataFrame:
    """Per row its ``key``, the ``keep`` columns, ``shard`` and ``slot`` (its place in the shard from 0).

    Shard sizes differ by one row at most; with fewer rows than shards some
    stay empty. Null sources form one source. The same rows, seed and shard
    count give the same result; rows equal in key and in all kept columns may
    swap places, which changes nothing.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    keep = keep or {}
    picked = rows.select(as_column(key).alias("key"), F.coalesce(as_column(source).cast("string"), F.lit("")).alias("_name"),
                         as_column(source).isNull().alias("_nameless"), *[c.alias(k) for k, c in keep.items()])
    slots = max(1, isqrt(rows.count()))
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key").cast("string")), 1)
    picked = picked.withColumn("_shuffled", mixed).withColumn(
        "_slot", F.floor(F.col("_shuffled") / (2.0 ** 63) * slots).cast("bigint"))
    ties = ["_shuffled", "key", *keep]
    ranked = _ranked(picked, ["_name", "_nameless"], "_slot", ties, "_rank", "_size")
    share = (F.col("_rank") + 0.5) / F.col("_size")
    placed = ranked.withColumn("_share", share).withColumn("_all", F.lit(0)).withColumn(
        "_slot", F.floor(F.col("_share") * slots).cast("bigint"))
    placed = _ranked(placed, ["_all"], "_slot", ["_share", "_name", "_nameless", "_rank"], "_place", "_total")
    shard = F.expr(f"CAST((_place * {shards}) DIV _total AS INT)")
    first = F.expr(f"(shard * _total + {shards - 1}) DIV {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", (F.col("_place") - first).cast("bigint")).select(
        "key", *keep, "shard", "slot")


def write_shards(docs: DataFrame, path: str, doc_id: str = "doc_id", source: str = "source", **options) -> None:
    """Write whole documents to one folder per shard, in mixture order over its files; rows that share an id stay together."""
    places = assign_shards(docs, source, doc_id, **options).groupBy("key").agg(F.min(F.struct("shard", "slot")).alias("at"))
    placed = docs.join(places, docs[doc_id].eqNullSafe(places["key"])).select(*docs.columns, "at.shard", "at.slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy(
        "shard").parquet(path)
