"""Exact ranks and order statistics without a single-partition sort.

``value_ranks`` counts, for every distinct value in a group, how many rows of
the group hold a smaller value. Distinct values are range-partitioned on
(group, value), so one group may span many partitions; per-partition totals
(a few rows per partition) give each partition its offset within the group.
No task ever holds more than one range partition, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct (groups, value): ``n_eq``, ``n_less`` and ``n_group`` row counts."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n_eq"))
    placed = counted.repartitionByRange(parts, *groups, value).withColumn("pid", F.spark_partition_id())
    placed = placed.checkpoint()
    totals = placed.groupBy("pid", *groups).agg(F.sum("n_eq").alias("n_part"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    totals = totals.select(
        "pid",
        *groups,
        F.coalesce(
            F.sum("n_part").over(by_group.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("n_part").over(by_group).alias("n_group"),
    )
    within = Window.partitionBy("pid", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("within", F.coalesce(F.sum("n_eq").over(within), F.lit(0)))
    return ranked.join(totals, ["pid", *groups]).select(
        *groups,
        value,
        "n_eq",
        (F.col("offset") + F.col("within")).alias("n_less"),
        "n_group",
    )


def lower_median(df: DataFrame, value: str, groups: tuple[str, ...]) -> DataFrame:
    """Per group, the smallest value with at least half of the group's values at or below it."""
    r = value_ranks(df, value, groups)
    ok = (F.col("n_less") + F.col("n_eq")) * 2 >= F.col("n_group")
    return r.groupBy(*groups).agg(F.min(F.when(ok, F.col(value))).alias("median"))
