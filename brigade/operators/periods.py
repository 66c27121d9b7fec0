"""Figures of any period from one small stored summary per outlet and day.

A summary holds exact sums and two sketches, of the customers and of the
delivery times. Sketches merge like sums do, so a quarter of the whole chain
needs no order to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import minutes_between, utc_date
from brigade.sources import sinks
from brigade.sources.tables import Tables

# Sizes of the sketches: distinct customers within about 2 %, ranks of delivery times within about 1 %.
CUSTOMER_BITS = 13
MINUTES_SIZE = 400


def daily_figures(t: Tables) -> DataFrame:
    """One row per outlet and day with a delivered order."""
    orders = t.where("customer_orders", F.col("status") == "delivered").select(
        F.col("id").alias("order_id"), "restaurant_id", "customer_id", "total_amount", utc_date("order_time").alias("order_date"))
    done = (F.col("status") == "delivered") & F.col("pickup_time").isNotNull() & F.col("actual_delivery_time").isNotNull()
    minutes = t.where("deliveries", done).select("order_id", minutes_between("actual_delivery_time", "pickup_time").alias("minutes")).join(
        orders.select("order_id", "restaurant_id", "order_date"), "order_id")
    day = ["restaurant_id", "order_date"]
    sold = orders.groupBy(day).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
                                   F.hll_sketch_agg("customer_id", CUSTOMER_BITS).alias("customers"))
    sent = minutes.groupBy(day).agg(F.count(F.lit(1)).alias("deliveries"), F.kll_sketch_agg_double("minutes", MINUTES_SIZE).alias("minutes"))
    return sold.join(sent, day, "left").fillna(0, ["deliveries"]).withColumn("order_month", F.trunc("order_date", "month"))


def store_daily_figures(t: Tables, path: str) -> DataFrame:
    """Store the summaries by month; months without orders in ``t`` keep what they have."""
    return sinks.write_table(daily_figures(t).repartition("order_month"), path, ["order_month"])


def merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.hll_union_agg("customers").alias("customers"),
        F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("minutes", MINUTES_SIZE).alias("minutes"))


def period_figures(daily: DataFrame) -> DataFrame:
    """Weeks from Monday, months and quarters, per outlet and (``restaurant_id`` null) for the whole chain, from stored summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.trunc("order_date", kind).alias("start")) for kind in ("week", "month", "quarter")]))
    outlets = merged(daily.select("*", periods.alias("period")).select("*", F.col("period.kind").alias("period_kind"), F.col("period.start").alias("period_start")),
                     "period_kind", "period_start", "restaurant_id")
    chain = merged(outlets, "period_kind", "period_start").withColumn("restaurant_id", F.lit(None).cast("string"))
    minutes = lambda q: F.when(F.col("deliveries") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(q)))
    return outlets.unionByName(chain).select(
        "period_kind", "period_start", "restaurant_id", "orders", "revenue", F.hll_sketch_estimate("customers").alias("est_customers"),
        "deliveries", minutes(0.5).alias("p50_minutes"), minutes(0.9).alias("p90_minutes"))
