"""How busy kitchens and drivers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import MICROS_PER_DAY, MICROS_PER_MINUTE, micros, ratio, utc_date, utc_hour_start
from brigade.sources.tables import Tables


def kitchen_load_by_hour(t: Tables) -> DataFrame:
    """Order lines per unit of kitchen capacity, for each outlet and clock hour with at least one line."""
    kitchens = F.transform("kitchens", lambda k: F.coalesce(k["capacity"], F.lit(0)).cast("long"))
    outlets = t.restaurants.select(
        F.col("id").alias("restaurant_id"),
        F.coalesce(F.aggregate(kitchens, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).alias("capacity"))
    per_order = t.by_order("order_items").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id", utc_hour_start("order_time").alias("hour_start"))
    hours = orders.join(per_order, "order_id").groupBy("restaurant_id", "hour_start").agg(F.sum("n").alias("lines"))
    load = ratio(F.col("lines"), F.col("capacity"))
    return hours.join(outlets, "restaurant_id").select(
        "restaurant_id", "hour_start", "lines", "capacity", load.alias("lines_per_capacity"), (load > 1).alias("over_capacity"))


KITCHEN_LOAD_BY_HOUR_SQL = """
WITH c AS (SELECT id, COALESCE(list_sum(list_transform(kitchens, lambda k: COALESCE(k.capacity, 0))), 0)::BIGINT AS capacity
           FROM restaurants),
h AS (SELECT o.restaurant_id, date_trunc('hour', o.order_time) AS hour_start, COUNT(*) AS lines
      FROM (SELECT DISTINCT * FROM order_items) l JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.id = l.order_id
      GROUP BY 1, 2)
SELECT h.restaurant_id, h.hour_start, h.lines, c.capacity, h.lines::DOUBLE / NULLIF(c.capacity, 0) AS lines_per_capacity,
       h.lines::DOUBLE / NULLIF(c.capacity, 0) > 1 AS over_capacity
FROM h JOIN c ON c.id = h.restaurant_id
"""


def _edges(spans: DataFrame, start: str, end: str, shift: int, delivery: int) -> DataFrame:
    """The begin and end of every span on each day that it touches, as changes in the number of open spans."""
    spans = spans.where(F.col("driver_id").isNotNull() & (F.col(start) < F.col(end)))
    spans = spans.select("driver_id", micros(start).alias("from"), micros(end).alias("to"), F.explode(F.sequence(
        F.unix_date(utc_date(start)), F.unix_date(utc_date(F.timestamp_micros(micros(end) - 1))))).alias("day"))
    midnight = F.col("day").cast("long") * MICROS_PER_DAY
    edge = lambda at, sign: F.struct(at.alias("at"), F.lit(sign * shift).alias("shifts"), F.lit(sign * delivery).alias("deliveries"))
    return spans.select("driver_id", "day", F.explode(F.array(
        edge(F.greatest("from", midnight), 1), edge(F.least("to", midnight + MICROS_PER_DAY), -1))).alias("e")).select("driver_id", "day", "e.*")


def driver_utilisation(t: Tables) -> DataFrame:
    """Per driver and UTC day with shift time: minutes on shift, minutes of them on a delivery, and their ratio.

    Overlapping shifts count once, and so do overlapping deliveries. Spans
    without a driver, a start or an end, or that end before they start, are
    left out. The spans' ends are walked in order of time within one driver's
    day, with running counts of the open ones.
    """
    edges = _edges(t.driver_shifts, "shift_start", "shift_end", 1, 0).unionByName(
        _edges(t.deliveries, "pickup_time", "actual_delivery_time", 0, 1))
    in_time = Window.partitionBy("driver_id", "day").orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = edges.groupBy("driver_id", "day", "at").agg(F.sum("shifts").alias("shifts"), F.sum("deliveries").alias("deliveries"))
    walked = walked.select("driver_id", "day", (F.lead("at").over(in_time) - F.col("at")).alias("length"),
                           (F.sum("shifts").over(so_far) > 0).alias("on_shift"), (F.sum("deliveries").over(so_far) > 0).alias("delivering"))
    minutes = lambda when: F.coalesce(F.sum(F.when(when, F.col("length"))), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))
    on_shift = F.col("on_shift")
    days = walked.groupBy("driver_id", "day").agg(
        minutes(on_shift).alias("shift_minutes"), minutes(on_shift & F.col("delivering")).alias("delivery_minutes"))
    return days.where(F.col("shift_minutes") > 0).select(
        "driver_id", F.date_from_unix_date("day").alias("day"), "shift_minutes", "delivery_minutes",
        (F.col("delivery_minutes") / F.col("shift_minutes")).alias("utilisation"))
