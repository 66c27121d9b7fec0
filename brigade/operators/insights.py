"""Operational and customer analytics beyond the stored views.

Sketches for dashboards at scale, finance checks, cohorts and loyalty scores,
menu engineering, basket affinity, punctuality and response backlogs. Every
query aggregates its facts first and joins outlet-sized tables last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_div,
    hours_between,
    iso_weekday,
    micros,
    minutes_between,
    month_start,
    percent,
    ratio,
    span_micros,
    ts_lit,
    utc_date,
    utc_hour,
)
from brigade.functions.ranks import lower_median, value_ranks
from brigade.operators.views import delivered_orders, dish_line_totals, order_outlets, outlets
from brigade.sources.tables import Tables

DEFAULT_AS_OF = "2025-07-01 03:00:00"


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row through a broadcast equi-join."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


# --- sketches ---------------------------------------------------------------

def approx_daily_unique_customers(t: Tables, lg_size: int = 14) -> DataFrame:
    """Distinct customers per outlet and day, estimated with sketches that stay small for small groups."""
    return (
        delivered_orders(t)
        .groupBy("restaurant_id", utc_date("order_time").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_size)).alias("est_customers"),
        )
    )


def approx_delivery_time_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile delivery minutes per outlet (rank error 1 / accuracy)."""
    d = t.where(
        "deliveries",
        (F.col("status") == "delivered") & F.col("pickup_time").isNotNull() & F.col("actual_delivery_time").isNotNull(),
    ).select("order_id", minutes_between("actual_delivery_time", "pickup_time").alias("m"))
    q = d.join(order_outlets(t), "order_id").groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "restaurant_id", "deliveries",
        F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"), F.col("q")[2].alias("p99_minutes"),
    )


def approx_top_dishes(t: Tables, share: float = 0.01) -> DataFrame:
    """Dishes on at least ``share`` of all order lines, with their line counts.

    Dish cardinality is bounded by the menus, so the per-dish count combines
    map-side into a handful of rows per partition; the counts are exact.
    """
    per_dish = t.order_items.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = per_dish.agg(F.sum("est_lines").alias("L"))
    return _with_total(per_dish, total).where(F.col("est_lines") >= F.col("L") * F.lit(share)).select(
        "menu_item_id", "est_lines"
    )


# --- finance ----------------------------------------------------------------

def late_arrivals_by_day(t: Tables) -> DataFrame:
    """Outlet-days with delivered orders that arrived after that day's nightly close (03:00 UTC next day)."""
    o = delivered_orders(t).select("id", "restaurant_id", "total_amount", "created_at", utc_date("order_time").alias("d"))
    close = F.timestamp_micros(
        (F.unix_date("d").cast("long") + 1) * F.lit(MICROS_PER_DAY) + F.lit(3 * 3_600_000_000)
    )
    return (
        o.where(F.col("created_at") > close)
        .groupBy("restaurant_id", F.col("d").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("late_orders"), F.sum("total_amount").cast("decimal(20,2)").alias("late_revenue"))
    )


LATE_ARRIVALS_BY_DAY_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders)
SELECT restaurant_id, CAST(order_time AT TIME ZONE 'UTC' AS DATE) AS order_date, COUNT(DISTINCT id) AS late_orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS late_revenue
FROM o WHERE status = 'delivered'
  AND created_at > (CAST(order_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY + INTERVAL 3 HOUR) AT TIME ZONE 'UTC'
GROUP BY 1, 2
"""


def category_key(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def expense_breakdown(t: Tables) -> DataFrame:
    """Monthly expenses per outlet and normalised category."""
    return t.expenses.groupBy(
        "restaurant_id", month_start(F.col("date")).alias("month"), category_key(F.col("category")).alias("category_key")
    ).agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"), F.count(F.lit(1)).alias("entries"))


EXPENSE_BREAKDOWN_SQL = """
WITH e AS (SELECT DISTINCT * FROM expenses)
SELECT restaurant_id, date_trunc('month', date)::DATE AS month,
       lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category_key,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount, COUNT(*) AS entries
FROM e GROUP BY 1, 2, 3
"""


def order_total_reconciliation(t: Tables) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    lines = t.by_order("order_items").groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("line_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    o = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id", "total_amount")
    diff = (F.col("total_amount") - F.col("line_total")).cast("decimal(21,2)")
    return o.join(lines, "order_id").where(diff != 0).select(
        "order_id", "restaurant_id", "total_amount", "line_total", diff.alias("difference"), "lines"
    )


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT order_id, SUM(quantity * unit_price) AS line_total, COUNT(*) AS lines FROM oi GROUP BY 1)
SELECT o.id AS order_id, o.restaurant_id, o.total_amount, CAST(l.line_total AS DECIMAL(20,2)) AS line_total,
       CAST(o.total_amount - l.line_total AS DECIMAL(21,2)) AS difference, l.lines
FROM o JOIN l ON l.order_id = o.id WHERE o.total_amount - l.line_total <> 0
"""


# --- outlet days -----------------------------------------------------------

def restaurant_day_scorecard(t: Tables) -> DataFrame:
    """One line per outlet and UTC day joining sales, reviews and punctuality.

    The three sections are stacked and summed per outlet and day (no outer
    joins), then kept for outlets in the outlet table.
    """
    nul_l, nul_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    zero_money = F.lit(None).cast("decimal(10,2)")
    sales = delivered_orders(t).select(
        "restaurant_id", utc_date("order_time").alias("day"), F.lit(1).cast("long").alias("o"),
        F.col("total_amount").alias("rev"), nul_l.alias("r"), nul_d.alias("rating"), nul_l.alias("dd"),
        nul_l.alias("ontime"),
    )
    reviews = t.reviews.join(order_outlets(t), "order_id").select(
        "restaurant_id", utc_date("review_date").alias("day"), nul_l.alias("o"), zero_money.alias("rev"),
        F.lit(1).cast("long").alias("r"), F.col("rating").cast("double").alias("rating"), nul_l.alias("dd"),
        nul_l.alias("ontime"),
    )
    dels = t.where("deliveries", F.col("status") == "delivered").join(order_outlets(t), "order_id").select(
        "restaurant_id", utc_date("pickup_time").alias("day"), nul_l.alias("o"), zero_money.alias("rev"),
        nul_l.alias("r"), nul_d.alias("rating"), F.lit(1).cast("long").alias("dd"),
        (F.col("actual_delivery_time") <= F.col("estimated_delivery_time")).cast("long").alias("ontime"),
    )
    stacked = sales.unionByName(reviews).unionByName(dels).where(F.col("day").isNotNull())
    per_day = stacked.groupBy("restaurant_id", "day").agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(20,2)").alias("delivered_revenue"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("dd"), F.lit(0)).cast("long").alias("delivered_deliveries"),
        F.sum(F.coalesce("ontime", F.lit(0))).alias("on_time"),
    )
    known = t.restaurants.select(F.col("id").alias("restaurant_id"))
    return per_day.join(known, "restaurant_id", "left_semi").select(
        "restaurant_id", "day", "delivered_orders", "delivered_revenue", "reviews", "avg_rating",
        "delivered_deliveries", percent(F.col("on_time"), F.col("delivered_deliveries")).alias("on_time_rate"),
    )


RESTAURANT_DAY_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), rv AS (SELECT DISTINCT * FROM reviews),
dl AS (SELECT DISTINCT * FROM deliveries),
s AS (SELECT restaurant_id, CAST(order_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n, SUM(total_amount) AS rev
      FROM o WHERE status = 'delivered' GROUP BY 1, 2),
r AS (SELECT o.restaurant_id, CAST(rv.review_date AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n,
             AVG(rv.rating::DOUBLE) AS avg_rating
      FROM rv JOIN o ON o.id = rv.order_id GROUP BY 1, 2),
d AS (SELECT o.restaurant_id, CAST(dl.pickup_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n,
             COUNT(CASE WHEN dl.actual_delivery_time <= dl.estimated_delivery_time THEN 1 END) AS ontime
      FROM dl JOIN o ON o.id = dl.order_id WHERE dl.status = 'delivered' GROUP BY 1, 2),
k AS (SELECT restaurant_id, day FROM s UNION SELECT restaurant_id, day FROM r UNION SELECT restaurant_id, day FROM d)
SELECT k.restaurant_id, k.day, COALESCE(s.n, 0) AS delivered_orders,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(20,2)) AS delivered_revenue, COALESCE(r.n, 0) AS reviews, r.avg_rating,
       COALESCE(d.n, 0) AS delivered_deliveries, d.ontime::DOUBLE / NULLIF(d.n, 0) * 100 AS on_time_rate
FROM k JOIN restaurants x ON x.id = k.restaurant_id
LEFT JOIN s ON s.restaurant_id = k.restaurant_id AND s.day = k.day
LEFT JOIN r ON r.restaurant_id = k.restaurant_id AND r.day = k.day
LEFT JOIN d ON d.restaurant_id = k.restaurant_id AND d.day = k.day
WHERE k.day IS NOT NULL
"""


def weekly_demand_heatmap(t: Tables) -> DataFrame:
    """Orders and delivered revenue per outlet by ISO weekday and UTC hour."""
    o = t.customer_orders.select(
        "restaurant_id", utc_date("order_time").alias("d"), utc_hour("order_time").alias("hour_of_day"),
        F.when(F.col("status") == "delivered", F.col("total_amount")).alias("rev"),
    )
    g = o.groupBy("restaurant_id", iso_weekday(F.col("d")).alias("day_of_week"), "hour_of_day").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(20,2)").alias("delivered_revenue"),
        F.count_distinct("d").alias("active_days"),
    )
    return g.withColumn("avg_orders_per_active_day", F.col("total_orders") / F.col("active_days"))


WEEKLY_DEMAND_HEATMAP_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders)
SELECT restaurant_id, CAST(isodow(order_time AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
       CAST(extract(hour FROM order_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, COUNT(*) AS total_orders,
       CAST(COALESCE(SUM(CASE WHEN status = 'delivered' THEN total_amount END), 0) AS DECIMAL(20,2)) AS delivered_revenue,
       COUNT(DISTINCT CAST(order_time AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       COUNT(*)::DOUBLE / COUNT(DISTINCT CAST(order_time AT TIME ZONE 'UTC' AS DATE)) AS avg_orders_per_active_day
FROM o GROUP BY 1, 2, 3
"""


def order_fulfillment_times(t: Tables) -> DataFrame:
    """Minutes from order to first successful hand-over, per outlet and day: count, mean, median, max."""
    first_drop = t.where(
        "deliveries", (F.col("status") == "delivered") & F.col("actual_delivery_time").isNotNull()
    ).groupBy("order_id").agg(F.min("actual_delivery_time").alias("handed"))
    o = delivered_orders(t).select(F.col("id").alias("order_id"), "restaurant_id", "order_time").join(t.restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi")
    facts = o.join(first_drop, "order_id").select(
        "restaurant_id", utc_date("order_time").alias("order_date"),
        span_micros("handed", "order_time").alias("us"),
    )
    stats = facts.groupBy("restaurant_id", "order_date").agg(
        F.count(F.lit(1)).alias("fulfilled_orders"),
        (F.avg("us") / F.lit(float(MICROS_PER_MINUTE))).alias("avg_minutes"),
        (F.max("us") / F.lit(float(MICROS_PER_MINUTE))).alias("max_minutes"),
    )
    med = lower_median(facts, "us", ("restaurant_id", "order_date")).select(
        "restaurant_id", "order_date", (F.col("median") / F.lit(float(MICROS_PER_MINUTE))).alias("median_minutes")
    )
    return stats.join(med, ["restaurant_id", "order_date"]).select(
        "restaurant_id", "order_date", "fulfilled_orders", "avg_minutes", "median_minutes", "max_minutes"
    )


ORDER_FULFILLMENT_TIMES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), dl AS (SELECT DISTINCT * FROM deliveries),
f AS (SELECT order_id, MIN(actual_delivery_time) AS handed FROM dl
      WHERE status = 'delivered' AND actual_delivery_time IS NOT NULL GROUP BY 1),
x AS (SELECT o.restaurant_id, CAST(o.order_time AT TIME ZONE 'UTC' AS DATE) AS order_date,
             (epoch_us(f.handed) - epoch_us(o.order_time)) AS us
      FROM o JOIN f ON f.order_id = o.id WHERE o.status = 'delivered'
        AND o.restaurant_id IN (SELECT id FROM restaurants))
SELECT restaurant_id, order_date, COUNT(*) AS fulfilled_orders, AVG(us) / 60000000.0 AS avg_minutes,
       quantile_disc(us, 0.5) / 60000000.0 AS median_minutes, MAX(us) / 60000000.0 AS max_minutes
FROM x GROUP BY 1, 2
"""


def delivery_sla_breaches(t: Tables, threshold_minutes: float = 15) -> DataFrame:
    """Delivered deliveries later than their estimate by more than the threshold."""
    d = t.deliveries.where(
        (F.col("status") == "delivered")
        & F.col("actual_delivery_time").isNotNull()
        & F.col("estimated_delivery_time").isNotNull()
    ).select(
        F.col("id").alias("delivery_id"), "order_id", "driver_id",
        minutes_between("actual_delivery_time", "estimated_delivery_time").alias("delay_minutes"),
        span_micros("actual_delivery_time", "estimated_delivery_time").alias("us"),
    ).where(F.col("us") > F.lit(int(threshold_minutes * MICROS_PER_MINUTE)))
    return d.join(order_outlets(t), "order_id", "left").select(
        "delivery_id", "order_id", "restaurant_id", "driver_id", "delay_minutes"
    )


DELIVERY_SLA_BREACHES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), dl AS (SELECT DISTINCT * FROM deliveries)
SELECT dl.id AS delivery_id, dl.order_id, o.restaurant_id, dl.driver_id,
       (epoch_us(dl.actual_delivery_time) - epoch_us(dl.estimated_delivery_time)) / 60000000.0 AS delay_minutes
FROM dl LEFT JOIN o ON o.id = dl.order_id
WHERE dl.status = 'delivered' AND dl.actual_delivery_time IS NOT NULL AND dl.estimated_delivery_time IS NOT NULL
  AND epoch_us(dl.actual_delivery_time) - epoch_us(dl.estimated_delivery_time) > 15 * 60000000
"""


def review_response_backlog(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Negative reviews without response text at ``as_of``, with hours waited."""
    r = t.reviews.where(
        (F.col("rating") <= 2) & F.col("response").isNull() & (F.col("review_date") <= ts_lit(as_of))
    ).select(F.col("id").alias("review_id"), "order_id", "rating", "review_date")
    return r.join(order_outlets(t), "order_id").select(
        "review_id", "restaurant_id", "rating", "review_date",
        hours_between(ts_lit(as_of), F.col("review_date")).alias("hours_waiting"),
    )


REVIEW_RESPONSE_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), rv AS (SELECT DISTINCT * FROM reviews)
SELECT rv.id AS review_id, o.restaurant_id, rv.rating, rv.review_date,
       (epoch_us(TIMESTAMPTZ '2025-07-01 03:00:00+00') - epoch_us(rv.review_date)) / 3600000000.0 AS hours_waiting
FROM rv JOIN o ON o.id = rv.order_id
WHERE rv.rating <= 2 AND rv.response IS NULL AND rv.review_date <= TIMESTAMPTZ '2025-07-01 03:00:00+00'
"""


# --- customers --------------------------------------------------------------

def customer_cohort_retention(t: Tables) -> DataFrame:
    """Monthly cohorts by first delivered order and the share active in each later month."""
    active = delivered_orders(t).select("customer_id", month_start(utc_date("order_time")).alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, "customer_id")
    offsets = joined.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_percent"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
a AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(order_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month
      FROM o WHERE status = 'delivered'),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       s.cohort_size, COUNT(*) AS active_customers, COUNT(*)::DOUBLE / s.cohort_size * 100 AS retention_percent
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""


def customer_rfm_scores(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5, equal values scoring equally.

    A score is ``1 + floor(5 * L / N)`` where ``L`` counts customers strictly
    worse on that measure. ``L`` comes from a distributed exact rank of the
    distinct values, so no single task sorts all customers.
    """
    per = delivered_orders(t).groupBy("customer_id").agg(
        F.max("order_time").alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast("decimal(20,2)").alias("monetary"),
    ).select(
        "customer_id", "frequency", "monetary",
        micros("last").alias("last_us"),
    ).checkpoint()

    def score(value: str, name: str) -> DataFrame:
        r = value_ranks(per, value)
        s = (floor_div(F.col("n_less") * 5, F.col("n_group")) + 1).cast("int")
        return r.select(value, s.alias(name))

    # Customers with a larger recency are those whose last order is earlier.
    out = (
        per.join(score("last_us", "r_score"), "last_us")
        .join(score("frequency", "f_score"), "frequency")
        .join(score("monetary", "m_score"), "monetary")
    )
    return out.select(
        "customer_id",
        ((F.lit(_as_of_micros(as_of)) - F.col("last_us")) / F.lit(float(MICROS_PER_DAY))).alias("recency_days"),
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
        .alias("rfm_code"),
    )


def _as_of_micros(as_of: str) -> int:
    from brigade.functions.columns import instant_micros

    return instant_micros(as_of)


CUSTOMER_RFM_SCORES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
p AS (SELECT customer_id,
             (epoch_us(TIMESTAMPTZ '2025-07-01 03:00:00+00') - epoch_us(MAX(order_time))) / 86400000000.0 AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS monetary,
             MAX(order_time) AS last
      FROM o WHERE status = 'delivered' GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM p),
s AS (SELECT p.*,
        CAST(1 + floor(5 * (RANK() OVER (ORDER BY last ASC) - 1) / n.n) AS INTEGER) AS r_score,
        CAST(1 + floor(5 * (RANK() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
        CAST(1 + floor(5 * (RANK() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
      FROM p, n)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code
FROM s
"""


# --- menu ------------------------------------------------------------------

def menu_engineering(t: Tables) -> DataFrame:
    """Star, plowhorse, puzzle or dog per dish, by popularity and unit margin.

    Popular means a quantity share of at least 70 % of an even share; high
    margin means at least the outlet's quantity-weighted mean margin. Both are
    compared exactly, in integers and decimals.
    """
    sold = t.order_items.where(F.col("status") == "completed").groupBy("menu_item_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("qty")
    )
    dishes = t.menu_items.select(
        F.col("id").alias("menu_item_id"), "restaurant_id", (F.col("price") - F.col("cost")).alias("unit_margin")
    ).join(sold, "menu_item_id", "left").withColumn("qty", F.coalesce("qty", F.lit(0).cast("long")))
    per_outlet = dishes.groupBy("restaurant_id").agg(
        F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("dishes"),
        F.sum(F.col("qty").cast("decimal(20,0)") * F.col("unit_margin")).alias("weighted"),
    ).where(F.col("total_qty") > 0)
    j = dishes.join(per_outlet, "restaurant_id")
    popular = F.col("qty") * F.col("dishes") * 10 >= F.col("total_qty") * 7
    high = F.col("unit_margin") * F.col("total_qty").cast("decimal(20,0)") >= F.col("weighted")
    cls = (
        F.when(popular & high, "star").when(popular, "plowhorse").when(high, "puzzle").otherwise("dog")
    )
    return j.select(
        "menu_item_id", "restaurant_id", F.col("qty").alias("quantity_sold"),
        F.col("unit_margin").cast("decimal(11,2)").alias("unit_margin"),
        (F.col("qty") / F.col("total_qty")).alias("popularity_share"), cls.alias("menu_class"),
    )


MENU_ENGINEERING_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT menu_item_id, SUM(quantity) AS q FROM oi WHERE status = 'completed' GROUP BY 1),
d AS (SELECT m.id AS menu_item_id, m.restaurant_id, m.price - m.cost AS unit_margin, COALESCE(s.q, 0) AS q
      FROM menu_items m LEFT JOIN s ON s.menu_item_id = m.id),
p AS (SELECT restaurant_id, SUM(q) AS Q, COUNT(*) AS N, SUM(q * unit_margin) AS w FROM d GROUP BY 1 HAVING SUM(q) > 0)
SELECT d.menu_item_id, d.restaurant_id, d.q::BIGINT AS quantity_sold, CAST(d.unit_margin AS DECIMAL(11,2)) AS unit_margin,
       d.q::DOUBLE / p.Q AS popularity_share,
       CASE WHEN d.q * p.N * 10 >= p.Q * 7 AND d.unit_margin * p.Q >= p.w THEN 'star'
            WHEN d.q * p.N * 10 >= p.Q * 7 THEN 'plowhorse'
            WHEN d.unit_margin * p.Q >= p.w THEN 'puzzle' ELSE 'dog' END AS menu_class
FROM d JOIN p USING (restaurant_id)
"""


def dish_pair_affinity(t: Tables, min_orders: int = 20) -> DataFrame:
    """Dish pairs ordered together in at least ``min_orders`` baskets, with support, confidence and lift.

    A pair can reach ``min_orders`` only if both dishes do, so baskets are cut
    to frequent dishes before the self-join (the Apriori bound); only pairs of
    frequent dishes inside one basket are formed, and adaptive execution splits
    an oversized basket across tasks.
    """
    baskets = t.by_order("order_items").select("order_id", "menu_item_id").distinct()
    dish_orders = baskets.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = dish_orders.where(F.col("n") >= min_orders).select("menu_item_id")
    cut = baskets.join(frequent, "menu_item_id", "left_semi")
    a = cut.select("order_id", F.col("menu_item_id").alias("dish_a"))
    b = cut.select("order_id", F.col("menu_item_id").alias("dish_b"))
    pairs = a.join(b, "order_id").where(F.col("dish_a") < F.col("dish_b")).groupBy("dish_a", "dish_b").agg(
        F.count(F.lit(1)).alias("pair_orders")
    ).where(F.col("pair_orders") >= min_orders)
    total = baskets.agg(F.count_distinct("order_id").alias("T"))
    na = dish_orders.select(F.col("menu_item_id").alias("dish_a"), F.col("n").alias("na"))
    nb = dish_orders.select(F.col("menu_item_id").alias("dish_b"), F.col("n").alias("nb"))
    j = _with_total(pairs.join(na, "dish_a").join(nb, "dish_b"), total)
    support = F.col("pair_orders") / F.col("T")
    return j.select(
        "dish_a", "dish_b", "pair_orders", support.alias("support"),
        (F.col("pair_orders") / F.col("na")).alias("confidence_a_to_b"),
        (F.col("pair_orders") / F.col("nb")).alias("confidence_b_to_a"),
        (support / ((F.col("na") / F.col("T")) * (F.col("nb") / F.col("T")))).alias("lift"),
    )


DISH_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, menu_item_id FROM order_items),
n AS (SELECT menu_item_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS T FROM b),
p AS (SELECT x.menu_item_id AS dish_a, y.menu_item_id AS dish_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.menu_item_id < y.menu_item_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.dish_a, p.dish_b, p.pair_orders, p.pair_orders::DOUBLE / t.T AS support,
       p.pair_orders::DOUBLE / na.n AS confidence_a_to_b, p.pair_orders::DOUBLE / nb.n AS confidence_b_to_a,
       (p.pair_orders::DOUBLE / t.T) / ((na.n::DOUBLE / t.T) * (nb.n::DOUBLE / t.T)) AS lift
FROM p JOIN n na ON na.menu_item_id = p.dish_a JOIN n nb ON nb.menu_item_id = p.dish_b, t
"""


def json_field(column: str, name: str):
    """A field of a JSON object as text; null if the column holds anything else, such as an object with text after it."""
    alone = F.json_array_length(F.concat(F.lit("["), column, F.lit("]"))) == 1
    return F.when(alone, F.get_json_object(column, f"$.{name}"))


def customer_demographics(t: Tables) -> DataFrame:
    """What customers buy by home city, stated diet and cuisine, over delivered orders.

    Orders are summed per customer and cuisine first, so a customer with very
    many orders is one row per cuisine when homes and diets are looked up.
    """
    cuisines = t.restaurants.select(F.col("id").alias("restaurant_id"), "cuisine_type")
    people = t.customers.select(F.col("id").alias("customer_id"), json_field("address", "city").alias("city"),
                                json_field("preferences", "diet").alias("diet"))
    bought = delivered_orders(t).join(cuisines, "restaurant_id").groupBy("customer_id", "cuisine_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    groups = bought.join(people, "customer_id").groupBy("city", "diet", "cuisine_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return groups.withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("city", "diet"))))


CUSTOMER_DEMOGRAPHICS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), g AS (
  SELECT c.address ->> '$.city' AS city, c.preferences ->> '$.diet' AS diet, r.cuisine_type,
         COUNT(DISTINCT c.id) AS customers, COUNT(*) AS orders, SUM(o.total_amount) AS revenue
  FROM o JOIN customers c ON c.id = o.customer_id JOIN restaurants r ON r.id = o.restaurant_id
  WHERE o.status = 'delivered' GROUP BY 1, 2, 3)
SELECT *, revenue::DOUBLE / NULLIF(SUM(revenue) OVER (PARTITION BY city, diet), 0)::DOUBLE AS revenue_share FROM g
"""
