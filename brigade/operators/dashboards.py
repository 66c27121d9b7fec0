"""Tables behind the executive and sales dashboards.

Chain-wide monthly headline figures, top dishes and top locations with their
revenue share, and revenue per map grid cell. Top-n lists use a sorted limit,
which keeps only ``n`` rows per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import month_start, percent, utc_date
from brigade.operators.insights import _with_total
from brigade.operators.views import delivered_orders, dish_line_totals, outlets
from brigade.sources.tables import Tables


def executive_summary(t: Tables) -> DataFrame:
    """Monthly delivered revenue, orders, customers, expenses, net profit and margin for the chain."""
    rev = delivered_orders(t).groupBy(month_start(utc_date("order_time")).alias("month")).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    spend = t.expenses.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.sum("amount").cast("decimal(20,2)").alias("spent")
    )
    exp = F.coalesce(F.col("spent"), F.lit(0).cast("decimal(20,2)"))
    net = (F.col("total_revenue") - exp).cast("decimal(21,2)")
    return rev.join(spend, "month", "left").select(
        "month", "total_revenue", "total_orders", "unique_customers",
        (F.col("total_revenue").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        exp.alias("total_expenses"), net.alias("net_profit"),
        percent(net, F.col("total_revenue")).alias("profit_margin_percent"),
    )


EXECUTIVE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), e AS (SELECT DISTINCT * FROM expenses),
r AS (SELECT date_trunc('month', CAST(order_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month,
             SUM(total_amount) AS rev, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS c
      FROM o WHERE status = 'delivered' GROUP BY 1),
x AS (SELECT date_trunc('month', date)::DATE AS month, SUM(amount) AS spent FROM e GROUP BY 1)
SELECT r.month, CAST(r.rev AS DECIMAL(20,2)) AS total_revenue, r.n AS total_orders, r.c AS unique_customers,
       r.rev::DOUBLE / r.n AS avg_order_value, CAST(COALESCE(x.spent, 0) AS DECIMAL(20,2)) AS total_expenses,
       CAST(r.rev - COALESCE(x.spent, 0) AS DECIMAL(21,2)) AS net_profit,
       CAST(r.rev - COALESCE(x.spent, 0) AS DOUBLE) / NULLIF(r.rev::DOUBLE, 0) * 100 AS profit_margin_percent
FROM r LEFT JOIN x USING (month)
"""


def _ranked(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())))


def top_dishes(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` dishes with the most lifetime line revenue, with rank and revenue share."""
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("name").alias("item_name"), "restaurant_id").join(outlets(t), "restaurant_id")
    sold = dish_line_totals(t).select("menu_item_id", F.col("line_revenue").cast("decimal(20,2)").alias("total_revenue"))
    dishes = menu.join(sold, "menu_item_id")
    total = dishes.agg(F.sum("total_revenue").alias("all_revenue"))
    top = _with_total(_ranked(dishes, "total_revenue", "menu_item_id", n), total)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "menu_item_id", "item_name", "restaurant_name", "total_revenue",
        percent(F.col("total_revenue"), F.col("all_revenue")).alias("revenue_share_percent"),
    )


TOP_DISHES_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items),
d AS (SELECT m.id AS menu_item_id, m.name AS item_name, r.name AS restaurant_name,
             CAST(SUM(oi.quantity * oi.unit_price) AS DECIMAL(20,2)) AS total_revenue
      FROM menu_items m JOIN restaurants r ON r.id = m.restaurant_id JOIN oi ON oi.menu_item_id = m.id
      GROUP BY 1, 2, 3)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, menu_item_id) AS INTEGER) AS rank, menu_item_id, item_name,
       restaurant_name, total_revenue, total_revenue::DOUBLE / SUM(total_revenue::DOUBLE) OVER () * 100
         AS revenue_share_percent
FROM d ORDER BY rank LIMIT 10
"""


def top_locations(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` outlets with the most delivered revenue, with rank, share and coordinates."""
    rev = delivered_orders(t).groupBy("restaurant_id").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue")
    )
    places = t.restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
    )
    named = rev.join(places, "restaurant_id")
    total = named.agg(F.sum("total_revenue").alias("all_revenue"))
    top = _with_total(_ranked(named, "total_revenue", "restaurant_id", n), total)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "restaurant_id", "restaurant_name", "lon", "lat", "total_revenue",
        percent(F.col("total_revenue"), F.col("all_revenue")).alias("revenue_share_percent"),
    )


TOP_LOCATIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
d AS (SELECT r.id AS restaurant_id, r.name AS restaurant_name, r.location.lon AS lon, r.location.lat AS lat,
             CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
      FROM o JOIN restaurants r ON r.id = o.restaurant_id WHERE o.status = 'delivered' GROUP BY 1, 2, 3, 4)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, restaurant_id) AS INTEGER) AS rank, restaurant_id,
       restaurant_name, lon, lat, total_revenue,
       total_revenue::DOUBLE / SUM(total_revenue::DOUBLE) OVER () * 100 AS revenue_share_percent
FROM d ORDER BY rank LIMIT 10
"""


def revenue_by_area(t: Tables, cell_degrees: float = 0.1) -> DataFrame:
    """Delivered revenue, orders and outlets per square map cell of outlet locations."""
    per_outlet = delivered_orders(t).groupBy("restaurant_id").agg(
        F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    cells = t.restaurants.where(F.col("location").isNotNull()).select(
        F.col("id").alias("restaurant_id"),
        F.floor(F.col("location.lon") / F.lit(float(cell_degrees))).alias("cell_x"),
        F.floor(F.col("location.lat") / F.lit(float(cell_degrees))).alias("cell_y"),
    )
    return per_outlet.join(cells, "restaurant_id").groupBy("cell_x", "cell_y").agg(
        F.sum("rev").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("n").alias("total_orders"),
        F.count(F.lit(1)).alias("outlets"),
    )


REVENUE_BY_AREA_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders)
SELECT CAST(floor(r.location.lon / 0.1) AS BIGINT) AS cell_x, CAST(floor(r.location.lat / 0.1) AS BIGINT) AS cell_y,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_revenue, COUNT(DISTINCT o.id) AS total_orders,
       COUNT(DISTINCT r.id) AS outlets
FROM o JOIN restaurants r ON r.id = o.restaurant_id
WHERE o.status = 'delivered' AND r.location IS NOT NULL
GROUP BY 1, 2
"""
