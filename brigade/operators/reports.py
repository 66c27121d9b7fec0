"""Daily revenue, staff efficiency and the nested performance report.

Each runs for every outlet (or employee) at once, starting from the key
table so that a key without activity still gets its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import (
    MICROS_PER_MINUTE,
    date_lit,
    day_start_lit,
    floor_div,
    mean_money,
    parse_day,
    parse_instant,
    percent,
    round_div_half_away,
    span_micros,
    utc_date,
)
from brigade.operators.orders import FINISHED
from brigade.sources.tables import Tables

DEFAULT_DAY = "2025-06-30"


def _day_range(col: str, start, end_inclusive):
    s, e = parse_day(start), parse_day(end_inclusive)
    return (F.col(col) >= day_start_lit(s)) & (F.col(col) < day_start_lit(e + dt.timedelta(days=1)))


def calculate_daily_revenue(t: Tables, day=DEFAULT_DAY, restaurant_id: str | None = None) -> DataFrame:
    """Delivered revenue, order count and mean order value on one UTC day, per outlet.

    Every outlet gets a row, with zeros when it had no delivered order. The
    day filter is a range on the stored timestamp, so it reaches the scan.
    """
    d = parse_day(day)
    orders = t.where("customer_orders", (F.col("status") == "delivered") & _day_range("order_time", d, d))
    per_outlet = orders.groupBy("restaurant_id").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n")
    )
    keys = t.restaurants.select(F.col("id").alias("restaurant_id"))
    if restaurant_id is not None:
        keys = keys.where(F.col("restaurant_id") == restaurant_id)
    zero = F.lit(0).cast("decimal(10,2)")
    return keys.join(per_outlet, "restaurant_id", "left").select(
        "restaurant_id",
        date_lit(d).alias("revenue_date"),
        F.coalesce(F.col("revenue").cast("decimal(10,2)"), zero).alias("total_revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("order_count"),
        F.when(F.col("n") > 0, mean_money(F.col("revenue"), F.col("n"))).otherwise(zero).alias("avg_order_value"),
    )


CALCULATE_DAILY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
d AS (SELECT restaurant_id, SUM(total_amount) AS revenue, COUNT(*) AS n FROM o
      WHERE status = 'delivered' AND CAST(order_time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-30'
      GROUP BY 1)
SELECT r.id AS restaurant_id, DATE '2025-06-30' AS revenue_date,
       CAST(COALESCE(d.revenue, 0) AS DECIMAL(10,2)) AS total_revenue, CAST(COALESCE(d.n, 0) AS INTEGER) AS order_count,
       CAST(COALESCE(sign(d.revenue * 100) * ((abs(d.revenue * 100)::BIGINT * 2 + d.n) // (2 * d.n)), 0) / 100
            AS DECIMAL(10,2)) AS avg_order_value
FROM restaurants r LEFT JOIN d ON d.restaurant_id = r.id
"""


def daily_summaries(t: Tables, as_of: str = "2025-07-01 03:00:00") -> DataFrame:
    """The summary the nightly close logs for yesterday, per active outlet."""
    d = parse_instant(as_of).date() - dt.timedelta(days=1)
    active = t.restaurants.where(F.col("status") == "active").select(F.col("id").alias("restaurant_id"))
    figures = calculate_daily_revenue(t, d)
    return figures.join(active, "restaurant_id", "left_semi").select(
        "restaurant_id",
        F.col("revenue_date").alias("summary_date"),
        "total_revenue",
        "order_count",
        "avg_order_value",
    )


DAILY_SUMMARIES_SQL = CALCULATE_DAILY_REVENUE_SQL.replace(
    "FROM restaurants r LEFT JOIN d ON d.restaurant_id = r.id",
    "FROM restaurants r LEFT JOIN d ON d.restaurant_id = r.id WHERE r.status = 'active'",
).replace("AS revenue_date", "AS summary_date")


def daily_closes(t: Tables, as_of: str = "2025-07-01 03:00:00", restaurant_id: str | None = None) -> DataFrame:
    """What closing every past day of each active outlet gives, one row per outlet and day, days without orders included.

    ``archived_orders`` are the day's finished orders, ``open_orders`` those of this and earlier days that stay live.
    Orders are summed per outlet and day first, so running totals pass over one short row a day.
    """
    day = utc_date("order_time")
    orders = t.where("customer_orders", F.col("order_time") < day_start_lit(parse_instant(as_of).date()))
    delivered, finished = F.col("status") == "delivered", F.coalesce(F.col("status").isin(*FINISHED), F.lit(False))
    per_day = orders.groupBy("restaurant_id", day.alias("summary_date")).agg(
        F.sum(F.when(delivered, F.col("total_amount"))).alias("revenue"), F.count_if(delivered).alias("n"),
        F.count_if(finished).alias("archived"), F.count_if(~finished).alias("open"))
    outlets = t.restaurants.where(F.col("status") == "active").select(F.col("id").alias("restaurant_id"))
    if restaurant_id is not None:
        outlets = outlets.where(F.col("restaurant_id") == restaurant_id)
    last = parse_instant(as_of).date() - dt.timedelta(days=1)
    first = t.raw("customer_orders").select(F.least(F.min(day), date_lit(last))).first()[0] or last
    outlets = outlets.withColumn("summary_date", F.explode(F.sequence(date_lit(first), date_lit(last))))
    so_far = Window.partitionBy("restaurant_id").orderBy("summary_date")
    zero = F.lit(0).cast("decimal(10,2)")
    revenue = F.coalesce(F.col("revenue").cast("decimal(10,2)"), zero)
    return outlets.join(per_day, ["restaurant_id", "summary_date"], "left").select(
        "restaurant_id", "summary_date", revenue.alias("total_revenue"), F.coalesce("n", F.lit(0)).cast("int").alias("order_count"),
        F.when(F.col("n") > 0, mean_money(F.col("revenue"), F.col("n"))).otherwise(zero).alias("avg_order_value"),
        F.coalesce("archived", F.lit(0)).cast("long").alias("archived_orders"),
        F.coalesce(F.sum("open").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.sum(revenue).over(so_far).cast("decimal(20,2)").alias("revenue_to_date"))


DAILY_CLOSES_SQL = """
WITH o AS (SELECT DISTINCT *, CAST(order_time AT TIME ZONE 'UTC' AS DATE) AS d FROM customer_orders),
days AS (SELECT CAST(UNNEST(generate_series((SELECT MIN(d) FROM o), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
c AS (SELECT r.id, days.d,
             COALESCE(SUM(total_amount) FILTER (o.status = 'delivered'), 0) AS revenue,
             COUNT(*) FILTER (o.status = 'delivered') AS n,
             COUNT(*) FILTER (o.status IN ('delivered', 'cancelled')) AS archived,
             COUNT(o.id) FILTER (o.status NOT IN ('delivered', 'cancelled')) AS still_open
      FROM restaurants r CROSS JOIN days LEFT JOIN o ON o.restaurant_id = r.id AND o.d = days.d
      WHERE r.status = 'active' GROUP BY 1, 2)
SELECT id AS restaurant_id, d AS summary_date, CAST(revenue AS DECIMAL(10,2)) AS total_revenue, CAST(n AS INTEGER) AS order_count,
       CAST(CASE WHEN n > 0 THEN (CAST(revenue * 100 AS BIGINT) * 2 + n) // (2 * n) ELSE 0 END / 100 AS DECIMAL(10,2)) AS avg_order_value,
       archived AS archived_orders, CAST(SUM(still_open) OVER w AS BIGINT) AS open_orders,
       CAST(SUM(revenue) OVER w AS DECIMAL(20,2)) AS revenue_to_date
FROM c WINDOW w AS (PARTITION BY id ORDER BY d)
"""


def calculate_staff_efficiency(t: Tables, day=DEFAULT_DAY, staff_id: str | None = None) -> DataFrame:
    """Orders processed, mean prep minutes and a 1 to 5 score per employee for one day.

    Lines are those *created* that UTC day; every employee is credited with all
    the lines of their outlet. The score uses the unrounded
    mean, compared exactly in integer microseconds.
    """
    d = parse_day(day)
    lines = t.where("order_items", _day_range("created_at", d, d)).select(
        "order_id", span_micros("updated_at", "created_at").alias("prep")
    )
    outlet = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id")
    per_outlet = lines.join(outlet, "order_id").groupBy("restaurant_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("prep").alias("prep"), F.count("prep").alias("n")
    )
    staff = t.staff.select(F.col("id").alias("staff_id"), "restaurant_id")
    if staff_id is not None:
        staff = staff.where(F.col("staff_id") == staff_id)
    joined = staff.join(per_outlet, "restaurant_id", "left")
    n, prep = F.col("n"), F.col("prep")
    per_minute = F.lit(MICROS_PER_MINUTE)
    rounded = (round_div_half_away(prep * 100, n * per_minute).cast("decimal(20,0)") / 100).cast("decimal(10,2)")

    def within(minutes: int):
        return prep <= n * per_minute * minutes

    score = (
        F.when(~(n > 0), 1)
        .when(within(15), 5)
        .when(within(20), 4)
        .when(within(25), 3)
        .when(within(30), 2)
        .otherwise(1)
    )
    return joined.select(
        "staff_id",
        F.coalesce("orders", F.lit(0)).cast("int").alias("orders_processed"),
        F.when(n > 0, rounded).alias("avg_processing_time"),
        F.coalesce(score, F.lit(1)).cast("decimal(5,2)").alias("efficiency_score"),
    )


CALCULATE_STAFF_EFFICIENCY_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders), oi AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT o.restaurant_id, oi.order_id, epoch_us(oi.updated_at) - epoch_us(oi.created_at) AS prep
      FROM oi JOIN o ON o.id = oi.order_id
      WHERE CAST(oi.created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-30'),
p AS (SELECT restaurant_id, COUNT(DISTINCT order_id) AS orders, SUM(prep)::HUGEINT AS prep, COUNT(prep) AS n
      FROM l GROUP BY 1)
SELECT s.id AS staff_id, CAST(COALESCE(p.orders, 0) AS INTEGER) AS orders_processed,
       CASE WHEN p.n > 0 THEN CAST(sign(p.prep) * ((abs(p.prep) * 200 + p.n * 60000000)
            // (2 * p.n * 60000000)) / 100 AS DECIMAL(10,2)) END AS avg_processing_time,
       CAST(CASE WHEN COALESCE(p.n, 0) = 0 THEN 1
            WHEN p.prep <= p.n * 60000000 * 15 THEN 5 WHEN p.prep <= p.n * 60000000 * 20 THEN 4
            WHEN p.prep <= p.n * 60000000 * 25 THEN 3 WHEN p.prep <= p.n * 60000000 * 30 THEN 2
            ELSE 1 END AS DECIMAL(5,2)) AS efficiency_score
FROM staff s LEFT JOIN p ON p.restaurant_id = s.restaurant_id
"""


def generate_performance_report(t: Tables, start=DEFAULT_DAY, end=DEFAULT_DAY,
                                restaurant_id: str | None = None) -> DataFrame:
    """One nested JSON report per outlet for an inclusive UTC date range.

    Sections: revenue over orders of *any* status by order
    day; satisfaction over reviews by review day; operations over lines by
    order day, left-joined to the order's deliveries (so prep time is weighted
    by delivery count and the on-time rate is over all those deliveries);
    inventory over current stock, ignoring the period; expenses by expense
    date, with staff and inventory categories. Each section is one grouped
    aggregate per outlet, left-joined from the outlet table, so an outlet
    without activity gets counts of 0 and nulls elsewhere.
    """
    s, e = parse_day(start), parse_day(end)
    outlets = t.restaurants.select(F.col("id").alias("restaurant_id"))
    if restaurant_id is not None:
        outlets = outlets.where(F.col("restaurant_id") == restaurant_id)
    orders = t.where("customer_orders", _day_range("order_time", s, e))
    revenue = orders.groupBy("restaurant_id").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
    )
    outlet_of = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id")
    reviews = t.where("reviews", _day_range("review_date", s, e)).join(outlet_of, "order_id")
    satisfaction = reviews.groupBy("restaurant_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        percent(F.count_if(F.col("rating") >= 4), F.count(F.lit(1))).alias("satisfaction_rate"),
    )
    period_orders = orders.select(F.col("id").alias("order_id"), "restaurant_id")
    per_order_lines = t.by_order("order_items", period_orders).groupBy("order_id").agg(
        F.sum(span_micros("updated_at", "created_at")).alias("prep"),
        F.count(span_micros("updated_at", "created_at")).alias("prep_n"),
    )
    per_order_deliveries = t.by_order("deliveries", period_orders).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if((F.col("status") == "delivered")
                   & (F.col("actual_delivery_time") <= F.col("estimated_delivery_time"))).alias("on_time"),
    )
    ops_rows = period_orders.join(per_order_lines, "order_id").join(per_order_deliveries, "order_id", "left")
    weight = F.greatest(F.coalesce(F.col("deliveries"), F.lit(0)), F.lit(1))
    operations = ops_rows.groupBy("restaurant_id").agg(
        F.sum(F.col("prep") * weight).alias("prep"),
        F.sum(F.col("prep_n") * weight).alias("prep_n"),
        F.sum(F.coalesce("deliveries", F.lit(0))).alias("deliveries"),
        F.sum(F.coalesce("on_time", F.lit(0))).alias("on_time"),
    ).select(
        "restaurant_id",
        F.when(F.col("prep_n") > 0, F.col("prep") / F.col("prep_n") / F.lit(float(MICROS_PER_MINUTE))).alias(
            "avg_preparation_time"
        ),
        percent(F.col("on_time"), F.col("deliveries")).alias("on_time_delivery_rate"),
    )
    level = F.col("reorder_level")
    inventory = t.inventory_items.groupBy("restaurant_id").agg(
        F.count_if(F.col("quantity") <= level).alias("low_stock_items"),
        F.avg(F.when(level != 0, F.col("quantity").cast("double") / level.cast("double") * 100)).alias(
            "avg_stock_level"
        ),
    )
    spend = t.where("expenses", (F.col("date") >= date_lit(s)) & (F.col("date") <= date_lit(e))).groupBy(
        "restaurant_id"
    ).agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_expenses"),
        F.sum(F.when(F.col("category") == "staff", F.col("amount")).otherwise(0)).cast("decimal(20,2)").alias("staff_expenses"),
        F.sum(F.when(F.col("category") == "inventory", F.col("amount")).otherwise(0)).cast("decimal(20,2)").alias(
            "inventory_expenses"
        ),
    )
    r = (
        outlets.join(revenue, "restaurant_id", "left")
        .join(satisfaction, "restaurant_id", "left")
        .join(operations, "restaurant_id", "left")
        .join(inventory, "restaurant_id", "left")
        .join(spend, "restaurant_id", "left")
    )
    margin = percent(F.col("total_revenue") - F.col("total_expenses"), F.col("total_revenue"))
    report = F.struct(
        F.struct(date_lit(s).cast("string").alias("start_date"), date_lit(e).cast("string").alias("end_date")).alias(
            "period"
        ),
        F.struct(
            F.col("total_revenue").cast("double").alias("total_revenue"),
            F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
            F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
            "avg_order_value",
        ).alias("revenue"),
        F.struct("avg_rating", "satisfaction_rate").alias("customer_satisfaction"),
        F.struct("avg_preparation_time", "on_time_delivery_rate").alias("operations"),
        F.struct(F.coalesce("low_stock_items", F.lit(0)).alias("low_stock_items"), "avg_stock_level").alias(
            "inventory"
        ),
        F.struct(
            F.col("total_expenses").cast("double").alias("total_expenses"),
            F.col("staff_expenses").cast("double").alias("staff_expenses"),
            F.col("inventory_expenses").cast("double").alias("inventory_expenses"),
            margin.alias("profit_margin"),
        ).alias("expenses"),
    )
    return r.select(
        "restaurant_id",
        date_lit(s).alias("start_date"),
        date_lit(e).alias("end_date"),
        F.to_json(report, {"ignoreNullFields": "false"}).alias("report_data"),
    )
