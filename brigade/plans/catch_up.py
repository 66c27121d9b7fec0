"""Bring the stored views up to date from a batch of new and changed rows.

A changed row can only touch some rows of a view: those of its outlet and day,
its dish or its customer. Only these are computed again, from the facts behind
them; all others are carried over. Windows over a view's own rows (the previous
day's revenue, the seven-day mean) are taken again from the merged view, which
needs no facts. Because touched rows are computed afresh and never added up, a
batch that is applied twice, in parts or late gives the same views.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import day_start_lit, days_between, month_start, ts_lit, utc_date
from brigade.operators import views as V
from brigade.plans.jobs import DEFAULT_AS_OF, published_view
from brigade.session import run_folder
from brigade.sources import sinks
from brigade.sources.schema import KEYS
from brigade.sources.tables import Tables

# Tables whose changes can be followed. A changed outlet, dish, employee or customer needs a full refresh.
FOLLOWED = ("customer_orders", "order_items", "reviews", "deliveries", "expenses", "inventory_items")

# What identifies a row of each view.
VIEW_KEYS = {
    "daily_revenue": ["restaurant_id", "order_date"],
    "kitchen_performance": ["kitchen_id", "operation_date"],
    "menu_performance": ["menu_item_id"],
    "customer_insights": ["customer_id"],
    "delivery_performance": ["driver_id", "restaurant_name", "delivery_date"],
    "inventory_analysis": ["inventory_item_id"],
    "staff_performance": ["staff_id", "work_date"],
    "feedback_analysis": ["restaurant_name", "review_date"],
    "financial_performance": ["restaurant_id", "month"],
    "peak_hours_analysis": ["restaurant_name", "order_date", "hour_of_day"],
}


def matching(df: DataFrame, cells: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose values are among ``cells`` (or, with ``left_anti``, are not); null matches null."""
    renamed = cells.select(*[F.col(c).alias(f"_{c}") for c in cells.columns])
    return df.join(renamed, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cells.columns]), how)


class Batch:
    """The stored tables together with the new and changed rows of a batch."""

    def __init__(self, t: Tables, changed: dict[str, DataFrame]):
        if set(changed) - set(FOLLOWED):
            raise ValueError(f"changes of {sorted(set(changed) - set(FOLLOWED))} need a full refresh of the views")
        self.t = t
        folder = run_folder(t.spark, "batch")
        self.rows = {name: sinks.write_table(changed[name].dropDuplicates([KEYS[name]]).select(*t.raw(name).columns), os.path.join(folder, name))
                     if name in changed else t.raw(name).where(F.lit(False)) for name in FOLLOWED}

    def after(self, name: str, condition="true") -> DataFrame:
        """A table with the batch applied: a row of the batch takes the place of the stored row with its key."""
        new, key = self.rows[name], KEYS[name]
        kept = self.t.where(name, condition).join(new.select(key), key, "left_anti")
        return kept.unionByName(new.where(condition)).select(*new.columns)

    def versions(self, name: str) -> DataFrame:
        """The rows of the batch and the stored rows that they replace."""
        new, key = self.rows[name], KEYS[name]
        return self.t.table(name).join(new.select(key), key, "left_semi").select(*new.columns).unionByName(new)


def touched_rows(batch: Batch, as_of: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each view, the rows to compute again (named by some of its columns) and what they are now, except for daily
    and monthly figures over other view rows."""
    t, spark = batch.t, batch.t.spark
    folder = run_folder(spark, "touched")
    store = lambda df, name: sinks.write_table(df, os.path.join(folder, name))
    outlets = V.outlets(t)
    cells = lambda df, day: df.join(outlets, "restaurant_id").select("restaurant_name", day.alias("day")).distinct()
    called = lambda df, name: df.withColumnRenamed("day", name)

    orders = store(batch.versions("customer_orders").select("id", "restaurant_id", "customer_id", "order_time").distinct(), "orders")
    lines = store(batch.versions("order_items").select("order_id", "menu_item_id").distinct(), "lines")
    # An order that moved to another outlet or day counts for both.
    places = (batch.after("customer_orders").select("id", "restaurant_id", "order_time")
              .unionByName(orders.drop("customer_id")).withColumnRenamed("id", "order_id"))
    order_ids = orders.select(F.col("id").alias("order_id")).distinct()

    sale_days = store(cells(orders, utc_date("order_time")), "sale_days")
    late_lines = places.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    work_days = store(cells(late_lines, utc_date("order_time")).unionByName(sale_days).distinct(), "work_days")

    first, last = work_days.agg(F.min("day"), F.max(F.date_add("day", 1))).first()
    when = F.col("order_time")
    span = when.isNull() if first is None else when.isNull() | ((when >= day_start_lit(first)) & (when < day_start_lit(last)))
    near = batch.after("customer_orders", span).join(outlets, "restaurant_id").withColumn("day", utc_date("order_time"))
    near = store(matching(near, work_days).select("id", "restaurant_id", "customer_id", "order_time", "status", "total_amount"), "near_orders")
    near_lines = batch.after("order_items").join(near.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    days = t.with_tables(customer_orders=near, order_items=store(near_lines, "near_lines"))

    def about_orders(name: str, day: str) -> tuple[DataFrame, DataFrame]:
        """Days on which outlets have changed rows of a table about orders, and all its rows of these days."""
        moved = batch.after(name).join(order_ids, "order_id", "left_semi")
        pool = batch.versions(name).unionByName(moved).select("order_id", utc_date(day).alias("day")).distinct()
        touched = store(cells(pool.join(places.select("order_id", "restaurant_id"), "order_id"), F.col("day")), name)
        rows = batch.after(name).withColumn("day", utc_date(day))
        return touched, matching(rows, touched.select("day").distinct()).drop("day")

    delivery_days, deliveries = about_orders("deliveries", "pickup_time")
    review_days, reviews = about_orders("reviews", "review_date")
    all_orders = t.with_tables(customer_orders=batch.after("customer_orders"), deliveries=deliveries, reviews=reviews)

    dishes = lines.select("menu_item_id").distinct()
    menu = t.with_tables(menu_items=t.menu_items.join(dishes, t.menu_items.id == dishes.menu_item_id, "left_semi"),
                         order_items=batch.after("order_items").join(dishes, "menu_item_id", "left_semi"))
    people = orders.select("customer_id").distinct()
    theirs = t.with_tables(customer_orders=batch.after("customer_orders").join(people, "customer_id", "left_semi"))
    stock = batch.rows["inventory_items"]

    spent = cells(batch.versions("expenses"), month_start(F.col("date")))
    months = store(sale_days.select("restaurant_name", month_start(F.col("day")).alias("day")).unionByName(spent).distinct(), "months")
    return {
        "daily_revenue": (called(sale_days, "order_date"), V.daily_revenue(days)),
        "kitchen_performance": (called(work_days, "operation_date"), V.kitchen_performance(days)),
        "menu_performance": (dishes, V.menu_performance(menu)),
        "customer_insights": (people, V.customer_insights(theirs, as_of)),
        "delivery_performance": (called(delivery_days, "delivery_date"), V.delivery_performance(all_orders)),
        "inventory_analysis": (stock.select(F.col("id").alias("inventory_item_id")), V.inventory_analysis(t.with_tables(inventory_items=stock), as_of)),
        "staff_performance": (called(work_days, "work_date"), V.staff_performance(days)),
        "feedback_analysis": (called(review_days, "review_date"), V.feedback_analysis(all_orders)),
        "financial_performance": (called(months, "month"), None),
        "peak_hours_analysis": (called(work_days, "order_date"), V.peak_hours_analysis(days)),
    }


def monthly_figures(batch: Batch, months: DataFrame, daily: DataFrame) -> DataFrame:
    """Finance rows of ``months``, with revenue summed from the daily revenue view instead of from orders."""
    of_month = lambda df, day: matching(df.withColumn("month", month_start(F.col(day))), months)
    sales = of_month(daily, "order_date").select(
        "restaurant_id", F.lit("delivered").alias("status"), F.col("total_revenue").alias("total_amount"),
        F.timestamp_micros(F.unix_date("order_date").cast("long") * F.lit(86_400_000_000)).alias("order_time"))
    spend = of_month(batch.after("expenses").join(V.outlets(batch.t), "restaurant_id"), "date")
    return V.financial_performance(batch.t.with_tables(customer_orders=sales, expenses=spend))


def finish(name: str, rows: DataFrame, as_of: str) -> DataFrame:
    """Take again what a view row owes to its neighbours or to the clock."""
    if name == "daily_revenue":
        return V.with_growth(rows)
    if name == "staff_performance":
        return V.with_rolling_mean(rows, "staff_id")
    if name == "customer_insights":
        return rows.withColumn("days_since_last_order", days_between(ts_lit(as_of), F.col("last_order_date")))
    if name == "inventory_analysis":
        return rows.withColumn("days_until_expiry", V.days_until(F.col("expiry_date"), as_of))
    return rows


def difference(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows a view has, and how many are new or have another value than before."""
    key = VIEW_KEYS[name]
    values = [f for f in new.schema.fields if f.name not in key]
    before = old.select(*[F.col(c).alias(f"_{c}") for c in old.columns], F.lit(True).alias("_stored"))
    joined = new.join(before, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left")

    def differs(field):
        a, b = F.col(field.name), F.col(f"_{field.name}")
        if field.dataType.typeName() != "double":
            return ~a.eqNullSafe(b)
        return F.coalesce(F.abs(a - b) >= 1e-6, a.isNull() != b.isNull())

    known = F.col("_stored").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(~known).alias("rows_added"),
        F.count_if(known & reduce(lambda a, b: a | b, map(differs, values))).alias("rows_changed"),
    ).select(F.lit(name).alias("view_name"), "*")


def update_views(t: Tables, changed: dict[str, DataFrame], out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply a batch to the ten views published under ``out``, publish them together and count what it touched.

    ``t`` holds the tables as they were before the batch (or after it: the result is the same), and ``changed`` the new
    and changed rows by table. Readers see the old views until all ten new ones are stored.
    """
    spark, run = t.spark, sinks.new_run_id()
    t = t.snapshot(V.FACTS)
    batch = Batch(t, changed)
    old = {name: published_view(spark, out, name) for name in V.VIEWS}
    new = {}
    for name, (cells, fresh) in touched_rows(batch, as_of).items():
        if fresh is None:
            fresh = monthly_figures(batch, cells, new["daily_revenue"])
        rows = matching(old[name], cells, "left_anti").unionByName(matching(fresh, cells))
        new[name] = sinks.write_table(finish(name, rows, as_of).select(*old[name].columns), os.path.join(out, "runs", run, name))
    sinks.publish(spark, out, run)
    return reduce(DataFrame.unionByName, [difference(name, old[name], new[name]) for name in V.VIEWS])
