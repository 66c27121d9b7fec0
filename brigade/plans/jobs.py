"""Entry-point jobs that write tables: the hourly view refresh, the nightly close,
raw ingestion, order intake, status changes, dispatch and archiving.

Every job reads one input snapshot, computes all outputs from it and writes
them under ``out`` so that a retry after a stop replaces or skips what the
failed attempt wrote instead of adding it twice.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.functions.columns import date_lit, day_start_lit, parse_day, parse_instant, ts_lit, utc_date
from brigade.operators import dispatch as D
from brigade.operators import inventory as I
from brigade.operators import orders as O
from brigade.operators import quality as Q
from brigade.operators import reports as R
from brigade.operators import views as V
from brigade.sources import sinks
from brigade.sources.schema import KEYS, SCHEMAS, TABLES
from brigade.sources.tables import Tables, read_table

DEFAULT_AS_OF = "2025-07-01 03:00:00"


# --- hourly refresh ----------------------------------------------------------

def refresh_views(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recompute the ten views from one snapshot and ``as_of``, store and publish them together.

    Views are written into a fresh run folder; the run is published only after
    all ten are written, and readers follow the newest published run. A rerun
    after a stop starts a new folder, so a partial run is never published.
    """
    spark = t.spark
    run = sinks.new_run_id()
    folder = os.path.join(out, "runs", run)
    counts = []
    t = t.snapshot(V.FACTS)
    for name, fn in V.VIEWS.items():
        df = fn(t, as_of) if name in V.CLOCKED_VIEWS else fn(t)
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    sinks.publish(spark, out, run)
    for name in V.VIEWS:
        n = spark.read.parquet(os.path.join(folder, name)).groupBy().count().select(
            F.lit(name).alias("view_name"), F.col("count").alias("row_count")
        )
        counts.append(n)
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def published_view(spark: SparkSession, out: str, name: str) -> DataFrame:
    run = sinks.published_run(spark, out)
    if run is None:
        raise FileNotFoundError(f"no published refresh under {out}")
    return spark.read.parquet(os.path.join(out, "runs", run, name))


# --- nightly close ---------------------------------------------------------------

def process_end_of_day(t: Tables, out: str, day="2025-06-30", as_of: str = DEFAULT_AS_OF,
                       restaurant_id: str | None = None, only_active: bool = False) -> DataFrame:
    """Close ``day`` for each outlet: revenue, reorders, report, archive, summary.

    All metrics read the snapshot before archiving. Outputs are partitioned by
    the closed day (or run date), and each run replaces only the rows of the
    outlets it closes, so a rerun duplicates nothing and outlets may be closed
    one at a time. ``customer_orders`` holds every order not archived so far.
    """
    d = parse_day(day)
    run_date = parse_instant(as_of).date()
    keys = t.restaurants
    if only_active:
        keys = keys.where(F.col("status") == "active")
    if restaurant_id is not None:
        keys = keys.where(F.col("id") == restaurant_id)
    keys = keys.select(F.col("id").alias("restaurant_id"))

    def mine(df: DataFrame) -> DataFrame:
        return df.join(keys, "restaurant_id", "left_semi")

    revenue = mine(R.calculate_daily_revenue(t, d))
    purchase = mine(I.process_inventory_reorder(t, as_of))
    logs = mine(I.inventory_reorder_logs(t, as_of)).withColumn("run_date", date_lit(run_date))
    report = mine(R.generate_performance_report(t, d, d))
    day_col = date_lit(d)

    def close(df: DataFrame, name: str, part: str, value: dt.date) -> DataFrame:
        return sinks.replace_rows(df, os.path.join(out, name), part, value, keys)

    close(purchase, "purchase_orders", "run_date", run_date)
    close(logs, "inventory_logs", "run_date", run_date)
    close(report.withColumn("report_day", day_col), "performance_reports", "report_day", d)
    archive = move_to_archive(t, out, d, keys)
    summary = revenue.select(
        "restaurant_id", F.col("revenue_date").alias("summary_date"), "total_revenue", "order_count",
        "avg_order_value",
    )
    summaries = close(summary, "daily_summaries", "summary_date", d)
    reorders = purchase.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("reorders"))
    moved = archive.where(F.col("archive_day") == day_col).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("archived_orders")
    )
    return (
        summaries.where(F.col("summary_date") == day_col)
        .join(keys, "restaurant_id", "left_semi")
        .join(reorders, "restaurant_id", "left")
        .join(moved, "restaurant_id", "left")
        .select(
            "restaurant_id", "summary_date", "total_revenue", "order_count", "avg_order_value",
            F.coalesce("reorders", F.lit(0)).cast("long").alias("reorders"),
            F.coalesce("archived_orders", F.lit(0)).cast("long").alias("archived_orders"),
        )
    )


def move_to_archive(t: Tables, out: str, day: dt.date, keys: DataFrame) -> DataFrame:
    """Move the day's finished orders of the outlets in ``keys`` into the archive; return the archive.

    Both order tables are partitioned by day, and only this day's partition of each is replaced. The live table is
    dealt out by day once, when the first day is closed.
    """
    moving = t.where("customer_orders", O.archive_condition(day)).join(keys, "restaurant_id", "left_semi").select(*t.customer_orders.columns)
    archive = sinks.replace_rows(moving.withColumn("archive_day", date_lit(day)), os.path.join(out, "order_archive"), "archive_day", day, keys)
    live = os.path.join(out, "customer_orders")
    if not sinks.exists(t.spark, os.path.join(live, "_SUCCESS")):
        sinks.write_whole(t.customer_orders.withColumn("order_day", utc_date("order_time")), live, "order_day")
    here = archive.where(F.col("archive_day") == date_lit(day)).select("id")
    left = t.where("customer_orders", O.placed_on(day)).join(here, "id", "left_anti").select(*moving.columns)
    left.write.mode("overwrite").parquet(os.path.join(live, f"order_day={day}"))
    return archive


def backfill_daily_closes(t: Tables, out: str, as_of: str = DEFAULT_AS_OF, restaurant_id: str | None = None) -> DataFrame:
    """Close all past days of every active outlet at once; return their summaries.

    Writes the same tables as closing day by day: daily summaries, the archive with every order column, and the live
    orders without those archived. A run replaces what earlier runs wrote for its outlets, so none is counted twice.
    """
    closes = R.daily_closes(t, as_of, restaurant_id)
    outlets = t.restaurants.where(F.col("status") == "active").select(F.col("id").alias("restaurant_id"))
    if restaurant_id is not None:
        outlets = outlets.where(F.col("restaurant_id") == restaurant_id)
    summaries = sinks.replace_keys(closes, os.path.join(out, "daily_summaries"), "summary_date", outlets)
    past = F.col("status").isin(*O.FINISHED) & (F.col("order_time") < day_start_lit(parse_instant(as_of).date()))
    moving = t.where("customer_orders", past).join(outlets, "restaurant_id", "left_semi").select(*t.customer_orders.columns)
    sinks.replace_keys(moving.withColumn("archive_day", utc_date("order_time")), os.path.join(out, "order_archive"), "archive_day", outlets)
    closed = summaries.select("restaurant_id").distinct().withColumn("closed", F.lit(True))
    orders = t.customer_orders.join(closed, "restaurant_id", "left")
    live = orders.where(~(F.coalesce("closed", F.lit(False)) & F.coalesce(past, F.lit(False)))).select(*t.customer_orders.columns)
    sinks.write_whole(live.withColumn("order_day", utc_date("order_time")), os.path.join(out, "customer_orders"), "order_day")
    return summaries.join(outlets, "restaurant_id", "left_semi").select(*closes.columns)


def all_orders(t: Tables, out: str) -> DataFrame:
    """Live and archived orders together, as a report over past days needs them."""
    like = t.customer_orders
    live, archived = (t.spark.read.schema(like.schema).parquet(os.path.join(out, name)).select(*like.columns)
                      for name in ("customer_orders", "order_archive"))
    return live.unionByName(archived)


def run_daily_tasks(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The nightly close of yesterday (UTC date of ``as_of`` minus one) for every active outlet."""
    d = parse_instant(as_of).date() - dt.timedelta(days=1)
    return process_end_of_day(t, out, d, as_of, only_active=True)


# --- ingestion -------------------------------------------------------------------

def check_file_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a file's columns or types disagree with the declared schema."""
    found = spark.read.parquet(os.path.join(path, f"{name}.parquet")).schema
    want = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    exp = [(f.name, f.dataType.simpleString()) for f in want.fields]
    if got != exp:
        raise ValueError(f"{name}: file schema {got} does not match the declared {exp}")


def ingest_tables(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Load every raw table with its schema, drop repeats, validate and split clean from quarantined rows.

    One pass per table: rows are grouped on all columns (which counts repeats),
    rule violations are evaluated on the distinct rows, and the tagged rows are
    written once; clean rows, quarantined rows and the counts are read from
    that. Each output overwrites its folder, so a rerun replaces partial output.
    """
    stats = []
    for name in TABLES + ("kitchens",):
        if name == "kitchens":
            rest = read_table(spark, src, "restaurants")
            raw = rest.select(F.explode("kitchens").alias("k")).select("k.*")
            rules = Q.kitchen_violations
            key = "id"
        else:
            check_file_schema(spark, src, name)
            raw = read_table(spark, src, name)
            rules = None
            key = KEYS[name]
        cols = raw.columns
        grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        if rules is None:
            viol = Q._rules(name, cols)
        else:
            viol = [(f"{c}:not_null", F.col(c).isNull()) for c in Q.KITCHEN_NOT_NULL] + [
                ("capacity:out_of_range", F.col("capacity") <= 0),
                ("safety_rating:out_of_range", ~F.col("safety_rating").between(1, 5)),
            ]
        flags = F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in viol]))
        tagged_path = os.path.join(out, "_tagged", name)
        tagged = sinks.write_table(grouped.withColumn("_rules", flags), tagged_path)
        broken = F.size("_rules") > 0
        sinks.write_table(tagged.where(~broken).select(*cols), os.path.join(out, "clean", name))
        sinks.write_table(
            tagged.where(broken).select(*cols, F.col("_rules").alias("broken_rules")),
            os.path.join(out, "quarantine", name),
        )
        stats.append(
            tagged.agg(
                F.sum("_copies").alias("rows_read"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(broken).alias("rows_quarantined"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
                (F.coalesce("rows_read", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates_dropped"),
                F.col("rows_quarantined").cast("long").alias("rows_quarantined"),
                (F.col("distinct_rows") - F.col("rows_quarantined")).cast("long").alias("rows_kept"),
            )
        )
    t = Tables(spark, src)
    sinks.write_table(Q.check_unique(t), os.path.join(out, "reports", "check_unique"))
    sinks.write_table(Q.check_references(t), os.path.join(out, "reports", "check_references"))
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    return sinks.write_table(result, os.path.join(out, "ingest_summary"))


# --- order intake, status changes, dispatch, archive -------------------------------

def set_status(table: DataFrame, key: str, changed: DataFrame, as_of: str) -> DataFrame:
    """``table`` with the ``new_status`` that ``changed`` has for a row's ``key``, and ``updated_at`` moved."""
    hit = F.col("new_status").isNotNull()
    values = {"status": F.col("new_status"), "updated_at": ts_lit(as_of)}
    return table.join(changed.select(F.col(key).alias("_key"), "new_status"), F.col(key) == F.col("_key"), "left").select(
        *[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in table.columns]
    )


def order_intake(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Turn create_order requests into orders and lines, write rejects and the new stock.

    Order and line ids derive from the request id, and appends skip ids already
    stored, so a request is applied once however often the job reruns. ``t``
    holds the stock before any of the orders in ``out``: the new stock is that
    less all lines stored so far, so a stop between two writes leaves nothing
    that a rerun does not mend.
    """
    decisions = O.order_intake(t)
    orders, lines = O.new_order_rows(t)
    order_path, line_path = os.path.join(out, "customer_orders"), os.path.join(out, "order_items")
    sinks.append_new(orders, order_path, "id")
    sinks.append_new(lines.drop("restaurant_id"), line_path, "id")
    sinks.append_new(decisions.where(~F.col("accepted")).select("request_id", "reason"),
                     os.path.join(out, "create_order_rejects"), "request_id")
    outlet = t.spark.read.parquet(order_path).select(F.col("id").alias("order_id"), "restaurant_id")
    moved = I.stock_movement(t, I._dish_totals(t.spark.read.parquet(line_path).join(outlet, "order_id")))
    sinks.write_table(I.updated_stock(t, moved, -1, as_of), os.path.join(out, "inventory_items"))
    return decisions


def consume_inventory(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store what accepted requests take from stock, and the stock table after it."""
    used = sinks.write_table(I.consume_inventory(t), os.path.join(out, "stock_used"))
    moved = used.select("inventory_item_id", F.col("quantity_used").alias("quantity"))
    sinks.write_table(I.updated_stock(t, moved, -1, as_of), os.path.join(out, "inventory_items"))
    return used


def cancel_orders(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store what newly cancelled orders return to stock, the stock table after it and the cancelled lines."""
    cancelled = sinks.write_table(O.cancelled_order_ids(t), os.path.join(out, "cancelled_orders"))
    returned = sinks.write_table(I.cancel_orders(t, cancelled), os.path.join(out, "stock_returned"))
    moved = returned.select("inventory_item_id", F.col("quantity_returned").alias("quantity"))
    sinks.write_table(I.updated_stock(t, moved, 1, as_of), os.path.join(out, "inventory_items"))
    lines = set_status(t.order_items, "order_id", cancelled.withColumn("new_status", F.lit("cancelled")), as_of)
    sinks.write_table(lines, os.path.join(out, "order_items"))
    return returned


def update_order_statuses(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the accepted status changes and the order table after them."""
    changes = sinks.write_table(O.update_order_statuses(t), os.path.join(out, "status_changes"))
    new = changes.select(F.col("order_id").alias("id"), F.col("status").alias("new_status"))
    sinks.write_table(set_status(t.customer_orders, "id", new, as_of), os.path.join(out, "customer_orders"))
    return changes


def reorder_stock(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Append the run date's purchase orders and their log rows, each once; return those of this run date."""
    run_date = date_lit(parse_instant(as_of).date())
    stored = []
    for name, rows in (("purchase_orders", I.process_inventory_reorder(t, as_of)),
                       ("inventory_logs", I.inventory_reorder_logs(t, as_of).withColumn("run_date", run_date))):
        path = os.path.join(out, name)
        sinks.append_new(rows, path, ["inventory_item_id", "run_date"])
        stored.append(t.spark.read.parquet(path).where(F.col("run_date") == run_date))
    return stored[0], stored[1].drop("run_date")


def order_status_updates(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply status requests, write rejects, restock cancelled orders and cancel their lines."""
    per_request, per_order = O.status_decisions(t)
    result = O.order_status_updates(t, (per_request, per_order))
    changed = per_order.where(F.col("accepted_requests") > 0).select(
        F.col("order_id").alias("id"), F.col("status").alias("new_status"))
    sinks.write_table(set_status(t.customer_orders, "id", changed, as_of), os.path.join(out, "customer_orders"))
    sinks.write_table(per_request.where(~F.col("accepted")), os.path.join(out, "update_status_rejects"))
    cancelled = per_order.where("cancelled").select("order_id")
    moved = I.stock_movement(t, I._dish_totals(I.cancelled_lines(t, cancelled)))
    sinks.write_table(I.updated_stock(t, moved, 1, as_of), os.path.join(out, "inventory_items"))
    lines = set_status(t.order_items, "order_id", cancelled.withColumn("new_status", F.lit("cancelled")), as_of)
    sinks.write_table(lines, os.path.join(out, "order_items"))
    return result


def assign_delivery_drivers(t: Tables, out: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dispatch in request order; write deliveries, driver and order states and rejects."""
    accepted, rejects = D.assign_drivers(t), D.dispatch_rejects(t)
    accepted = accepted.checkpoint()
    sinks.append_new(D.delivery_rows(accepted, as_of), os.path.join(out, "deliveries"), "id")
    taken = accepted.select(F.col("driver_id").alias("_d"), F.lit(True).alias("_t"))
    drivers = t.driver_locations.join(taken, F.col("driver_id") == F.col("_d"), "left").select(
        "driver_id", "location",
        F.when(F.col("_t"), F.lit("assigned")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_t"), ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    sinks.write_table(drivers, os.path.join(out, "driver_locations"))
    moving = accepted.select(F.col("order_id").alias("_o"), F.lit(True).alias("_m")).distinct()
    orders = t.customer_orders.join(moving, F.col("id") == F.col("_o"), "left").select(
        *[
            F.when(F.col("_m"), F.lit("in_delivery")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(F.col("_m"), ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at" else F.col(c)
            for c in t.customer_orders.columns
        ]
    )
    sinks.write_table(orders, os.path.join(out, "customer_orders"))
    sinks.write_table(rejects, os.path.join(out, "dispatch_rejects"))
    return accepted.select("request_id", "order_id", "driver_id", "distance_m", "pickup_time",
                           "estimated_delivery_time")


def archive_orders(t: Tables, out: str, day="2025-06-30", restaurant_id: str | None = None) -> DataFrame:
    """Move the day's finished orders into the archive and out of the live table; return them. A retried run moves nothing twice."""
    moving = O.archive_orders(t, day, restaurant_id)
    outlets = moving.select("restaurant_id").distinct()
    archive = move_to_archive(t, out, parse_day(day), outlets)
    return archive.where(F.col("archive_day") == date_lit(day)).join(outlets, "restaurant_id", "left_semi").select(*moving.columns)


def load_csv_exports(spark: SparkSession, exports: str, out: str) -> DataFrame:
    """Store CSV exports of all tables with their declared types, every row and value kept, and count what they hold.

    One row per table: rows, null cells, characters of its text columns and
    entries of its list columns, measured on the stored table.
    """
    counts = []
    for name, schema in SCHEMAS.items():
        read_table(spark, exports, name, "csv").write.parquet(f"{out}/{name}.parquet")
        total = lambda cells: F.coalesce(F.sum(sum(cells, F.lit(0).cast("long"))), F.lit(0))
        of = lambda kind: [f.name for f in schema.fields if isinstance(f.dataType, kind)]
        counts.append(read_table(spark, out, name).agg(
            F.count(F.lit(1)).alias("row_count"),
            total(F.col(c).isNull().cast("int") for c in schema.names).alias("null_cells"),
            total(F.coalesce(F.char_length(c), F.lit(0)) for c in of(T.StringType)).alias("text_chars"),
            total(F.coalesce(F.size(F.coalesce(c, F.array())), F.lit(0)) for c in of(T.ArrayType)).alias("list_entries"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
