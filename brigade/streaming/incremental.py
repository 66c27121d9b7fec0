"""Structured Streaming jobs over the order table and the request log.

Each stream reads Parquet files as they arrive (``readStream``). Status updates
keep every order's requests in Spark's state store; the others process
micro-batches with ``foreachBatch``:

1. The batch is reduced to one copy per key and anti-joined with the stored
   fact table, restricted to the partitions the batch touches, so a replayed
   batch or a repeat arriving in a later batch adds nothing.
2. The new rows are appended to the fact table, partitioned by day.
3. Only the result partitions the batch touched are recomputed from the facts
   and overwritten (dynamic partition overwrite).

No watermark drops late rows: a row that arrives days late lands in its own
day's partition and that day is recomputed. Progress lives in the checkpoint
folder; a stopped stream restarts where it left off, and because steps 1 to 3
are idempotent a batch that ran partly before a stop is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from brigade.functions.columns import percent, utc_date, utc_hour_start
from brigade.operators import orders as O
from brigade.operators import status as S
from brigade.operators import views as V
from brigade.sources import sinks
from brigade.sources.schema import ORDER_STATUSES, SCHEMAS
from brigade.sources.tables import Tables

DAILY_COLUMNS = "restaurant_id string, order_date date, total_orders long, total_revenue decimal(20,2), unique_customers long"
HOURLY_COLUMNS = "restaurant_id string, window_start timestamp, orders long, delivered_revenue decimal(20,2)"


def _stream(spark: SparkSession, source: str, table: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _fresh(batch: DataFrame, facts_path: str, key: str, part: str) -> DataFrame:
    """Rows of ``batch`` (one per key) not yet stored in the touched partitions of the facts."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key])
    if not sinks.exists(spark, facts_path):
        return rows
    touched = rows.select(part).distinct()
    stored = spark.read.schema(rows.schema).parquet(facts_path).join(F.broadcast(touched), part, "left_semi").select(key)
    return rows.join(stored, key, "left_anti")


def _stage_append(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    staged = path + "._staged"
    df.write.mode("overwrite").parquet(staged)
    fresh = df.sparkSession.read.parquet(staged)
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)
    return fresh


def _result(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What a stream keeps under ``path``; no rows when none of its input counted."""
    return sinks.read_or_empty(spark, path, spark.createDataFrame([], columns))


def _overwrite_parts(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


# --- daily revenue -----------------------------------------------------------

def streaming_daily_revenue(spark: SparkSession, source: str, restaurants: DataFrame, out: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Daily delivered revenue per outlet kept up to date from the order stream.

    Returns the maintained result: the per-day aggregates with each outlet's
    previous order day and growth, as the batch daily revenue view defines them.
    """
    facts_path = os.path.join(out, "facts")
    daily_path = os.path.join(out, "daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("status") == "delivered").select(
            "id", "restaurant_id", "customer_id", "total_amount", utc_date("order_time").alias("order_date")
        )
        fresh = _fresh(rows, facts_path, "id", "order_date")
        _stage_append(fresh, facts_path, ["order_date"])
        touched = rows.select("order_date").distinct()
        facts = batch.sparkSession.read.schema(rows.schema).parquet(facts_path).join(touched, "order_date", "left_semi")
        day = facts.groupBy("restaurant_id", "order_date").agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        _overwrite_parts(day, daily_path, ["order_date"])

    _run(_stream(spark, source, "customer_orders", files_per_trigger), handle, os.path.join(out, "_checkpoint"))
    return daily_revenue_view(_result(spark, daily_path, DAILY_COLUMNS), restaurants)


def daily_revenue_view(daily: DataFrame, restaurants: DataFrame) -> DataFrame:
    names = restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    named = daily.join(F.broadcast(names), "restaurant_id")
    prev = F.lag("total_revenue").over(Window.partitionBy("restaurant_id").orderBy("order_date"))
    return named.select(
        "restaurant_id", "restaurant_name", "order_date", "total_orders", "total_revenue", "unique_customers",
        prev.alias("prev_day_revenue"),
    ).withColumn(
        "revenue_growth_percent",
        percent(F.col("total_revenue") - F.col("prev_day_revenue"), F.col("prev_day_revenue")),
    )


# --- hourly orders -----------------------------------------------------------

def streaming_hourly_orders(spark: SparkSession, source: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Hourly order counts and delivered revenue per outlet from the order stream."""
    facts_path = os.path.join(out, "facts")
    hourly_path = os.path.join(out, "hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "id", "restaurant_id", "status", "total_amount", utc_hour_start("order_time").alias("window_start"),
            utc_date("order_time").alias("order_date"),
        )
        fresh = _fresh(rows, facts_path, "id", "order_date")
        _stage_append(fresh, facts_path, ["order_date"])
        touched = rows.select("order_date").distinct()
        facts = batch.sparkSession.read.schema(rows.schema).parquet(facts_path).join(F.broadcast(touched), "order_date", "left_semi")
        hourly = facts.groupBy("restaurant_id", "window_start", "order_date").agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(F.when(F.col("status") == "delivered", F.col("total_amount"))), F.lit(0))
            .cast("decimal(20,2)").alias("delivered_revenue"),
        )
        _overwrite_parts(hourly, hourly_path, ["order_date"])

    _run(_stream(spark, source, "customer_orders", files_per_trigger), handle, os.path.join(out, "_checkpoint"))
    return _result(spark, hourly_path, HOURLY_COLUMNS)


# --- order intake ------------------------------------------------------------

def streaming_order_intake(spark: SparkSession, source: str, t: Tables, out: str,
                           files_per_trigger: int = 1) -> DataFrame:
    """Create orders from the request stream; each request id yields at most one order.

    ``t`` supplies customers, outlets and menus. Requests are stored by UTC
    day of request time, which identical retries share, so a retry in a later
    batch is recognised and skipped.
    """
    facts_path = os.path.join(out, "requests")
    orders_path = os.path.join(out, "orders")
    lines_path = os.path.join(out, "order_lines")
    rejects_path = os.path.join(out, "rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("kind") == "create_order").withColumn("request_date", utc_date("request_time"))
        fresh = _fresh(rows, facts_path, "request_id", "request_date")
        fresh = sinks.write_table(fresh, facts_path + "._fresh")
        bt = t.with_tables(order_requests=fresh.drop("request_date"))
        decided = O.create_orders(bt).withColumn("request_date", utc_date("order_time"))
        sinks.append_new(decided, orders_path, "request_id")
        sinks.append_new(O.create_order_lines(bt), lines_path, ["request_id", "position"])
        sinks.append_new(O.create_order_rejects(bt), rejects_path, "request_id")
        # The log comes last: a request that it holds is skipped, so all that follows from it must be stored by then.
        fresh.write.mode("append").partitionBy("request_date").parquet(facts_path)

    _run(_stream(spark, source, "order_requests", files_per_trigger), handle, os.path.join(out, "_checkpoint"))
    return spark.read.parquet(orders_path).drop("request_date")


# --- status updates ----------------------------------------------------------

KEPT_REQUESTS = "times array<bigint>, ids array<string>, targets array<string>"
ORDER_STATES = "order_id string, previous_status string, status string, accepted_requests bigint, last_accepted bigint"


def order_history(key: tuple, batches: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
    """Add new status requests to those kept of an order, and fold them all again.

    All are kept, for a late request may make later ones valid that were rejected without it.
    """
    history = {request: (when, target) for when, request, target in zip(*kept.get)} if kept.exists else {}
    stored, text = None, lambda value: None if pd.isna(value) else value
    for rows in batches:
        for request, when, target, stored in zip(rows.request_id, rows.requested, rows.status, rows.stored_status):
            history.setdefault(request, (None if pd.isna(when) else int(when), text(target)))
    told = sorted(((when, request, target) for request, (when, target) in history.items()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    kept.update(tuple(map(list, zip(*told))))
    stored = text(stored)
    state, count, last = last_state(stored, told)
    # Once an order has an accepted request it keeps at least one, so only such orders need a row.
    if count:
        yield pd.DataFrame({"order_id": [key[0]], "previous_status": [stored], "status": [state], "accepted_requests": [count],
                            "last_accepted": [last]})


def last_state(stored: str | None, told: list[tuple]) -> tuple[str | None, int, int | None]:
    """An order's status after (time, id, target) requests in this order, how many were accepted, and when the last was."""
    start = S.ABSENT if stored is None else stored if stored in ORDER_STATUSES else S.OTHER
    state, count, last = start, 0, None
    for when, _, target in told:
        following = S.next_state(state, target if target in ORDER_STATUSES else S.UNKNOWN)
        if following != state:
            state, count, last = following, count + 1, when
    return (stored if state == start else state), count, last


def streaming_status_updates(spark: SparkSession, source: str, t: Tables, out: str,
                             files_per_trigger: int = 1) -> DataFrame:
    """Keep each order's status from the request stream, in request order.

    Spark's state store holds the requests of every order, so a batch reads and folds only those of the orders that it
    names, wherever a late request falls among them. Each batch stores the new state of its orders in a part of its own;
    the latest counts.
    """
    state_path = os.path.join(out, "state")
    asked = _stream(spark, source, "order_requests", files_per_trigger).where("kind = 'update_status'").select(
        "order_id", "request_id", F.unix_micros("request_time").alias("requested"), "status")
    # Copies of an order repeat its requests, which count once by their ids.
    orders = t.raw("customer_orders").select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"))
    states = asked.join(orders, "order_id").groupBy("order_id").applyInPandasWithState(
        order_history, ORDER_STATES, KEPT_REQUESTS, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite_parts(batch.withColumn("batch", F.lit(batch_id)), state_path, ["batch"])

    _run(states, handle, os.path.join(out, "_checkpoint"), "update")
    told = _result(spark, state_path, ORDER_STATES + ", batch bigint")
    latest = told.groupBy("order_id").agg(F.max_by(F.struct(*told.columns[1:-1]), "batch").alias("s")).select("order_id", "s.*")
    return latest.select(
        "order_id", "previous_status", "status", "accepted_requests", F.timestamp_micros("last_accepted").alias("last_accepted_at"))
