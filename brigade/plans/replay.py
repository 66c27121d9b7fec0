"""Run the request log against one shared set of live tables.

New orders, status changes and dispatches act in request order, and each sees
what earlier ones left. Orders are priced first, for nothing else in the log
changes that; then drivers are sent, which no status can prevent; and then one
ordered fold per order takes its creation, status requests and dispatches in
turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import ts_lit
from brigade.operators import dispatch as D
from brigade.operators import inventory as I
from brigade.operators import orders as O
from brigade.operators import status as S
from brigade.sources.live import LiveTables
from brigade.sources.schema import SCHEMAS
from brigade.sources.tables import Tables

LIVE = ("customer_orders", "order_items", "inventory_items", "driver_locations")
DECISIONS = "request_id string, request_time timestamp, kind string, order_id string, driver_id string, accepted boolean, reason string"


def changed_rows(table: DataFrame, key: str, new: DataFrame, as_of: str) -> DataFrame:
    """The rows of ``table`` that ``new`` (``key`` and one new column) changes."""
    column = next(c for c in new.columns if c != key)
    values = {column: F.col("_new"), "updated_at": ts_lit(as_of)}
    return table.join(new.select(key, F.col(column).cast(table.schema[column].dataType).alias("_new")), key).select(
        *[values.get(c, F.col(c)).alias(c) for c in table.columns])


def apply_requests(t: Tables, out: str, as_of: str) -> LiveTables:
    """Apply the requests of ``t`` that no finished batch under ``out`` has handled, as one batch.

    Writes new and changed orders, lines, stock and drivers, new deliveries, and a decision for every request with the
    reason for a refusal. Without new requests nothing is written.
    """
    live = LiveTables(t, out)
    done = live.changes("decisions", DECISIONS).select("request_id")
    log = t.order_requests.join(done, "request_id", "left_anti").checkpoint()
    if log.isEmpty():
        return live
    now = live.tables(*LIVE).with_tables(order_requests=log)
    priced = O.price_order_requests(now)[0].checkpoint()
    orders, lines = (rows.checkpoint() for rows in O.new_order_rows(now))
    all_orders = now.customer_orders.unionByName(orders)
    born = orders.select(F.col("id").alias("order_id"), F.col("created_at").alias("born_at"))

    # A dispatch names an order that exists by then.
    early = log.join(born, "order_id").where(F.col("request_time") < F.col("born_at")).select("request_id")
    sendable = now.with_tables(customer_orders=all_orders, order_requests=log.join(early, "request_id", "left_anti"))
    sent = D.assign_drivers(sendable).checkpoint()
    unsent = D.dispatch_rejects(sendable).union(
        log.join(early, "request_id", "left_semi").where("kind = 'assign_driver'").select("request_id", "order_id", F.lit("unknown order")))

    created = priced.where("accepted").select("request_id", "request_time", O.order_id_of("request_id").alias("order_id"), F.lit(S.CREATED).alias("event"))
    asked = O.requests_of(now, "update_status")
    events = created.unionByName(S.status_events(asked.where(F.col("order_id").isNotNull()))).unionByName(
        sent.select("request_id", F.col("pickup_time").alias("request_time"), "order_id", F.lit(S.SENT).alias("event")))
    stored = now.customer_orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"))
    told = S.fold_events(events, stored)
    after = S.order_summary(told).checkpoint()

    final = after.where(F.col("status").isNotNull()).select(F.col("order_id").alias("id"), "status")
    cancelled = after.where("cancelled").select("order_id")
    new_lines = lines.drop("restaurant_id")
    cancelled_lines = now.order_items.unionByName(new_lines).join(cancelled, "order_id", "left_semi").withColumns(
        {"status": F.lit("cancelled"), "updated_at": ts_lit(as_of)})
    outlet = all_orders.select(F.col("id").alias("order_id"), "restaurant_id")
    taken = lines.select("menu_item_id", "restaurant_id", (-F.col("quantity")).alias("quantity"))
    returned = cancelled_lines.join(outlet, "order_id").select("menu_item_id", "restaurant_id", "quantity")
    moved = I.stock_movement(now, I._dish_totals(taken.unionByName(returned)))
    stock = now.inventory_items.join(moved.select(F.col("inventory_item_id").alias("id"), F.col("quantity").alias("_moved")), "id").withColumns(
        {"quantity": (F.col("quantity") + F.col("_moved")).cast("decimal(10,2)"), "updated_at": ts_lit(as_of)}).drop("_moved")
    return live.apply(
        customer_orders=changed_rows(all_orders, "id", final, as_of),
        order_items=new_lines.join(cancelled, "order_id", "left_anti").unionByName(cancelled_lines.select(*new_lines.columns)),
        inventory_items=stock.select(*SCHEMAS["inventory_items"].names),
        driver_locations=changed_rows(now.driver_locations, "driver_id", sent.select("driver_id", F.lit("assigned").alias("status")), as_of),
        deliveries=D.delivery_rows(sent, as_of),
        decisions=decided(log, priced, asked, told, sent, unsent),
    )


def decided(log: DataFrame, priced: DataFrame, asked: DataFrame, told: DataFrame, sent: DataFrame, unsent: DataFrame) -> DataFrame:
    """What became of each request of the log, and why it was refused."""
    found = told.where(~F.col("event").isin(S.CREATED, S.SENT)).select("request_id", "current_status", "moved")
    refused = F.when(F.coalesce("moved", F.lit(False)), F.lit(None)).when(F.col("current_status").isNull(), "unknown order").when(
        ~F.coalesce(F.col("status").isin(*S.CHAIN, "cancelled"), F.lit(False)), "unknown status").otherwise("transition not allowed")
    none = F.lit(None).cast("string")
    results = priced.select("request_id", F.when(F.col("accepted"), O.order_id_of("request_id")).alias("order_id"), none.alias("driver_id"), "reason")
    results = results.union(asked.join(found, "request_id", "left").select("request_id", "order_id", none, refused))
    results = results.union(sent.select("request_id", "order_id", "driver_id", none)).union(unsent.select("request_id", "order_id", none, "reason"))
    names = results.columns
    return log.select("request_id", "request_time", "kind").join(results, "request_id", "left").select(
        "request_id", "request_time", "kind", *names[1:3], F.col("reason").isNull().alias("accepted"), "reason")


def live_orders(live: LiveTables) -> DataFrame:
    """Every live order with its status, total and the driver last sent for it.

    ``source_id`` is a stored order's id, or the request that created a new one.
    """
    told = live.changes("decisions", DECISIONS).where("accepted")
    made = told.where("kind = 'create_order'").select(F.col("order_id").alias("id"), "request_id")
    driver = told.where("kind = 'assign_driver'").groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("driver_id", F.struct("request_time", "request_id")).alias("driver_id"))
    return live.table("customer_orders").join(made, "id", "left").join(driver, "id", "left").select(
        F.coalesce("request_id", "id").alias("source_id"), F.col("request_id").isNotNull().alias("is_new"), "restaurant_id", "status",
        "total_amount", "driver_id")
