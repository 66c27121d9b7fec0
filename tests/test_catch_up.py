"""Stored views that follow a batch of changes equal their full recomputation."""

import pytest
from pyspark.sql import functions as F
from brigade.plans import catch_up as U
from brigade.sources.tables import Tables


def some(share, *, of="id"):
    """True for about one row in ``share``, chosen by its key."""
    return F.pmod(F.crc32(F.col(of)), F.lit(share)) == 0


def changed_rows(t):
    """Made-up changes: orders that move to another outlet, day, customer or status, and rows about orders that move too."""
    outlet, customer = t.restaurants.agg(F.min("id")).first()[0], t.customers.agg(F.min("id")).first()[0]
    dish, order = t.menu_items.agg(F.max("id")).first()[0], t.customer_orders.agg(F.min("id")).first()[0]
    move = lambda df, share, **values: df.where(some(share)).withColumns(values)
    day = F.expr("interval 1 day")
    orders = t.customer_orders
    return {
        "customer_orders": move(orders, 40, restaurant_id=F.lit(outlet), order_time=F.col("order_time") + 3 * day).unionByName(
            orders.where(some(41) & ~some(40)).withColumns({"status": F.lit("cancelled"), "customer_id": F.lit(customer)})),
        "order_items": move(t.order_items, 50, menu_item_id=F.lit(dish), order_id=F.lit(order), quantity=F.lit(3)),
        "deliveries": move(t.deliveries, 30, pickup_time=F.lit(None).cast("timestamp"), status=F.lit("delivered")),
        "reviews": move(t.reviews, 20, order_id=F.lit(order), rating=F.lit(1)),
        "expenses": move(t.expenses, 20, restaurant_id=F.lit(outlet), date=F.date_sub("date", 40)),
        "inventory_items": move(t.inventory_items, 20, quantity=F.lit(0).cast("decimal(10,2)")),
    }


def test_changed_outlets_need_a_full_refresh(spark, sf0001):
    t = Tables(spark, sf0001)
    with pytest.raises(ValueError, match="restaurants"):
        U.Batch(t, {"restaurants": t.restaurants})
