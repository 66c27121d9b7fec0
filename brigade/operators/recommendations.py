"""Dishes that each customer is likely to try next.

A customer's next dish comes from an outlet, and from its menu by how well the
dish sells there. The outlet is guessed from the customer's own lines, filled up
with the chain's average as if it were some more lines; how many is learned
from what customers tried in the last month before the cut. Only the best
sellers of each outlet a customer knows and of the chain can come first, so
short ranked lists are joined, never every customer with every dish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import parse_instant, ts_lit
from brigade.sources.tables import Tables

LISTED = 10
MONTH = dt.timedelta(days=30)
# How many average lines may be added to a customer's own.
FILLINGS = (0.5, 1, 2, 4, 8, 16, 32, 64, 128, 256, 1024, 4096)


def bought_lines(t: Tables) -> DataFrame:
    """Lines with their customer, time and dish; the outlet is the one whose menu has the dish, null for unknown dishes."""
    orders = t.customer_orders.select(F.col("id").alias("order_id"), "customer_id", "order_time")
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("restaurant_id").alias("outlet"))
    return t.by_order("order_items").select("order_id", "menu_item_id").join(orders, "order_id").join(menu, "menu_item_id", "left").select(
        "customer_id", "order_time", "menu_item_id", "outlet")


def purchases(lines: DataFrame, until: dt.datetime) -> DataFrame:
    """Dishes of each customer before a moment, with figures of the customer and of the customer at the dish's outlet.

    ``early`` figures leave out the last month. ``first`` marks one row for each customer and outlet. Lines are dealt out
    by customer once, for all of these figures.
    """
    dishes = lines.where(F.col("order_time") < ts_lit(until)).repartition("customer_id").groupBy("customer_id", "menu_item_id", "outlet").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_time") < ts_lit(until - MONTH)).alias("early"))
    there, ever = Window.partitionBy("customer_id", "outlet"), Window.partitionBy("customer_id")
    return dishes.select(
        "customer_id", "menu_item_id", "outlet", "n", F.sum("n").over(there).alias("own"), F.sum("early").over(there).alias("early_own"),
        F.count("n").over(there).alias("tried"), F.count_if(F.col("early") == 0).over(there).alias("new"),
        (F.row_number().over(there.orderBy("menu_item_id")) == 1).alias("first"),
        F.sum("n").over(ever).alias("total"), F.sum("early").over(ever).alias("early_total"), F.count("n").over(ever).alias("tried_in_all"))


def outlet_shares(own: DataFrame, lines: str) -> DataFrame:
    """Each outlet's share of all lines counted in the column ``lines``."""
    sold = own.groupBy("outlet").agg(F.sum(lines).alias("n"))
    total = sold.agg(F.sum("n")).first()[0] or 1
    return sold.where("n > 0").select("outlet", (F.col("n") / total).alias("share"))


def learned_filling(own: DataFrame) -> float:
    """The number of average lines that makes the outlets of newly tried dishes in the last month likeliest."""
    seen = own.where("new > 0 AND early_total > 0").join(outlet_shares(own, "early_own"), "outlet")
    chance = lambda m: F.sum(F.col("new") * F.log((F.col("early_own") + m * F.col("share")) / (F.col("early_total") + m))) / F.sum("new")
    found = seen.agg(*[chance(m).alias(str(m)) for m in FILLINGS]).first()
    return max(FILLINGS, key=lambda m: (found[str(m)] if found[str(m)] is not None else 0, m))


def dish_recommendations(t: Tables, until: str = "2025-06-01 00:00:00", listed: int = LISTED) -> DataFrame:
    """For each customer the ``listed`` dishes likeliest to be tried next, none bought before ``until``; likeliest first.

    There are fewer only if the customer has bought all others.
    """
    dishes = purchases(bought_lines(t), parse_instant(until)).checkpoint()
    own = dishes.where("first")
    filling, shares = learned_filling(own), outlet_shares(own, "own")
    sold = dishes.groupBy("menu_item_id").agg(F.sum("n").alias("sold"))
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("restaurant_id").alias("outlet")).join(sold, "menu_item_id", "left").fillna(0, ["sold"])
    in_outlet, in_all = (Window.partitionBy(*some).orderBy(F.desc("sold"), "menu_item_id") for some in (["outlet"], [F.lit(0)]))
    # Menus are outlet-sized. One half more than sold keeps dishes never sold possible. Lists name a dish by its number.
    menu = menu.withColumns({"place": F.row_number().over(in_outlet), "rank": F.row_number().over(in_all),
                             "dish": F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("menu_item_id")),
                             "within": (F.col("sold") + 0.5) / F.sum(F.col("sold") + 0.5).over(Window.partitionBy("outlet"))})
    menu = menu.join(shares, "outlet", "left").fillna(0.0, ["share"]).checkpoint()
    score = lambda own: ((own + filling * F.col("share")) / (F.col("total") + filling) * F.col("within")).alias("score")
    near = own.select("customer_id", "outlet", "own", "total", "tried").join(menu.select("outlet", "place", "dish", "share", "within"), "outlet").where(
        F.col("place") <= F.col("tried") + listed).select("customer_id", "dish", score(F.col("own")))
    # A best seller of an outlet that the customer knows is scored too low here. It is also in ``near``, or comes after enough others there.
    customers = own.groupBy("customer_id").agg(F.first("total").alias("total"), F.first("tried_in_all").alias("tried"))
    longest = (own.agg(F.max("tried_in_all")).first()[0] or 0) + listed
    popular = customers.select("customer_id", "total", F.explode(F.sequence(F.lit(1), (F.col("tried") + listed).cast("int"))).alias("rank")).join(
        menu.where(F.col("rank") <= longest).select("rank", "dish", "share", "within"), "rank").select("customer_id", "dish", score(F.lit(0)))
    bought = dishes.select("customer_id", "menu_item_id").join(menu.select("menu_item_id", "dish"), "menu_item_id").select(
        "customer_id", "dish", F.lit(float("inf")).alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "dish")
    best = near.union(popular).union(bought).repartition("customer_id").groupBy("customer_id", "dish").agg(F.max("score").alias("score")).where(
        F.col("score") < float("inf")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return best.join(menu.select("dish", "menu_item_id"), "dish").select("customer_id", "rank", "menu_item_id", "score")
