"""What recipes say about money: true dish costs, and stock that will expire unused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.columns import date_lit, day_start_lit, parse_instant, ratio, utc_date
from brigade.operators.views import DEFAULT_AS_OF
from brigade.sources.tables import Tables


def food_cost_variance(t: Tables) -> DataFrame:
    """Per dish: its cost by recipe, its cost on the menu, and what the gap came to over all sales.

    Recipe rows count only if their stock item belongs to the dish's outlet;
    the others are reported as missing. A dish without a usable row has no
    recipe cost and no gap.
    """
    dishes = t.menu_items.select(F.col("id").alias("menu_item_id"), "restaurant_id", "price", F.col("cost").alias("menu_cost"))
    stock = t.inventory_items.select(F.col("id").alias("inventory_item_id"), "restaurant_id", "unit_cost")
    recipes = t.menu_item_ingredients.join(dishes.select("menu_item_id", "restaurant_id"), "menu_item_id")
    recipes = recipes.join(stock, ["inventory_item_id", "restaurant_id"], "left").groupBy("menu_item_id").agg(
        F.sum(F.col("amount") * F.col("unit_cost")).cast("decimal(30,6)").alias("recipe_cost"),
        F.count_if(F.col("unit_cost").isNull()).alias("missing"),
    )
    sold = t.order_items.groupBy("menu_item_id").agg(F.sum("quantity").alias("sold"))
    gap = F.col("quantity_sold").cast("decimal(19,0)") * (F.col("recipe_cost") - F.col("menu_cost")).cast("decimal(19,6)")
    return dishes.join(recipes, "menu_item_id", "left").join(sold, "menu_item_id", "left").withColumn(
        "quantity_sold", F.coalesce("sold", F.lit(0))).select(
        "menu_item_id", "restaurant_id", "menu_cost", "recipe_cost",
        F.coalesce("missing", F.lit(0)).alias("missing_ingredients"), "quantity_sold",
        gap.cast("decimal(38,6)").alias("cost_gap"),
        (ratio(F.col("price") - F.col("recipe_cost"), F.col("price")) * 100).alias("recipe_margin_percent"),
    )


FOOD_COST_VARIANCE_SQL = """
WITH r AS (SELECT m.id, SUM(x.amount * i.unit_cost) AS cost, COUNT(*) - COUNT(i.id) AS missing
           FROM menu_items m JOIN (SELECT DISTINCT * FROM menu_item_ingredients) x ON x.menu_item_id = m.id
           LEFT JOIN inventory_items i ON i.id = x.inventory_item_id AND i.restaurant_id = m.restaurant_id GROUP BY m.id),
s AS (SELECT menu_item_id, SUM(quantity)::BIGINT AS sold FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT m.id AS menu_item_id, m.restaurant_id, m.cost AS menu_cost, r.cost AS recipe_cost,
       COALESCE(r.missing, 0) AS missing_ingredients, COALESCE(s.sold, 0) AS quantity_sold,
       COALESCE(s.sold, 0) * (r.cost - m.cost) AS cost_gap,
       CASE WHEN m.price <> 0 THEN (m.price - r.cost)::DOUBLE / m.price::DOUBLE * 100 END AS recipe_margin_percent
FROM menu_items m LEFT JOIN r ON r.id = m.id LEFT JOIN s ON s.menu_item_id = m.id
"""


def stock_expiry_waste(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per stock item with an expiry date: the quantity and value left over on that date at its past daily use.

    Past use comes from lines that weren't cancelled, of orders of the item's
    outlet before today, times the recipe's amount.
    """
    today = parse_instant(as_of).date()
    orders = t.where("customer_orders", F.col("order_time") < day_start_lit(today))
    lines = t.where("order_items", (F.col("quantity") > 0) & (F.col("status") != "cancelled"))
    sold = lines.join(orders.select(F.col("id").alias("order_id"), "restaurant_id"), "order_id")
    sold = sold.groupBy("menu_item_id", "restaurant_id").agg(F.sum("quantity").alias("sold"))
    used = sold.join(t.menu_item_ingredients, "menu_item_id").groupBy("inventory_item_id", "restaurant_id").agg(
        F.sum(F.col("sold").cast("decimal(19,0)") * F.col("amount")).cast("double").alias("used"))
    first_day = t.raw("customer_orders").agg(utc_date(F.min("order_time")).alias("first_day"))
    items = t.inventory_items.where(F.col("expiry_date").isNotNull()).withColumnRenamed("id", "inventory_item_id")
    items = items.join(used, ["inventory_item_id", "restaurant_id"], "left").crossJoin(first_day)
    daily = F.coalesce(F.col("used") / F.datediff(date_lit(today), "first_day"), F.lit(0.0))
    items = items.withColumns({"daily_use": daily, "days_left": F.greatest(F.datediff("expiry_date", date_lit(today)), F.lit(0))})
    items = items.withColumn("projected_use", F.col("daily_use") * F.col("days_left"))
    wasted = F.greatest(F.col("quantity").cast("double") - F.col("projected_use"), F.lit(0.0))
    return items.withColumn("wasted_quantity", wasted).select(
        "inventory_item_id", "restaurant_id", "expiry_date", "days_left", "daily_use", "projected_use", "wasted_quantity",
        (F.col("wasted_quantity") * F.col("unit_cost").cast("double")).alias("waste_value"))


STOCK_EXPIRY_WASTE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
u AS (SELECT i.id, SUM(l.quantity * x.amount)::DOUBLE AS used
      FROM (SELECT DISTINCT * FROM order_items) l JOIN o ON o.id = l.order_id
      JOIN (SELECT DISTINCT * FROM menu_item_ingredients) x ON x.menu_item_id = l.menu_item_id
      JOIN inventory_items i ON i.id = x.inventory_item_id AND i.restaurant_id = o.restaurant_id
      WHERE l.quantity > 0 AND l.status <> 'cancelled' AND o.order_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY i.id),
d AS (SELECT DATE '2025-07-01' - CAST(MIN(order_time) AT TIME ZONE 'UTC' AS DATE) AS days FROM o),
w AS (SELECT i.*, GREATEST(i.expiry_date - DATE '2025-07-01', 0) AS days_left, COALESCE(u.used / d.days, 0) AS daily_use
      FROM inventory_items i CROSS JOIN d LEFT JOIN u ON u.id = i.id WHERE i.expiry_date IS NOT NULL)
SELECT id AS inventory_item_id, restaurant_id, expiry_date, days_left, daily_use, daily_use * days_left AS projected_use,
       GREATEST(quantity::DOUBLE - daily_use * days_left, 0) AS wasted_quantity,
       GREATEST(quantity::DOUBLE - daily_use * days_left, 0) * unit_cost::DOUBLE AS waste_value
FROM w
"""
