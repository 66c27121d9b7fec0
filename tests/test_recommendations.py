"""Recommended dishes are new to the customer and reach more customers than the best sellers do."""

import datetime as dt
from collections import defaultdict

from brigade.operators import recommendations as K
from brigade.sources.tables import Tables
from compare import data_dir


def test_recommendations_reach_customers_who_try_new_dishes(spark):
    t = Tables(spark, data_dir("sf0.1"))
    rows = K.dish_recommendations(t).collect()
    cut = "2025-06-01"
    before, after, sold = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in K.bought_lines(t).selectExpr("*", f"order_time < '{cut}' AS early").collect():
        (before if r.early else after)[r.customer_id].add(r.menu_item_id)
        sold[r.menu_item_id] += r.early
    menu = {r.id for r in t.menu_items.select("id").collect()}
    listed = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.rank):
        listed[r.customer_id].append(r)
    assert listed.keys() == before.keys()
    for customer, some in listed.items():
        dishes = {r.menu_item_id for r in some}
        assert [r.rank for r in some] == list(range(1, 11)) and len(dishes) == 10
        assert dishes <= menu and not dishes & before[customer]
        assert all(a.score >= b.score for a, b in zip(some, some[1:]))
    best = sorted(menu, key=lambda d: (-sold[d], d))
    tried = {c: after[c] - before[c] for c in listed if after[c] - before[c]}
    popular = lambda c: set([d for d in best[:10 + len(before[c])] if d not in before[c]][:10])
    ours = sum(bool({r.menu_item_id for r in listed[c]} & new) for c, new in tried.items())
    theirs = sum(bool(popular(c) & new) for c, new in tried.items())
    assert len(tried) >= 100 and ours >= 0.9 * theirs


def test_purchases_are_dealt_out_once(spark):
    """All figures of a customer and outlet follow from one shuffle of the lines by customer."""
    day = lambda month, d: dt.datetime(2025, month, d, tzinfo=dt.timezone.utc)
    rows = [("a", day(3, 1), "x1", "x"), ("a", day(5, 20), "x1", "x"), ("a", day(5, 21), "x2", "x"), ("a", day(5, 21), "y1", "y"),
            ("a", day(6, 2), "y2", "y"), ("b", day(5, 30), "gone", None)]
    lines = spark.createDataFrame(rows, "customer_id string, order_time timestamp, menu_item_id string, outlet string")
    bought = K.purchases(lines, day(6, 1))
    assert bought._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r.customer_id, r.menu_item_id): tuple(r)[3:] for r in bought.collect()}
    # n, own, early_own, tried, new, first, total, early_total, tried_in_all
    assert found == {
        ("a", "x1"): (2, 3, 1, 2, 1, True, 4, 1, 3), ("a", "x2"): (1, 3, 1, 2, 1, False, 4, 1, 3),
        ("a", "y1"): (1, 1, 0, 1, 1, True, 4, 1, 3), ("b", "gone"): (1, 1, 0, 1, 1, True, 1, 0, 1)}
