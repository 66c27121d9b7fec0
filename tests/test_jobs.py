"""Operational jobs against small inputs built here, brute-force models and laws."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from brigade.functions.ranks import lower_median, value_ranks
from brigade.operators import dispatch as D
from brigade.operators import quality as Q
from brigade.operators import reports as R
from brigade.sources.schema import SCHEMAS
from brigade.sources.tables import Tables

UTC = dt.timezone.utc


def ts(day, hour=12, minute=0):
    return dt.datetime(2025, 6, day, hour, minute, tzinfo=UTC)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def bundle(spark, **tables):
    return Tables(spark, None, override={k: frame(spark, k, v) for k, v in tables.items()})


NEXT = {"pending": "confirmed", "confirmed": "preparing", "preparing": "ready", "ready": "in_delivery",
        "in_delivery": "delivered"}


def serial_fold(stored, requests):
    state, out = {}, {}
    for rid, when, oid, target in sorted(requests, key=lambda r: (r[1], r[0])):
        if oid not in stored:
            out[rid] = (False, None)
            continue
        cur = state.get(oid, stored[oid])
        ok = NEXT.get(cur) == target or (target == "cancelled" and cur in ("pending", "confirmed", "preparing"))
        out[rid] = (ok, cur)
        if ok:
            state[oid] = target
    return out, state


def haversine(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_driver_and_dispatch_match_serial_model(spark):
    rnd = random.Random(11)
    outlets = {f"r{i}": (rnd.uniform(-180, 180), rnd.uniform(-80, 80)) for i in range(6)}
    outlets["r6"] = (-73.98, 40.75)
    drivers = {f"d{i:02d}": (rnd.uniform(-180, 180), rnd.uniform(-80, 80)) for i in range(8)}
    drivers["d90"] = (-73.981, 40.751)
    drivers["d91"] = (-73.981, 40.751)  # an exact tie, broken by the smaller id
    status = {k: ("available" if i % 4 else "offline") for i, k in enumerate(sorted(drivers))}
    status["d90"] = status["d91"] = "available"
    orders = {f"o{i}": rnd.choice(sorted(outlets)) for i in range(14)}
    reqs = [(f"q{i:02d}", ts(2, 8, i), rnd.choice(sorted(orders) + ["missing"])) for i in range(14)]
    t = bundle(
        spark,
        restaurants=[{"id": k, "location": {"lon": v[0], "lat": v[1]}} for k, v in outlets.items()],
        driver_locations=[{"driver_id": k, "location": {"lon": v[0], "lat": v[1]}, "status": status[k]}
                          for k, v in drivers.items()],
        customer_orders=[{"id": k, "restaurant_id": v, "customer_id": "c", "status": "ready"} for k, v in orders.items()],
        order_requests=[{"request_id": r, "request_time": w, "kind": "assign_driver", "order_id": o}
                        for r, w, o in reqs],
    )
    free = {k: v for k, v in drivers.items() if status[k] == "available"}
    near = {r.restaurant_id: r.driver_id for r in D.nearest_driver(t).collect()}
    for o, loc in outlets.items():
        assert near[o] == min(free, key=lambda d: (haversine(loc, free[d]), d))
    want = {}
    left = dict(free)
    for rid, _, oid in reqs:
        if oid not in orders or not left:
            continue
        loc = outlets[orders[oid]]
        best = min(left, key=lambda d: (haversine(loc, left[d]), d))
        want[rid] = best
        del left[best]
    accepted, rejects = D.assign_drivers(t), D.dispatch_rejects(t)
    got = {r.request_id: r.driver_id for r in accepted.collect()}
    assert got == want
    assert rejects.count() + len(got) == len(reqs)


def test_value_ranks_and_median_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [("g1" if i % 5 else "g2", rnd.randrange(20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v long")
    ranks = {(r.g, r.v): (r.n_less, r.n_group) for r in value_ranks(df, "v", ("g",)).collect()}
    for (g, v), (less, n) in ranks.items():
        vals = [x for gg, x in rows if gg == g]
        assert less == sum(1 for x in vals if x < v) and n == len(vals)
    med = {r.g: r.median for r in lower_median(df, "v", ("g",)).collect()}
    for g in ("g1", "g2"):
        vals = sorted(x for gg, x in rows if gg == g)
        assert med[g] == next(x for x in vals if 2 * sum(1 for y in vals if y <= x) >= len(vals))


def test_check_rows_flags_rules_and_passes_nulls(spark):
    # Made-up order rows with broken values.
    t = bundle(spark, customer_orders=[
        {"id": "a", "customer_id": "c", "restaurant_id": "r", "order_time": ts(1), "status": "Delivered",
         "total_amount": Decimal("1.00"), "payment_status": "completed"},
        {"id": "b", "customer_id": None, "restaurant_id": "r", "order_time": ts(1), "status": "delivered",
         "total_amount": Decimal("1.00"), "payment_status": "x" * 25},
        {"id": "c", "customer_id": "c", "restaurant_id": "r", "order_time": ts(1), "status": "pending",
         "total_amount": Decimal("1.00"), "payment_status": "pending", "payment_method": None},
    ])
    got = {(r.row_id, r.rule) for r in Q.table_violations(t.customer_orders, "customer_orders").collect()}
    assert got == {("a", "status:not_allowed"), ("b", "customer_id:not_null"), ("b", "payment_status:too_long"),
                   ("b", "payment_status:not_allowed")}


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([("r1", "A", None)], "id string, name string, status string")
    out = Q.apply_defaults(df, "restaurants", "2025-07-01 03:00:00").collect()[0]
    assert out.status is None and out.created_at is not None
    out2 = Q.apply_defaults(df.drop("status"), "restaurants", "2025-07-01 03:00:00").collect()[0]
    assert out2.status == "active"


def test_performance_report_sections(spark):
    """Two orders in the period (one delivered twice), one before it, and an outlet where nothing happened."""
    order = lambda i, day, total: {"id": i, "restaurant_id": "r", "customer_id": "c", "order_time": ts(day), "total_amount": Decimal(total)}
    line = lambda i, o, minutes: {"id": i, "order_id": o, "created_at": ts(2), "updated_at": ts(2, 12, minutes)}
    trip = lambda i, o, status, late: {"id": i, "order_id": o, "status": status, "estimated_delivery_time": ts(2, 13),
                                       "actual_delivery_time": ts(2, 13, late)}
    t = bundle(
        spark, restaurants=[{"id": "r"}, {"id": "idle"}],
        customer_orders=[order("a", 2, "30"), order("b", 3, "10"), order("old", 1, "99")],
        order_items=[line("1", "a", 10), line("2", "b", 40), line("3", "old", 59)],
        deliveries=[trip("1", "a", "failed", 0), trip("2", "a", "delivered", 0), trip("3", "b", "delivered", 5), trip("4", "old", "delivered", 0)],
        reviews=[{"id": "1", "order_id": "old", "rating": 5, "review_date": ts(2)}, {"id": "2", "order_id": "a", "rating": 2, "review_date": ts(3)}],
        inventory_items=[{"id": "1", "restaurant_id": "r", "quantity": Decimal(5), "reorder_level": Decimal(10)},
                         {"id": "2", "restaurant_id": "r", "quantity": Decimal(5), "reorder_level": Decimal(0)}],
        expenses=[{"id": "1", "restaurant_id": "r", "category": "rent", "amount": Decimal(8), "date": dt.date(2025, 6, 2)}])
    found = {r.restaurant_id: json.loads(r.report_data) for r in R.generate_performance_report(t, "2025-06-02", "2025-06-03").collect()}
    assert found["r"] == {
        "period": {"start_date": "2025-06-02", "end_date": "2025-06-03"},
        "revenue": {"total_revenue": 40, "total_orders": 2, "unique_customers": 1, "avg_order_value": 20},
        "customer_satisfaction": {"avg_rating": 3.5, "satisfaction_rate": 50},
        "operations": {"avg_preparation_time": 20, "on_time_delivery_rate": pytest.approx(100 / 3)},
        "inventory": {"low_stock_items": 1, "avg_stock_level": 50},
        "expenses": {"total_expenses": 8, "staff_expenses": 0, "inventory_expenses": 0, "profit_margin": 80},
    }
    assert found["idle"]["revenue"] == {"total_revenue": None, "total_orders": 0, "unique_customers": 0, "avg_order_value": None}
    assert found["idle"]["expenses"] == {"total_expenses": None, "staff_expenses": None, "inventory_expenses": None, "profit_margin": None}
