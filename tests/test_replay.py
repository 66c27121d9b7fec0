"""The request log run against live tables, compared with a serial model on made-up requests."""

import random
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

from test_jobs import bundle, ts

from brigade.operators import dispatch as D
from brigade.plans import replay

STEPS = ["pending", "confirmed", "preparing", "ready", "in_delivery", "delivered"]


def distance(a, b):
    dlon, dlat = radians(b[0] - a[0]), radians(b[1] - a[1])
    return 2 * 6371008.8 * asin(sqrt(sin(dlat / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(dlon / 2) ** 2))


def made_up_tables(spark, seed):
    rnd = random.Random(seed)
    outlets = {f"r{i}": (rnd.uniform(-5, 5), rnd.uniform(40, 50)) for i in range(4)}
    drivers = {f"d{i:02}": (rnd.uniform(-5, 5), rnd.uniform(40, 50)) for i in range(25)}
    orders = {f"o{i}": (rnd.choice(sorted(outlets)), rnd.choice([*STEPS, "cancelled", "refunded"])) for i in range(20)}
    requests = []
    for i in range(160):
        kind = rnd.choice(["create_order", "update_status", "update_status", "update_status", "assign_driver"])
        order = rnd.choice([*orders, "o0", "o0", "missing", None])
        requests.append({
            "request_id": f"q{i:03}", "request_time": ts(2, 8 + i // 50, i % 7), "kind": kind,
            "customer_id": "c", "restaurant_id": "r1",
            "order_id": None if kind == "create_order" else order,
            "items": rnd.choice(['[{"menu_item_id":"m","quantity":2}]', "[]", "[", '[{"menu_item_id":"x","quantity":1}]']),
            "status": rnd.choice([*STEPS, "cancelled", "Ready", None]) if kind == "update_status" else None})
    t = bundle(
        spark,
        restaurants=[{"id": k, "location": {"lon": v[0], "lat": v[1]}} for k, v in outlets.items()],
        customers=[{"id": "c"}],
        menu_items=[{"id": "m", "restaurant_id": "r1", "price": Decimal(3), "ingredient_ids": ["s", "s"]}],
        inventory_items=[{"id": "s", "restaurant_id": "r1", "quantity": Decimal(100)}],
        driver_locations=[{"driver_id": k, "location": {"lon": v[0], "lat": v[1]}, "status": "available"} for k, v in drivers.items()],
        customer_orders=[{"id": k, "restaurant_id": r, "customer_id": "c", "status": s, "total_amount": Decimal(1)} for k, (r, s) in orders.items()],
        order_items=[{"id": f"l{k}", "order_id": k, "menu_item_id": "m", "quantity": 5, "status": "pending"} for k in orders],
        order_requests=requests)
    return t, outlets, drivers, orders, requests


def serial_model(outlets, drivers, orders, requests):
    state = {k: [s, None] for k, (_, s) in orders.items()}
    free, stock, new = dict(drivers), 100, {}
    for r in sorted(requests, key=lambda r: (r["request_time"], r["request_id"])):
        order = r["order_id"]
        if r["kind"] == "create_order":
            if r["items"] in ('[{"menu_item_id":"m","quantity":2}]', "[]"):
                new[r["request_id"]] = 6 if "m" in r["items"] else 0
                stock -= 2 if "m" in r["items"] else 0
        elif order not in orders:
            continue
        elif r["kind"] == "assign_driver":
            if free:
                best = min(free, key=lambda d: (distance(outlets[orders[order][0]], free[d]), d))
                del free[best]
                state[order] = ["in_delivery", best]
        else:
            now, wanted = state[order][0], r["status"]
            if wanted == "cancelled" and now in STEPS[:3]:
                state[order][0] = wanted
                stock += 5 if orders[order][0] == "r1" else 0
            elif wanted in STEPS[1:] and now == STEPS[STEPS.index(wanted) - 1]:
                state[order][0] = wanted
    rows = {(k, False, s, 1, d) for k, (s, d) in state.items()}
    return rows | {(k, True, "pending", total, None) for k, total in new.items()}, stock


def rows_of(live):
    return {(r.source_id, r.is_new, r.status, int(r.total_amount), r.driver_id) for r in replay.live_orders(live).collect()}


def test_replay_equals_a_serial_run_in_one_go_and_in_slices(spark, tmp_path):
    t, *model, requests = made_up_tables(spark, 5)
    want, stock = serial_model(*model, requests)
    whole = replay.apply_requests(t, str(tmp_path / "whole"), "2025-07-01")
    assert rows_of(whole) == want
    assert [int(r.quantity) for r in whole.table("inventory_items").collect()] == [stock]
    cancelled = {s for s, _, status, _, _ in want if status == "cancelled"}
    newly = {k for k in cancelled if model[2][k][1] != "cancelled"}
    lines = {r.order_id for r in whole.table("order_items").where("status = 'cancelled'").collect()}
    assert newly and newly <= lines
    decisions = whole.changes("decisions", replay.DECISIONS).collect()
    assert len(decisions) == len(requests) and all(r.accepted == (r.reason is None) for r in decisions)
    again = replay.apply_requests(t, str(tmp_path / "whole"), "2025-07-02")
    assert again.batches == 1 and rows_of(again) == want

    log = t.order_requests
    noon = ts(2, 9, 3)
    for part in (log.where(log.request_time < noon), log.where(log.request_time >= noon)):
        sliced = replay.apply_requests(t.with_tables(order_requests=part), str(tmp_path / "slices"), "2025-07-01")
    assert sliced.batches == 2 and rows_of(sliced) == want
    assert [int(r.quantity) for r in sliced.table("inventory_items").collect()] == [stock]


def test_dispatch_in_small_batches_with_short_lists_stays_exact(spark, monkeypatch):
    t, *_ = made_up_tables(spark, 6)
    pairs = lambda df: sorted((r.request_id, r.driver_id) for r in df.collect())
    want = pairs(D.assign_drivers(t))
    monkeypatch.setattr(D, "FEW_PAIRS", 0)
    assert len(want) > 15 and pairs(D.assign_drivers(t, batch=7, spare=0)) == want
