"""Past dispatches reviewed over made-up driver tracks, against brute force."""

import random

from test_jobs import bundle, ts
from test_replay import distance

from brigade.operators import dispatch as D


def test_review_equals_brute_force(spark):
    rnd = random.Random(8)
    spot = lambda spread: (rnd.gauss(0, spread), rnd.gauss(45, spread))
    outlets = {f"r{i}": spot(rnd.choice([0.05, 30])) for i in range(8)}
    reports, seen = [], set()
    for _ in range(500):
        driver, when = f"d{rnd.randrange(20):02}", ts(rnd.choice([1, 2, 28]), rnd.randrange(24), rnd.randrange(60))
        if (driver, when) not in seen:
            seen.add((driver, when))
            reports.append((driver, when, rnd.choice([spot(0.05), spot(0.05), spot(20), None]), rnd.choice(["available", "available", "assigned", "Available"])))
    sent = [(f"s{i}", f"d{rnd.randrange(22):02}" if i % 9 else None, rnd.choice([*outlets, "gone"]),
             rnd.choice([reports[i][1], ts(rnd.randrange(1, 30), rnd.randrange(24), rnd.randrange(60)), None])) for i in range(240)]
    place = lambda p: {"lon": p[0], "lat": p[1]} if p else None
    t = bundle(
        spark,
        restaurants=[{"id": k, "location": place(v)} for k, v in outlets.items()],
        customer_orders=[{"id": "o" + i, "restaurant_id": r} for i, _, r, _ in sent],
        deliveries=[{"id": i, "order_id": "o" + i, "driver_id": d, "pickup_time": at} for i, d, _, at in sent],
        driver_positions=[{"driver_id": d, "recorded_at": at, "location": place(p), "status": s} for d, at, p, s in reports])
    want = {}
    for i, driver, outlet, at in sent:
        if driver is None or at is None or outlet not in outlets:
            continue
        now = {}
        for d, when, p, s in sorted(reports, key=lambda r: r[1]):
            if when <= at:
                now[d] = (p, s)
        if now.get(driver, (None,))[0]:
            own = distance(outlets[outlet], now[driver][0])
            free = [(distance(outlets[outlet], p), d) for d, (p, s) in now.items() if p and s == "available"]
            want[i] = (own, *(min(free) if free else (None, None)))
    found = {r.delivery_id: r for r in D.dispatch_distance_review(t).collect()}
    assert len(want) > 60 and found.keys() == want.keys()
    for i, (own, near, driver) in want.items():
        assert abs(found[i].driver_distance_m - own) < 1e-3 and found[i].nearest_driver_id == driver
        assert near is None and found[i].excess_m is None or abs(found[i].excess_m - (own - near)) < 1e-3
