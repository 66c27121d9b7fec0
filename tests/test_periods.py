"""Figures of weeks, months and quarters from daily summaries, against all orders of the period."""

import datetime as dt
from collections import defaultdict

from brigade.operators import periods as P
from brigade.sources.tables import Tables


def starts(day):
    return [("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)),
            ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1))]


def test_periods_merge_daily_summaries(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    daily = P.store_daily_figures(t, str(tmp_path))
    found = {(r.period_kind, r.period_start, r.restaurant_id): r for r in P.period_figures(daily).collect()}
    orders, minutes = defaultdict(list), defaultdict(list)
    day_of = {}
    for o in t.customer_orders.where("status = 'delivered'").collect():
        day_of[o.id] = (o.order_time.date(), o.restaurant_id)
        for kind, start in starts(o.order_time.date()):
            for outlet in (o.restaurant_id, None):
                orders[kind, start, outlet].append(o)
    for d in t.deliveries.where("status = 'delivered' AND pickup_time IS NOT NULL AND actual_delivery_time IS NOT NULL").collect():
        if d.order_id in day_of:
            for kind, start in starts(day_of[d.order_id][0]):
                for outlet in (day_of[d.order_id][1], None):
                    minutes[kind, start, outlet].append((d.actual_delivery_time - d.pickup_time).total_seconds() / 60)
    assert found.keys() == orders.keys()
    for key, some in orders.items():
        row, times = found[key], sorted(minutes[key])
        assert (row.orders, row.revenue, row.deliveries) == (len(some), sum(o.total_amount for o in some), len(times))
        exact = len({o.customer_id for o in some})
        assert abs(row.est_customers - exact) <= max(1, 0.05 * exact)
        for q, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            if not times:
                assert value is None
                continue
            low, high = sum(x < value - 1e-9 for x in times), sum(x <= value + 1e-9 for x in times)
            assert high > low and low - max(1, 0.02 * len(times)) <= q * len(times) <= high + max(1, 0.02 * len(times))
