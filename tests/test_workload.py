"""Driver utilisation equals a count of minutes, one by one, over made-up shifts and deliveries."""

import datetime as dt
import random
from collections import defaultdict

from brigade.operators.workload import driver_utilisation
from brigade.sources.schema import SCHEMAS
from brigade.sources.tables import Tables

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_driver_utilisation_counts_every_minute_once(spark):
    draw = random.Random(3)
    at = lambda minute: None if minute is None else START + dt.timedelta(minutes=minute)
    span = lambda longest: (lambda a: (a, a + draw.randint(-20, longest)))(draw.randint(0, 5000))
    shifts = [(draw.choice("abc"), *span(1600)) for _ in range(12)] + [("a", 10, None), ("d", 100, 100), ("e", 1430, 1450)]
    trips = [(draw.choice(["a", "b", "c", "z", None]), *span(90)) for _ in range(150)] + [("a", None, 30), ("b", 30, None)]
    shift_rows = [(d, at(a), at(b)) for d, a, b in {(d, a): (d, a, b) for d, a, b in shifts}.values()]
    wanted = [f.name for f in SCHEMAS["deliveries"].fields]
    trip_rows = [tuple({"id": str(i), "driver_id": d, "pickup_time": at(a), "actual_delivery_time": at(b)}.get(c) for c in wanted)
                 for i, (d, a, b) in enumerate(trips)]
    t = Tables(spark, None, override={"driver_shifts": spark.createDataFrame(shift_rows, SCHEMAS["driver_shifts"]),
                                      "deliveries": spark.createDataFrame(trip_rows, SCHEMAS["deliveries"])})
    minutes = lambda spans: {(d, m) for d, a, b in spans if None not in (d, a, b) for m in range(a, b)}
    on_shift = minutes({(d, a): (d, a, b) for d, a, b in shifts}.values())
    busy = on_shift & minutes(trips)
    expected = defaultdict(lambda: [0, 0])
    for place, some in enumerate((on_shift, busy)):
        for d, m in some:
            expected[d, at(m).date()][place] += 1
    found = {(r.driver_id, r.day): [r.shift_minutes, r.delivery_minutes] for r in driver_utilisation(t).collect()}
    assert found == expected


def test_json_fields_need_a_whole_object(spark):
    from brigade.operators.insights import json_field

    # The addresses are made up for the test, some of them broken on purpose.
    texts = ['{"city":"x"}', ' {"city":"x"} ', '{"city":"x"} junk', '{"city":"x"},{}', '["x"]', "{", "", None, '{"town":"x"}']
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(texts)], "id int, address string").select("id", json_field("address", "city").alias("c"))
    assert [r.c for r in rows.orderBy("id").collect()] == ["x", "x"] + [None] * 7
