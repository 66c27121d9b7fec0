"""Nearest free driver and order dispatch.

Nearest-neighbour search never pairs every outlet with every driver. Points
become unit vectors, and the chord between two unit vectors orders pairs the
same way as the great-circle distance. Drivers are bucketed in a cubic grid of
side ``s`` over that space; a query looks in its own cell and the 26 around it,
which together hold every point within chord ``s`` of it. A query whose best
candidate lies within ``s`` is settled exactly. The rest are retried with the
side doubled, until the side covers the whole sphere. Each level is one
equi-join on the cell key.

Dispatch serves requests in request order, each taking the nearest driver still
free. Only the drivers near a request's outlet matter to it, so a batch of
requests is settled from short lists of near drivers, exactly as if one request
were served after another.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.columns import MICROS_PER_HOUR, haversine_m, micros, ts_lit, unit_vector
from brigade.sources.tables import Tables

# Side of the finest grid, in chord units of the unit sphere (about 25 km).
FINEST_SIDE = 2.0 ** -8
WHOLE_SPHERE = 2.0
# Sides that a search may start with (about 6 m to 25 km), and the mean number of sites in a site's cell up to which one is fine enough.
SIDES = [2.0 ** -n for n in range(20, 7, -2)]
CROWD = 2
FEW_PAIRS = 1 << 22
# Relative margin on the settle test, against rounding in the chord length.
SETTLE_MARGIN = 1e-9
# Dispatch requests settled together, and drivers listed for an outlet beyond one for each of its requests.
BATCH = 4096
SPARE = 16


def with_vector(df: DataFrame, location: str = "location") -> DataFrame:
    x, y, z = unit_vector(F.col(f"{location}.lon"), F.col(f"{location}.lat"))
    return df.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def _cells(side: float):
    return [F.floor(F.col(c) / F.lit(side)).alias(f"c{c}") for c in ("x", "y", "z")]


def _offsets():
    steps = (-1, 0, 1)
    return F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i in steps for j in steps for k in steps])


def _level_candidates(queries: DataFrame, sites: DataFrame, side: float, also: tuple[str, ...] = ()) -> DataFrame:
    """All (query, site) pairs whose site lies in the 27 cells around the query and that agree in the columns ``also``."""
    kept = [c for c in queries.columns if c not in ("x", "y", "z", "k")]
    q = queries.select("*", *_cells(side)).select(
        "*", F.explode(_offsets()).alias("o")
    ).select(
        *kept, F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"),
        (F.col("cx") + F.col("o")[0]).alias("cx"),
        (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    return q.join(sites.select("*", *_cells(side)), ["cx", "cy", "cz", *also])


def finest_useful_side(sites: DataFrame) -> float:
    """The largest side at which sites mostly have a cell of the grid to themselves."""
    cells = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), *_cells(side)) for side in SIDES])).alias("cell")
    crowds = sites.select(cells).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).groupBy("cell.side").agg(
        (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")).collect()
    return max((r.side for r in crowds if r.crowd <= CROWD), default=SIDES[0])


def nearest_sites(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Exact nearest site per query, ties to the smallest site id.

    ``queries``: qlon, qlat, x, y, z and any others. ``sites``: sid, slon, slat, x, y, z. Returns the other columns of the
    queries with sid and distance_m; queries with no site are absent.

    Every cell gets the list of sites in the 27 cells around it, and a query reads the list of its own cell. So queries
    are never multiplied, and pairs of query and site are never stored or sorted. The grid starts as fine as the sites
    are dense, which keeps the lists short.
    """
    # Of several sites at one place only the one with the smallest id can be the answer.
    sites = sites.groupBy("slon", "slat", "x", "y", "z").agg(F.min("sid").alias("sid")).checkpoint()
    side = finest_useful_side(sites)
    kept = [c for c in queries.columns if c not in ("qlon", "qlat", "x", "y", "z")]
    found, remaining = [], queries
    while True:
        around = sites.select("*", *_cells(side)).select("sid", "slon", "slat", "x", "y", "z", "cx", "cy", "cz", F.explode(_offsets()).alias("o"))
        lists = around.groupBy(*[(F.col(c) + F.col("o")[i]).alias(c) for i, c in enumerate(("cx", "cy", "cz"))]).agg(
            F.collect_list(F.struct("sid", "slon", "slat", "x", "y", "z")).alias("sites"))
        chord = lambda s: F.sqrt(F.pow(s.x - F.col("x"), 2) + F.pow(s.y - F.col("y"), 2) + F.pow(s.z - F.col("z"), 2))
        nearest = F.array_min(F.transform("sites", lambda s: F.struct(
            haversine_m(F.col("qlon"), F.col("qlat"), s.slon, s.slat).alias("d"), s.sid.alias("sid"), chord(s).alias("chord"))))
        asked = remaining.select("*", *_cells(side)).join(lists, ["cx", "cy", "cz"], "left").select(
            *queries.columns, nearest.alias("best")).checkpoint()
        covers_all = side >= WHOLE_SPHERE
        settled = F.col("best").isNotNull() & (F.lit(covers_all) | (F.col("best.chord") <= F.lit(side * (1 - SETTLE_MARGIN))))
        found.append(asked.where(settled).select(*kept, F.col("best.sid").alias("sid"), F.col("best.d").alias("distance_m")))
        remaining = asked.where(~settled).drop("best")
        if covers_all or remaining.isEmpty():
            return reduce(DataFrame.unionByName, found)
        side *= 4


def free_drivers(t: Tables) -> DataFrame:
    d = t.driver_locations.where((F.col("status") == "available") & F.col("location").isNotNull())
    return with_vector(d).select(
        F.col("driver_id").alias("sid"),
        F.col("location.lon").alias("slon"),
        F.col("location.lat").alias("slat"),
        "x", "y", "z",
    )


def nearest_driver(t: Tables, restaurant_id: str | None = None) -> DataFrame:
    """For each outlet, the closest available driver and the distance in metres."""
    outlets = t.restaurants
    if restaurant_id is not None:
        outlets = outlets.where(F.col("id") == restaurant_id)
    q = with_vector(outlets).select(
        F.col("id").alias("qid"), F.col("location.lon").alias("qlon"), F.col("location.lat").alias("qlat"),
        "x", "y", "z",
    )
    best = nearest_sites(q, free_drivers(t))
    return best.select(
        F.col("qid").alias("restaurant_id"), F.col("sid").alias("driver_id"), "distance_m"
    )


def dispatch_requests(t: Tables) -> DataFrame:
    """Distinct assign_driver requests with request rank and their order's outlet."""
    req = t.order_requests.where(F.col("kind") == "assign_driver").select(
        "request_id", "request_time", "order_id", "delivery_address", "instructions"
    )
    order_outlet = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id", F.lit(True).alias("known"))
    outlet = t.restaurants.select(
        F.col("id").alias("restaurant_id"), "location", F.col("location").isNotNull().alias("outlet_known")
    )
    return req.join(order_outlet, "order_id", "left").join(outlet, "restaurant_id", "left")


def nearest_k_sites(queries: DataFrame, sites: DataFrame, side: float = FINEST_SIDE) -> DataFrame:
    """The ``k`` nearest sites of each query, exactly, with their preference rank.

    ``queries``: qid, qlon, qlat, x, y, z and k. A query is settled at a grid
    level once at least ``k`` candidates lie within the level's side, since its
    ``k`` nearest then all lie in the searched block. The first level has cells of ``side``. Returns qid, sid, pref
    (1 = nearest, ties to the smaller site id) and distance_m.
    """
    found = []
    remaining = queries
    while True:
        cand = _level_candidates(remaining, sites, side)
        chord = F.sqrt(
            F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2) + F.pow(F.col("z") - F.col("qz"), 2)
        )
        covers_all = side >= WHOLE_SPHERE
        limit = F.lit(side * (1 - SETTLE_MARGIN))
        cand = cand.select(
            "qid", "sid", haversine_m(F.col("qlon"), F.col("qlat"), F.col("slon"), F.col("slat")).alias("distance_m"),
            (F.lit(covers_all) | (chord <= limit)).alias("inside"),
        ).where("inside").join(remaining.select("qid", "k"), "qid")
        w = Window.partitionBy("qid").orderBy("distance_m", "sid")
        ranked = cand.withColumn("pref", F.row_number().over(w))
        counts = ranked.groupBy("qid", "k").agg(F.count(F.lit(1)).alias("inside_n"))
        done = counts.where(F.lit(covers_all) | (F.col("inside_n") >= F.col("k"))).select("qid")
        settled = ranked.join(done, "qid", "left_semi").where(F.col("pref") <= F.col("k")).select(
            "qid", "sid", "pref", "distance_m"
        ).checkpoint()
        found.append(settled)
        if covers_all:
            break
        remaining = remaining.join(settled.select("qid").distinct(), "qid", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        side *= 4
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def settle(requests: pa.Table) -> pa.Table:
    """Serve requests of some outlets in request order from each outlet's list of near drivers.

    Stops before the first request whose outlet's list is used up, since a driver beyond it may be the right one.
    """
    lists, queue = {}, []
    for row in requests.to_pylist():
        lists[row["outlet"]] = iter(row["drivers"])
        queue += [(r["request_time"], r["qid"], row["outlet"]) for r in row["requests"]]
    taken, out = set(), []
    for _, qid, outlet in sorted(queue):
        found = next((d for d in lists[outlet] if d["sid"] not in taken), None)
        if found is None:
            break
        taken.add(found["sid"])
        out.append({"qid": qid, "sid": found["sid"], "distance_m": found["distance_m"]})
    return pa.Table.from_pylist(out, pa.schema([("qid", pa.string()), ("sid", pa.string()), ("distance_m", pa.float64())]))


def assign_drivers(t: Tables, batch: int = BATCH, spare: int = SPARE) -> DataFrame:
    """Run dispatch; return the assignments.

    Requests are settled in batches of bounded size. An outlet's list then has as many drivers as it has requests in
    the batch, and ``spare`` more for those that other outlets take. A batch that uses up a list settles the requests
    before that point, and the next one starts there with fresh lists.
    """
    req = dispatch_requests(t)
    valid = req.where(F.col("known") & F.col("outlet_known")).select(
        F.col("request_id").alias("qid"), "request_time", F.col("restaurant_id").alias("outlet"), "location").checkpoint()
    drivers = free_drivers(t).checkpoint()
    settled = t.spark.createDataFrame([], "qid string, sid string, distance_m double")
    # While drivers are free every request gets one, so no more requests than drivers can be served.
    while free := drivers.count():
        some = valid.orderBy("request_time", "qid").limit(min(batch, free)).checkpoint()
        if some.isEmpty():
            break
        outlets = some.groupBy("outlet").agg(
            F.first("location").alias("location"), F.count(F.lit(1)).alias("asked"),
            F.collect_list(F.struct("request_time", "qid")).alias("requests"))
        lists = nearest_k_sites(with_vector(outlets).select(
            F.col("outlet").alias("qid"), F.col("location.lon").alias("qlon"), F.col("location.lat").alias("qlat"),
            "x", "y", "z", (F.col("asked") + spare).alias("k")), drivers,
            # With few outlets and drivers, one level that covers the whole sphere takes less than several small ones.
            WHOLE_SPHERE if free * min(batch, free) <= FEW_PAIRS else FINEST_SIDE)
        lists = lists.groupBy(F.col("qid").alias("outlet")).agg(
            F.sort_array(F.collect_list(F.struct("pref", "sid", "distance_m"))).alias("drivers"))
        # At most ``batch`` requests and their short lists meet in this one task.
        served = outlets.select("outlet", "requests").join(lists, "outlet").groupBy().applyInArrow(
            settle, "qid string, sid string, distance_m double").checkpoint()
        settled = settled.union(served)
        valid = valid.join(served.select("qid"), "qid", "left_anti").checkpoint()
        drivers = drivers.join(served.select("sid"), "sid", "left_anti").checkpoint()
    assigned = settled.select(F.col("qid").alias("request_id"), F.col("sid").alias("driver_id"), "distance_m")
    return req.join(assigned, "request_id").select(
        "request_id",
        "order_id",
        "driver_id",
        "distance_m",
        F.col("request_time").alias("pickup_time"),
        (F.col("request_time") + F.expr("INTERVAL 30 MINUTES")).alias("estimated_delivery_time"),
        "restaurant_id",
        "delivery_address",
        "instructions",
    )


def delivery_rows(assigned: DataFrame, as_of: str) -> DataFrame:
    """Assignments as rows of the delivery table."""
    return assigned.select(
        F.concat(F.lit("dl-"), F.col("request_id")).alias("id"), "order_id", "driver_id",
        F.lit("assigned").alias("status"), "pickup_time", F.lit(None).cast("timestamp").alias("delivery_time"),
        "estimated_delivery_time", F.lit(None).cast("timestamp").alias("actual_delivery_time"),
        "delivery_address", F.col("instructions").alias("delivery_notes"),
        ts_lit(as_of).alias("created_at"), ts_lit(as_of).alias("updated_at"),
    )


def assign_delivery_drivers(t: Tables) -> DataFrame:
    return assign_drivers(t).select(
        "request_id", "order_id", "driver_id", "distance_m", "pickup_time", "estimated_delivery_time"
    )


def dispatch_rejects(t: Tables) -> DataFrame:
    """Requests without a driver: the invalid ones, and the valid ones that come after as many as there are free drivers.

    While drivers are free every valid request gets one, so no matching is needed to know who goes without.
    """
    req = dispatch_requests(t)
    served = req.where(F.col("known") & F.col("outlet_known")).orderBy("request_time", "request_id").limit(
        free_drivers(t).count())
    return req.join(served.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        "order_id",
        F.when(F.col("known").isNull(), "unknown order")
        .when(F.col("outlet_known").isNull(), "unknown restaurant")
        .otherwise("no free available driver")
        .alias("reason"),
    )


# ---------------------------------------------------------------------------
# Past dispatches
# ---------------------------------------------------------------------------

# Slots of time, in microseconds. A state gets the smallest slots of which it meets few.
SLOTS = (MICROS_PER_HOUR, 32 * MICROS_PER_HOUR, 1024 * MICROS_PER_HOUR, 32768 * MICROS_PER_HOUR)


def _slot(size: int, at: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), F.floor(at / F.lit(float(size))).cast("long").alias("n"))


def nearest_moving_sites(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Exact nearest site per query at its moment, ties to the smallest site id.

    ``queries``: qid, qlon, qlat, x, y, z, at, slot. ``sites``: sid, slon, slat, x, y, z, since, until, slot. A site stands
    there from ``since`` until before ``until``, a query is asked ``at`` a moment, and both have the ``slot`` of time that
    they may meet in. Returns qid, sid, distance_m; queries with no site are absent.
    """
    side = FINEST_SIDE
    found = []
    remaining = queries
    while True:
        cand = _level_candidates(remaining, sites, side, ("slot",)).where(
            (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
        chord = F.sqrt(
            F.pow(F.col("x") - F.col("qx"), 2) + F.pow(F.col("y") - F.col("qy"), 2) + F.pow(F.col("z") - F.col("qz"), 2)
        )
        dist = haversine_m(F.col("qlon"), F.col("qlat"), F.col("slon"), F.col("slat"))
        best = cand.groupBy("qid").agg(F.min(F.struct(dist.alias("d"), F.col("sid"), chord.alias("chord"))).alias("b"))
        covers_all = side >= WHOLE_SPHERE
        settled = best.where(F.lit(covers_all) | (F.col("b.chord") <= F.lit(side * (1 - SETTLE_MARGIN))))
        settled = settled.select("qid", F.col("b.sid").alias("sid"), F.col("b.d").alias("distance_m")).checkpoint()
        found.append(settled)
        if covers_all:
            break
        remaining = remaining.join(settled.select("qid"), "qid", "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        side *= 4
    return reduce(DataFrame.unionByName, found)


def driver_states(t: Tables) -> DataFrame:
    """Every report of a driver with the moment of the next one, until which it holds."""
    later = F.lead("recorded_at").over(Window.partitionBy("driver_id").orderBy("recorded_at"))
    return t.driver_positions.withColumn("until", later)


def state_then(moments: DataFrame, t: Tables, at: str) -> DataFrame:
    """Add to each row with a ``driver_id`` the driver's latest ``state`` (location, status) not after ``at``.

    Reports and moments are sorted together by driver and time, so no moment is paired with every report.
    """
    state = F.struct("location", "status")
    reports = t.driver_positions.select("driver_id", F.col("recorded_at").alias("_at"), state.alias("state"), F.lit(0).alias("_asks"))
    asks = moments.select("driver_id", F.col(at).alias("_at"), F.struct(*moments.columns).alias("row"), F.lit(1).alias("_asks"))
    order = Window.partitionBy("driver_id").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    both = reports.unionByName(asks, allowMissingColumns=True)
    return both.withColumn("state", F.last("state", ignorenulls=True).over(order)).where("_asks = 1").select("row.*", "state")


def dispatch_distance_review(t: Tables) -> DataFrame:
    """For every past dispatch, how much farther away the driver sent was than the nearest one available at that moment.

    Drivers are where and what they last reported, however long ago. The excess is
    negative if the driver sent was nearer but not available; it is null if nobody was available.
    """
    outlet = t.restaurants.select(F.col("id").alias("restaurant_id"), F.col("location").alias("outlet"))
    order = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id")
    sent = t.where("deliveries", F.col("pickup_time").isNotNull() & F.col("driver_id").isNotNull()).select(
        F.col("id").alias("delivery_id"), "driver_id", "order_id", "pickup_time")
    sent = state_then(sent, t, "pickup_time").where(F.col("state.location").isNotNull())
    sent = sent.join(order, "order_id").join(outlet, "restaurant_id").select(
        "delivery_id", "driver_id", "pickup_time", "outlet",
        haversine_m(F.col("outlet.lon"), F.col("outlet.lat"), F.col("state.location.lon"), F.col("state.location.lat")).alias("driver_distance_m"),
    ).checkpoint()

    since, until = micros("recorded_at"), micros(F.coalesce("until", F.lit(sent.agg(F.max("pickup_time")).first()[0]).cast("timestamp")))
    length = until - since
    pieces = lambda size: F.transform(F.sequence(F.floor(since / F.lit(float(size))), F.floor(until / F.lit(float(size)))),
                                      lambda n: F.struct(F.lit(size).alias("size"), n.cast("long").alias("n")))
    slots = reduce(lambda rest, size: F.when(length <= 32 * size, pieces(size)).otherwise(rest), SLOTS[-2::-1], pieces(SLOTS[-1]))
    free = driver_states(t).where((F.col("status") == "available") & F.col("location").isNotNull()).where(length >= 0)
    free = with_vector(free).select(
        F.col("driver_id").alias("sid"), F.col("location.lon").alias("slon"), F.col("location.lat").alias("slat"), "x", "y", "z",
        F.col("recorded_at").alias("since"), "until", F.explode(slots).alias("slot")).checkpoint()
    asked = with_vector(sent, "outlet").select(
        F.col("delivery_id").alias("qid"), F.col("outlet.lon").alias("qlon"), F.col("outlet.lat").alias("qlat"), "x", "y", "z",
        F.col("pickup_time").alias("at"), F.explode(F.array(*[_slot(size, micros("pickup_time")) for size in SLOTS])).alias("slot"))
    best = nearest_moving_sites(asked, free)
    return sent.join(best.withColumnRenamed("qid", "delivery_id"), "delivery_id", "left").select(
        "delivery_id", "driver_id", "driver_distance_m", F.col("sid").alias("nearest_driver_id"), F.col("distance_m").alias("nearest_distance_m"),
        (F.col("driver_distance_m") - F.col("distance_m")).alias("excess_m"))


# ---------------------------------------------------------------------------
# Delivery areas
# ---------------------------------------------------------------------------


def delivery_area_overlap(t: Tables) -> DataFrame:
    """How many deliveries each outlet made to addresses nearest to which outlet, and how much farther they travelled.

    Addresses without a point on the map are left out, and so are outlets without one.
    """
    point = F.get_json_object("delivery_address", "$.location")
    part = lambda n: F.regexp_extract(point, r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$", n).try_cast("double")
    outlets = t.restaurants.where(F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull())
    served = t.customer_orders.select(F.col("id").alias("order_id"), "restaurant_id").join(
        outlets.select(F.col("id").alias("restaurant_id"), F.col("location").alias("outlet")), "restaurant_id")
    made = t.where("deliveries", F.col("status") == "delivered").select(
        "order_id", F.struct(part(1).alias("lon"), part(2).alias("lat")).alias("to"))
    made = made.where(F.col("to.lon").isNotNull() & F.col("to.lat").isNotNull()).join(served, "order_id")
    asked = with_vector(made, "to").select(
        "restaurant_id", haversine_m(F.col("outlet.lon"), F.col("outlet.lat"), F.col("to.lon"), F.col("to.lat")).alias("travelled"),
        F.col("to.lon").alias("qlon"), F.col("to.lat").alias("qlat"), "x", "y", "z")
    sites = with_vector(outlets).select(F.col("id").alias("sid"), F.col("location.lon").alias("slon"), F.col("location.lat").alias("slat"), "x", "y", "z")
    own = F.col("restaurant_id") == F.col("sid")
    return nearest_sites(asked, sites).groupBy("restaurant_id", F.col("sid").alias("nearest_restaurant_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("travelled").alias("avg_distance_m"),
        F.avg(F.when(own, 0.0).otherwise(F.greatest(F.lit(0.0), F.col("travelled") - F.col("distance_m")))).alias("avg_excess_m"))


DELIVERY_AREA_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT d.id, o.restaurant_id, regexp_extract(json_extract_string(delivery_address, '$.location'), 'POINT\\(([^ ]+) ([^ )]+)\\)', ['lon', 'lat']) AS pt
           FROM deliveries d JOIN customer_orders o ON o.id = d.order_id
           WHERE d.status = 'delivered' AND json_extract_string(delivery_address, '$.location') LIKE 'POINT(%'),
q AS (SELECT id, restaurant_id, radians(CAST(pt.lon AS DOUBLE)) AS lon, radians(CAST(pt.lat AS DOUBLE)) AS lat FROM p),
r AS (SELECT id AS site, radians(location.lon) AS lon, radians(location.lat) AS lat FROM restaurants WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL),
d AS (SELECT q.id, restaurant_id, site, 2 * 6371008.8 * asin(least(1, sqrt(pow(sin((r.lat - q.lat) / 2), 2)
             + cos(r.lat) * cos(q.lat) * pow(sin((r.lon - q.lon) / 2), 2)))) AS m FROM q, r),
n AS (SELECT id, restaurant_id, arg_min(site, (m, site)) AS near, min(m) AS near_m, min(m) FILTER (site = restaurant_id) AS own_m FROM d GROUP BY 1, 2)
SELECT restaurant_id, near AS nearest_restaurant_id, COUNT(*) AS deliveries, AVG(own_m) AS avg_distance_m, AVG(own_m - near_m) AS avg_excess_m
FROM n WHERE own_m IS NOT NULL GROUP BY 1, 2
"""
