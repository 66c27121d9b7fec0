"""Nearest sites in crowded and empty places, against brute force."""

import random

from pyspark.sql import functions as F

from brigade.operators import dispatch as D
from test_replay import distance


def points(spark, rows, name, lon, lat):
    at = spark.createDataFrame(rows, f"{name} string, lon double, lat double").withColumn("location", F.struct("lon", "lat"))
    return D.with_vector(at).select(name, F.col("lon").alias(lon), F.col("lat").alias(lat), "x", "y", "z")


def test_crowded_sites_are_told_apart(spark):
    rnd = random.Random(5)
    town = lambda spread: (rnd.gauss(9, spread), rnd.gauss(50, spread))
    sites = {f"s{i:03}": town(0.02) for i in range(300)} | {f"t{i}": town(20) for i in range(6)}
    # Outlets of one food hall share their place; the smallest id stands for them.
    sites |= {f"h{i:02}": (9.01, 50.01) for i in range(40)}
    asked = {f"q{i}": town(rnd.choice([0.02, 0.02, 25])) for i in range(150)} | {"hall": (9.01, 50.01), "far": (-170.0, -40.0)}
    crowd = points(spark, [(k, *p) for k, p in sites.items()], "sid", "slon", "slat")
    found = D.nearest_sites(points(spark, [(k, *p) for k, p in asked.items()], "qid", "qlon", "qlat"), crowd).collect()
    assert len(found) == len(asked)
    for r in found:
        want = min((distance(asked[r.qid], p), s) for s, p in sites.items())
        assert r.sid == want[1] and abs(r.distance_m - want[0]) < 1e-3


def test_cells_get_smaller_as_sites_get_closer(spark):
    """In a town with a hundred times the outlets, an address is still compared with only a few of them."""
    rnd = random.Random(6)
    grid = lambda n: points(spark, [(f"s{i}", rnd.uniform(9, 9.2), rnd.uniform(50, 50.2)) for i in range(n)], "sid", "slon", "slat")
    for n in (30, 3000):
        sites = grid(n)
        cells = sites.select(*D._cells(D.finest_useful_side(sites))).groupBy("cx", "cy", "cz").count()
        assert cells.agg(F.max("count")).first()[0] <= 12
