"""The nightly close over several runs, and small input errors that jobs must survive."""

import pytest
from pyspark.sql import functions as F

from brigade.operators import  quality
from brigade.plans import jobs
from brigade.sources.tables import Tables, read_table


def test_outlets_closed_apart_and_again_lose_nothing(spark, sf0001, tmp_path):
    t, out = Tables(spark, sf0001), str(tmp_path)
    day = "2025-06-20"
    finished = F.col("status").isin("delivered", "cancelled") & (F.to_date("order_time") == day)
    wanted = t.customer_orders.where(finished).join(t.restaurants.select(F.col("id").alias("restaurant_id")), "restaurant_id")
    outlets = [r[0] for r in wanted.groupBy("restaurant_id").count().orderBy(F.desc("count"), "restaurant_id").limit(2).collect()]
    assert len(outlets) == 2
    for outlet in [*outlets, outlets[0]]:
        jobs.process_end_of_day(t, out, day, restaurant_id=outlet)
    jobs.process_end_of_day(t, out, "2030-01-01", restaurant_id=outlets[0])
    archive, live = (spark.read.parquet(f"{out}/{name}") for name in ("order_archive", "customer_orders"))
    kept = wanted.where(F.col("restaurant_id").isin(outlets))
    assert set(t.customer_orders.columns) <= set(archive.columns)
    assert sorted(r.id for r in archive.collect()) == sorted(r.id for r in kept.collect())
    assert live.count() + archive.count() == t.customer_orders.count()
    assert live.join(archive, "id", "left_semi").count() == 0
    summaries = spark.read.parquet(f"{out}/daily_summaries").where(F.col("summary_date") == day)
    assert sorted(r.restaurant_id for r in summaries.collect()) == sorted(outlets)


def test_a_close_writes_only_its_own_day(spark, sf0001, tmp_path):
    t, out = Tables(spark, sf0001), str(tmp_path)
    files = lambda: {(p, p.stat().st_mtime_ns) for n in ("customer_orders", "order_archive") for p in (tmp_path / n).glob("*/*.parquet")}
    jobs.archive_orders(t, out, "2025-06-19")
    before = files()
    jobs.archive_orders(t, out, "2025-06-20")
    assert {p.parent.name[-10:] for p, _ in before ^ files()} == {"2025-06-20"}


def test_identical_new_rows_get_ids_of_their_own(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "name string")
    ids = lambda: sorted(r.id for r in quality.apply_defaults(rows, "restaurants", "2025-07-01 03:00:00").collect())
    assert len(set(ids())) == 3 and ids() == ids()


def test_csv_exports_keep_nested_columns(spark, sf0001, tmp_path):
    """Quotes inside a field are doubled, as the CSV standard has it."""
    rows = read_table(spark, sf0001, "restaurants").select("id", "name", "location", "kitchens")
    nested = rows.withColumns({"location": F.to_json("location"), "kitchens": F.to_json("kitchens")})
    schema_order = read_table(spark, sf0001, "restaurants").columns
    full = nested.select(*[c if c in nested.columns else F.lit(None).cast("string").alias(c) for c in schema_order])
    full.write.option("header", True).option("escape", '"').option("quoteAll", True).csv(f"{tmp_path}/restaurants.csv")
    back = read_table(spark, str(tmp_path), "restaurants", "csv").select("id", "location", "kitchens")
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.select("id", "location", "kitchens").collect()))


def test_csv_header_must_name_the_declared_columns(spark, tmp_path):
    (tmp_path / "driver_shifts.csv").write_text("driver_id,shift_end,shift_start\nd1,2025-06-01T12:00:00Z,2025-06-01T04:00:00Z\n")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), "driver_shifts", "csv").collect()


def test_csv_tells_nulls_from_empty_text(spark, tmp_path):
    (tmp_path / "driver_locations.csv").write_text('driver_id,location,status,updated_at\n" a\n""b""",,"",2025-06-01T12:00:00.000001Z\n')
    row = read_table(spark, str(tmp_path), "driver_locations", "csv").first()
    assert (row.driver_id, row.location, row.status, row.updated_at.microsecond) == (' a\n"b"', None, "", 1)
