"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "restaurants", "menu_items", "inventory_items", "staff", "driver_locations", "customers", "customer_orders",
    "order_items", "deliveries", "reviews", "expenses", "order_requests",
    "menu_item_ingredients", "driver_shifts",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(norm(x))) for x in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str]) -> None:
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted(spark_rows, key=sort_key)
    b = sorted(duck_rows, key=sort_key)
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            assert same(x, y), f"column {name}: {x!r} != {y!r}\nspark={ra}\nduck={rb}"


def check_against_sql(df, sql: str, path: str) -> int:
    """Assert ``df`` holds the same rows as ``sql`` over the tables in ``path``."""
    con = duck(path)
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), duck_rows, df.columns)
    return len(duck_rows)
