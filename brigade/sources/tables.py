"""Typed scans of the domain tables and the bundle the operators read from.

``Tables`` reads each table once, with its declared schema, and hands the
operators one copy of every repeated row. Reads stay lazy, so Catalyst prunes
columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.session import run_folder
from brigade.sources.schema import REPEATING, SCHEMAS


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema.

    ``path`` is a folder holding ``<name>.parquet`` (or ``<name>.csv``) files or
    folders. CSV files have a header line that must name the declared columns,
    double the quotes inside quoted fields, leave nulls empty and quote empty
    text. Nested columns are JSON text, decoded into the declared struct and
    array types. A value that doesn't fit its type stops the job.
    """
    schema = SCHEMAS[name]
    location = os.path.join(path, f"{name}.{fmt}")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(location)
    if fmt == "csv":
        nested = {f.name for f in schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType))}
        flat = T.StructType([T.StructField(f.name, T.StringType() if f.name in nested else f.dataType, True)
                             for f in schema.fields])
        # An empty field is read as this mark, so that it differs from quoted empty text.
        df = spark.read.schema(flat).csv(location, header=True, enforceSchema=False, multiLine=True, escape='"',
                                         nullValue="\u0000", emptyValue="", mode="FAILFAST")
        for field in schema.fields:
            if field.name in nested:
                df = df.withColumn(field.name, F.from_json(field.name, field.dataType, {"mode": "FAILFAST"}))
        return df.select(*schema.fieldNames())
    raise ValueError(f"unsupported format {fmt!r}")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> "Tables":
    """Return the bundle of domain tables stored under ``path``."""
    return Tables(spark, path, fmt)


def one_copy(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of each repeated row.

    Rows of these tables that share a key are identical copies, so keeping one
    row per key equals dropping identical rows, and hashes one column instead
    of all of them. The aggregate it plans keeps only the columns later used.
    """
    if name in REPEATING:
        return df.dropDuplicates(REPEATING[name])
    return df


class Tables:
    """Lazily read domain tables, one copy of each repeated row.

    ``raw(name)`` gives the export as stored; attribute access gives the
    de-duplicated table (``t.customer_orders``). ``override`` swaps in another
    DataFrame for a table, which is how a job runs over its own snapshot.
    """

    def __init__(self, spark: SparkSession, path: str | None, fmt: str = "parquet",
                 override: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self._override = dict(override or {})
        self._scans: dict[str, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}
        self._folder: str | None = None

    def raw(self, name: str) -> DataFrame:
        if name in self._override:
            return self._override[name]
        if self.path is None:
            raise KeyError(f"table {name} not supplied")
        # One scan per table lists its files once, so that all that reads this bundle sees the same files.
        if name not in self._scans:
            self._scans[name] = read_table(self.spark, self.path, name, self.fmt)
        return self._scans[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.raw(name)
            self._cache[name] = df if name in self._override else one_copy(df, name)
        return self._cache[name]

    def where(self, name: str, condition) -> DataFrame:
        """Rows of a table matching ``condition``, one copy per key.

        Copies that share a key are identical, so filtering before dropping
        copies gives the same rows; done in this order the filter reaches the
        Parquet scan and the de-duplication shuffles only matching rows.
        """
        if name in self._override:
            return self._override[name].where(condition)
        return one_copy(self.raw(name).where(condition), name)

    def by_order(self, name: str, orders: DataFrame | None = None) -> DataFrame:
        """Rows of a table that belong to orders, one copy each, partitioned by order.

        Copies share their order too, so dropping them, grouping by order and
        joining orders all work on one shuffle. With ``orders``, only rows of
        those orders (column ``order_id``) are kept, before anything else.
        """
        rows = self.raw(name)
        if orders is not None:
            rows = rows.join(orders.select("order_id"), "order_id", "left_semi")
        if name in self._override:
            return rows
        return (rows.repartition("order_id") if orders is None else rows).dropDuplicates(["order_id", "id"])

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle where the given tables are replaced (already de-duplicated)."""
        merged = {**self._override, **frames}
        return Tables(self.spark, self.path, self.fmt, merged)

    def snapshot(self, columns: dict[str, list[str]]) -> "Tables":
        """A bundle that reads the given tables from copies written once, with one copy of each row and these columns.

        Dropping copies shuffles a table, so a job that reads it many times does that once. Rows that belong to an
        order are stored next to each other, which lets Spark sum them up before it moves them.
        """
        if self._folder:
            return self
        kept = self.with_tables()
        kept._folder = run_folder(self.spark, "snapshot")
        of = lambda name: self.by_order(name) if "order_id" in columns[name] else self.table(name)
        kept._override |= {name: kept.store_once(name, lambda: of(name).select(*columns[name])) for name in columns}
        return kept

    def store_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """What ``build`` derives from these tables; a snapshot stores it the first time and then reads it."""
        if not self._folder:
            return build()
        if name not in self._cache:
            df, path = build(), os.path.join(self._folder, name)
            # Most of these bytes are ids, which zstd halves.
            df.write.option("compression", "zstd").parquet(path)
            self._cache[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
