"""Live tables: a raw export plus the batches of changes that jobs have applied since.

A batch writes only the rows it adds or changes, each table into a folder of
its own, and counts once a marker names it after all of them are written. A
batch that stopped half-way is written over by the next one with its number, so
a restarted job neither loses nor repeats work, and readers never see half a
batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.sources import sinks
from brigade.sources.schema import KEYS, SCHEMAS
from brigade.sources.tables import Tables


class LiveTables:
    """The tables of ``base`` as the finished batches under ``out`` left them."""

    def __init__(self, base: Tables, out: str):
        self.base, self.out = base, out
        marks = os.path.join(out, "_published")
        spark = base.spark
        self.batches = spark.read.parquet(marks).agg(F.max(F.col("run").cast("int"))).first()[0] if sinks.exists(spark, marks) else 0

    def changes(self, name: str, schema) -> DataFrame:
        """All rows that finished batches wrote for ``name``, with their ``batch``."""
        spark, frames = self.base.spark, None
        for n in range(1, self.batches + 1):
            path = os.path.join(self.out, name, f"batch-{n}")
            if sinks.exists(spark, path):
                rows = spark.read.schema(schema).parquet(path).withColumn("batch", F.lit(n))
                frames = rows if frames is None else frames.unionByName(rows)
        return frames if frames is not None else spark.createDataFrame([], schema).withColumn("batch", F.lit(0))

    def table(self, name: str) -> DataFrame:
        """A table with the latest version of every changed row."""
        stored = self.base.table(name)
        if not self.batches:
            return stored
        key = KEYS[name]
        rows = F.struct(*[F.col(c) for c in SCHEMAS[name].names])
        latest = self.changes(name, SCHEMAS[name]).groupBy(key).agg(F.max_by(rows, "batch").alias("row")).select("row.*")
        return stored.join(latest.select(key), key, "left_anti").select(*latest.columns).unionByName(latest)

    def tables(self, *names: str) -> Tables:
        """The bundle that operators read, with the live state of ``names``."""
        return self.base.with_tables(**{name: self.table(name) for name in names})

    def apply(self, **changed: DataFrame) -> "LiveTables":
        """Write the rows that a batch adds or changes, then make them count together."""
        for name, rows in changed.items():
            rows.write.mode("overwrite").parquet(os.path.join(self.out, name, f"batch-{self.batches + 1}"))
        sinks.publish(self.base.spark, self.out, str(self.batches + 1))
        return LiveTables(self.base, self.out)
