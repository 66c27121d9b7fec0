"""Table sinks: overwrite, keyed idempotent append and run publication.

Parquet folders have no transactions, so jobs follow two rules. A retried step
must not add rows twice: appends skip keys already stored, and per-day outputs
overwrite only their own day partition. A multi-table refresh writes into a
fresh run folder and becomes visible only when a marker naming the run is
written after every table, so readers never see half a refresh.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.session import run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` (only the written partitions when partitioned) and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    return spark.createDataFrame([], like.schema)


def replace_rows(df: DataFrame, path: str, part: str, value, keys: DataFrame) -> DataFrame:
    """Replace the rows of partition ``part`` = ``value`` that belong to ``keys``; all other rows stay.

    Returns the whole table. The new partition is staged first, for it is read and written.
    """
    spark = df.sparkSession
    here = F.col(part) == F.lit(value)
    others = read_or_empty(spark, path, df).where(here).join(keys, keys.columns, "left_anti").select(*df.columns)
    staged = run_folder(spark, "replace")
    df.unionByName(others).write.parquet(staged)
    return write_table(spark.read.schema(df.schema).parquet(staged), path, [part])


def replace_keys(df: DataFrame, path: str, part: str, keys: DataFrame) -> DataFrame:
    """Replace all rows of ``keys``, in every partition; rows of other keys stay. Returns the whole table."""
    spark = df.sparkSession
    others = read_or_empty(spark, path, df).join(keys, keys.columns, "left_anti").select(*df.columns)
    staged = run_folder(spark, "replace")
    df.unionByName(others).repartition(part).write.parquet(staged)
    return write_whole(spark.read.schema(df.schema).parquet(staged), path, part)


def write_whole(df: DataFrame, path: str, part: str) -> DataFrame:
    """Overwrite a whole table, also those partitions that get no rows any more."""
    df.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(part).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_new(df: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key ``path`` does not hold yet; return the new rows.

    The new rows are staged first, because the target is both read (for the
    key check) and written.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    stored = read_or_empty(spark, path, df)
    fresh = df.dropDuplicates(keys).join(stored.select(*keys), keys, "left_anti").select(*df.columns)
    staged = path.rstrip("/") + f"._staged-{uuid.uuid4().hex[:8]}"
    fresh.write.mode("overwrite").parquet(staged)
    fresh = spark.read.parquet(staged)
    fresh.write.mode("append").parquet(path)
    return fresh


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Mark ``run`` under ``root`` as complete; the newest marker is the live run."""
    marker = spark.createDataFrame([(run,)], "run string").withColumn("published_at", F.current_timestamp())
    marker.coalesce(1).write.mode("append").parquet(os.path.join(root, "_published"))


def published_run(spark: SparkSession, root: str) -> str | None:
    path = os.path.join(root, "_published")
    if not exists(spark, path):
        return None
    row = spark.read.parquet(path).orderBy(F.col("published_at").desc(), F.col("run").desc()).first()
    return row["run"] if row else None


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]
