"""Small intermediate tables in the shared folder, so that lost executors never force expensive steps to run again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brigade.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the session's shared work folder and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
