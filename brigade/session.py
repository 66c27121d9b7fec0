"""Spark session settings and the shared work folder.

Every job in the package is a plain DataFrame plan; this module only builds a
session with settings that suit those plans and finds the shared folder where
jobs cut lineage (``checkpoint``) and stage their table writes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and hour buckets, adaptive execution for
# skewed joins and partition coalescing, and microsecond Parquet timestamps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_LOCAL_ROOT_KEY = "brigade.local.workRoot"


def build_session(master: str = "local[*]", app: str = "brigade", conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults, plus any overrides in ``conf``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    share_package_path(spark.sparkContext)
    work_root(spark)
    return spark


def share_package_path(context: SparkContext) -> None:
    """Let Python workers on this machine import the package from where this process has it.

    On a cluster the package is installed on every machine or sent with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is. Only
    when it is unset (a local session, as in tests) is a fresh local folder
    made and registered, so ``DataFrame.checkpoint`` always has a reliable home.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    root = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if root:
        return root
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    root = tempfile.mkdtemp(prefix="brigade-work-")
    sc.setCheckpointDir(os.path.join(root, "lineage"))
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
