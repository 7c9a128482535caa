"""Reading the collection tables and locating the job's working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "capture_pages",
    "level_snapshots",
    "forecast_snapshots",
    "stored_levels",
    "stored_forecasts",
    "gauge_history",
    "station_map",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one collection table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster names in ``spark.checkpoint.dir``.

    Jobs that keep state (stores, snapshots, stream checkpoints) put it under
    this folder so every executor sees it and it survives executor loss. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    return ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    The configured value is returned as given; a folder known only to the
    context is returned without a ``file:`` scheme so local tools can use it.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not jdir.isDefined():
            sc.setCheckpointDir(conf)
        return conf
    if jdir.isDefined():
        path = jdir.get()
        return path[len("file:") :] if path.startswith("file:") else path
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="tidewatch-")
    sc.setCheckpointDir(path)
    return path


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders of many small files in a task per core while the block runs.

    Spark lists in a task for each file or folder otherwise, and does so several times for
    every batch of a stream. The session's own setting is put back after.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
