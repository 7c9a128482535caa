"""Commit checks and small step records that work on any filesystem Spark writes to.

Spark's file commit protocol makes a write visible only when its job succeeds
and then leaves a ``_SUCCESS`` file in the output folder; the jobs here use it
to tell a finished write from an interrupted one. Their own small records
(which steps of a run finished, which store generation is current) are tiny
JSON files that Spark appends in jobs of their own, so a record exists exactly
when the job that wrote it committed. Everything goes through Spark's readers
and writers, so the same code runs on a local disk, HDFS or an object store.

Success markers must stay on (``mapreduce.fileoutputcommitter.marksuccessfuljobs``
is true by default, and the object-store committers write them too).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RECORD_SCHEMA = StructType([StructField("name", StringType(), False), StructField("value", StringType(), True)])


def _missing(exc: AnalysisException) -> bool:
    return exc.getCondition() == "PATH_NOT_FOUND"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` file exists).

    Only the path is checked; no job runs.
    """
    try:
        spark.read.format("binaryFile").load(path.rstrip("/") + "/_SUCCESS")
    except AnalysisException as exc:
        if _missing(exc):
            return False
        raise
    return True


def read_records(spark: SparkSession, folder: str) -> list[tuple[str, str | None]]:
    """All (name, value) records appended under ``folder``; none if it is absent."""
    try:
        rows = spark.read.schema(RECORD_SCHEMA).json(folder).collect()
    except AnalysisException as exc:
        if _missing(exc):
            return []
        raise
    return [(r["name"], r["value"]) for r in rows]


def record_rows(spark: SparkSession, records: list[tuple[str, str | None]]) -> DataFrame:
    """Records as rows that Spark makes itself, so no Python process starts for them."""
    made = [F.struct(F.lit(name).alias("name"), F.lit(value).cast("string").alias("value")) for name, value in records]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*made)))


def add_record(spark: SparkSession, folder: str, name: str, value: str | None = None) -> None:
    """Append one record as its own committed file under ``folder``."""
    record_rows(spark, [(name, value)]).write.mode("append").json(folder)
