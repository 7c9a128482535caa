"""Keyed, insert-only Parquet stores for observations and forecasts.

A store is an optional read-only base table plus the batches appended to it,
each batch in its own folder under the store root. Appends never touch earlier
files, so a failed append leaves nothing visible (Spark commits a folder only
when its job succeeds and hides ``_temporary`` output) and a retried append is
safe: the ingest jobs anti-join against the store as it stands, so rows that
did land are not appended again.

A whole-store rewrite (used only by the null-level repair) writes a new
generation folder and then records it as current. So does a merge, which turns the
batches since the last merge into few files for each calendar month. It rewrites only
the months that these batches touch and takes over the others as they are. Later loads
read only the months they touch. Files of earlier generations are never changed, so
readers that have them open go on. Rewrites, merges and loads of one store must not
run at the same time.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from tidewatch.sources.markers import add_record, committed, read_records, record_rows

LEVEL_SCHEMA = StructType(
    [
        StructField("station", StringType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("level", DoubleType(), True),
    ]
)

FORECAST_SCHEMA = StructType(
    [
        StructField("place", StringType(), True),
        StructField("state", StringType(), True),
        StructField("level", DoubleType(), True),
        StructField("valid_ts", TimestampNTZType(), True),
        StructField("issued_ts", TimestampNTZType(), True),
    ]
)

LEVEL_KEYS = ("station", "ts")
FORECAST_KEYS = ("place", "valid_ts", "issued_ts")

_GENERATIONS = "_generations"
_MONTHS = "_months"
#: Stands for the month of rows without a time.
_NO_MONTH = "none"


@dataclass
class ParquetStore:
    """An insert-only table keyed by ``keys``; see the module notes.

    All bookkeeping goes through Spark (see ``tidewatch.sources.markers``), so
    the root may be a local folder, HDFS or an object store.
    """

    root: str
    schema: StructType
    keys: tuple[str, ...]
    base: str | None = None
    time_col: str | None = None
    month_col: str | None = None

    def _generation(self, spark: SparkSession) -> str | None:
        # Generation names sort by creation time; the newest committed one is current.
        gens = [v for n, v in read_records(spark, os.path.join(self.root, _GENERATIONS)) if n == "generation" and v]
        return max(gens) if gens else None

    def _data_dir(self, spark: SparkSession) -> str:
        gen = self._generation(spark)
        return os.path.join(self.root, gen) if gen else os.path.join(self.root, "data")

    def _read_data(self, spark: SparkSession, data: str) -> DataFrame | None:
        try:
            return spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(data)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _merged_months(self, spark: SparkSession, gen: str | None) -> dict[str, str]:
        """The folder of each merged month."""
        return dict(read_records(spark, os.path.join(self.root, gen, _MONTHS))) if gen else {}

    def _month(self) -> Column:
        return F.coalesce(F.trunc(F.col(self.month_col), "month").cast("string"), F.lit(_NO_MONTH))

    def _read_months(self, spark: SparkSession, folders: Iterable[str]) -> list[DataFrame]:
        paths = [os.path.join(self.root, f) for f in folders]
        return [spark.read.schema(self.schema).parquet(*paths)] if paths else []

    def ensure(self, spark: SparkSession) -> ParquetStore:
        """Create the store if absent: an empty first batch with the schema."""
        data = self._data_dir(spark)
        if self.base is None and self._read_data(spark, data) is None and self._generation(spark) is None:
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(os.path.join(data, "batch-init"))
        return self

    def read(self, spark: SparkSession, *, without_batch: str | None = None, near: DataFrame | None = None) -> DataFrame:
        """All stored rows: base (unless rewritten), merged months and every later batch.

        ``near`` names rows to compare the store with: of the merged months, only
        those from their first to their last one are read, and the rows without a time.
        ``without_batch`` leaves out the files of one batch, so a batch that is
        being recomputed is compared with the store as it stood before it.
        """
        gen = self._generation(spark)
        data = os.path.join(self.root, gen) if gen else os.path.join(self.root, "data")
        months = self._merged_months(spark, gen)
        if months and near is not None:
            lo, hi = near.agg(*[f(F.trunc(F.col(self.month_col), "month").cast("string")) for f in (F.min, F.max)]).first()
            months = {m: f for m, f in months.items() if m == _NO_MONTH or (lo and lo <= m <= hi)}
        parts: list[DataFrame] = self._read_months(spark, months.values())
        if gen is None and self.base is not None:
            parts.append(spark.read.schema(self.schema).parquet(self.base))
        stored = self._read_data(spark, data)
        if stored is not None and without_batch is not None:
            own = F.col("_metadata.file_path").contains(f"/batch-{without_batch}/")
            stored = stored.where(~own).select(*[f.name for f in self.schema.fields])
        if stored is not None:
            parts.append(stored)
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame, batch_id: str | None = None) -> str:
        """Append ``rows`` as one new batch folder and return its path."""
        path = self.batch_path(rows.sparkSession, batch_id or uuid.uuid4().hex)
        # Rows sorted by key within each file give tight per-row-group min/max
        # statistics, so later key scans restricted to a time range skip most
        # of the store.
        cols = [f.name for f in self.schema.fields]
        order = [self.time_col, *[k for k in self.keys if k != self.time_col]] if self.time_col else list(self.keys)
        rows.select(*cols).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
        return path

    def batch_path(self, spark: SparkSession, batch_id: str) -> str:
        return os.path.join(self._data_dir(spark), f"batch-{batch_id}")

    def has_batch(self, spark: SparkSession, batch_id: str) -> bool:
        """Whether a batch of this id was committed (its folder has ``_SUCCESS``)."""
        return committed(spark, self.batch_path(spark, batch_id))

    def read_batches(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Rows of the committed batches whose id starts with ``prefix``."""
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.option("pathGlobFilter", "*.parquet").parquet(os.path.join(self._data_dir(spark), f"batch-{prefix}*"))

    def read_batch(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def rewrite(self, rows: DataFrame) -> str:
        """Replace the whole content by ``rows`` as a new generation.

        The generation's data is written first; the store moves to it only
        when its record commits, so an interrupted rewrite leaves the store
        as it was.
        """
        spark = rows.sparkSession
        gen = f"gen-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            os.path.join(self.root, gen, "batch-0")
        )
        add_record(spark, os.path.join(self.root, _GENERATIONS), "generation", gen)
        return gen


    def merge(self, spark: SparkSession) -> int:
        """Merge the batches since the last merge into the files of their months; how many months that changed.

        A month's rows, repeated ones too, stay as they are. A stop before the end
        leaves the store as it was.
        """
        gen = self._generation(spark)
        months = self._merged_months(spark, gen)
        loose = [] if gen or not self.base else [spark.read.schema(self.schema).parquet(self.base)]
        batches = self._read_data(spark, self._data_dir(spark))
        loose += [] if batches is None else [batches]
        if not loose:
            return 0
        rows = reduce(DataFrame.unionByName, loose)
        # One row for each month, a few hundred for decades.
        touched = {r[0] for r in rows.select(self._month()).distinct().collect()}
        if not touched:
            return 0
        rows = reduce(DataFrame.unionByName, self._read_months(spark, [f for m, f in months.items() if m in touched]), rows)
        new = f"gen-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        merged = f"merged-{new}"
        # Rebalancing gives a month one file, or several of a good size if it is large.
        balanced = rows.withColumn("month", self._month()).hint("rebalance", "month").sortWithinPartitions("month", self.time_col, *self.keys)
        balanced.write.partitionBy("month").parquet(os.path.join(self.root, merged))
        months |= {m: f"{merged}/month={m}" for m in touched}
        record_rows(spark, list(months.items())).write.json(os.path.join(self.root, new, _MONTHS))
        add_record(spark, os.path.join(self.root, _GENERATIONS), "generation", new)
        return len(touched)

    def months(self, spark: SparkSession) -> DataFrame:
        """``month`` and ``n_rows`` of the rows in the store; the month is null for rows without a time."""
        return self.read(spark).groupBy(F.trunc(F.col(self.month_col), "month").alias("month")).agg(F.count("*").alias("n_rows"))


def level_store(root: str, base: str | None = None) -> ParquetStore:
    return ParquetStore(root, LEVEL_SCHEMA, LEVEL_KEYS, base, time_col="ts", month_col="ts")


def forecast_store(root: str, base: str | None = None) -> ParquetStore:
    return ParquetStore(root, FORECAST_SCHEMA, FORECAST_KEYS, base, time_col="issued_ts", month_col="valid_ts")
