"""Structured Streaming versions of the loads and the capture.

All jobs read files as they land (``readStream``), keep their progress in a
checkpoint folder and run with ``trigger(availableNow=True)``: each run drains
what has arrived and stops, and the next run resumes after the last committed
micro-batch. None uses a watermark, because late rows of any age must still be
accepted. For the loads the store itself is the state (each micro-batch is
anti-joined against it), so no state grows inside the stream.

Micro-batches are at-least-once. A replayed batch finds its batch folder
already committed, or its rows already stored, and appends nothing, so the
stores end as after exactly one run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidewatch.plans.capture import CapturePaths, capture_cycle
from tidewatch.plans.deliveries import settle_deliveries
from tidewatch.plans.pages import page_kind, page_status
from tidewatch.plans.scoring import forecast_scorecard
from tidewatch.plans.snapshots import keys_near, new_forecast_rows, new_observation_rows
from tidewatch.sources.history import HISTORY_TEXT_SCHEMA
from tidewatch.sources.html_tables import with_table_counts
from tidewatch.sources.snapshots import FORECAST_SNAPSHOT_SCHEMA, LEVEL_SNAPSHOT_SCHEMA, reader_options
from tidewatch.sources.store import ParquetStore
from tidewatch.sources.tables import few_listing_tasks

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PAGES_SCHEMA = StructType(
    [
        StructField("url", StringType(), True),
        StructField("captured_ts", TimestampNTZType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("html", StringType(), True),
        StructField("error", StringType(), True),
        StructField("page_id", LongType(), True),
    ]
)


def run_available(stream: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint: str, *, keep_rows: bool = False) -> None:
    """Drain what has arrived through ``fold`` and stop; resumable from ``checkpoint``.

    With ``keep_rows`` a batch is kept while it is folded, so its files are parsed once
    however often the fold reads it.
    """
    def fold_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fold(batch, batch_id)
        finally:
            batch.unpersist()

    with few_listing_tasks(stream.sparkSession):
        query = stream.writeStream.foreachBatch(fold_kept if keep_rows else fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def read_snapshot_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Snapshot CSVs as they land, each of one or more capture hours; a batch holds all that have landed.

    Rows carry their capture hour and number, so the loads find the first of a key
    whatever the order of the files within a batch.
    """
    with few_listing_tasks(spark):
        return reader_options(spark.readStream.schema(schema)).csv(folder)


def _store_fold(spark: SparkSession, store: ParquetStore, tag: str, new_rows: Callable[[DataFrame, DataFrame], DataFrame]):
    def fold(batch: DataFrame, batch_id: int) -> None:
        bid = f"{tag}-{batch_id:08d}"
        if store.has_batch(spark, bid):
            return
        # Compared with the store without this batch's own files, so a retry
        # after a torn commit recomputes the whole batch before overwriting it.
        rows = new_rows(batch, keys_near(store.read(spark, without_batch=bid, near=batch), batch, store.time_col))
        rows.select(*[f.name for f in store.schema.fields]).write.mode("overwrite").parquet(store.batch_path(spark, bid))

    return fold


def stream_ingest_observations(
    spark: SparkSession, snapshot_dir: str, store: ParquetStore, checkpoint: str, *, tag: str = "stream-obs"
) -> DataFrame:
    """Fold each landed observation snapshot into the store; return all rows the
    stream has appended so far."""
    store.ensure(spark)
    stream = read_snapshot_stream(spark, snapshot_dir, LEVEL_SNAPSHOT_SCHEMA)
    run_available(stream, _store_fold(spark, store, tag, new_observation_rows), checkpoint, keep_rows=True)
    return store.read_batches(spark, tag)


def stream_ingest_forecasts(
    spark: SparkSession, snapshot_dir: str, store: ParquetStore, checkpoint: str, *, tag: str = "stream-fc"
) -> DataFrame:
    """Fold each landed forecast snapshot into the store; return all rows the
    stream has appended so far."""
    store.ensure(spark)
    stream = read_snapshot_stream(spark, snapshot_dir, FORECAST_SNAPSHOT_SCHEMA)
    run_available(stream, _store_fold(spark, store, tag, new_forecast_rows), checkpoint, keep_rows=True)
    return store.read_batches(spark, tag)


def stream_dedup(
    spark: SparkSession,
    snapshot_dir: str,
    schema: StructType,
    keys: list[str],
    columns: list[str],
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Emit each key once across overlapping snapshots (streaming dedup).

    Seen keys live in the stream's state store, kept in the checkpoint, so a
    restart emits no key twice. There is no watermark, so the state holds every
    key seen. RocksDB holds it on disk, so it may outgrow executor memory.
    """
    stream = read_snapshot_stream(spark, snapshot_dir, schema).dropDuplicates(keys).select(*columns)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    # A query keeps the settings that the session has when it starts.
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    with few_listing_tasks(spark):
        try:
            query = writer.start()
        finally:
            spark.conf.set(STATE_PROVIDER, before)
        query.awaitTermination()
    return spark.read.parquet(sink)


def stream_backfill(spark: SparkSession, history_dir: str, store: ParquetStore, checkpoint: str, log_dir: str, *, tag: str = "stream-backfill") -> BackfillLog:
    """Fold history files into the store as they land, filling only absent keys.

    All files that have landed since the last batch are settled together, in the
    order of their names, as if each had come alone (see
    :func:`tidewatch.plans.deliveries.settle_deliveries`). What was added, refused and
    unreadable is logged per batch, before the store takes the batch, so a batch that
    is repeated after a stop gives the same log.
    """
    store.ensure(spark)
    schema = StructType([*HISTORY_TEXT_SCHEMA.fields, StructField("source_file", StringType(), True)])
    stream = (
        spark.readStream.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(history_dir)
    )
    log = BackfillLog(spark, log_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        bid = f"{tag}-{batch_id:08d}"
        if store.has_batch(spark, bid):
            return
        settled = settle_deliveries(batch, store.read(spark, without_batch=bid))
        for name in ("refusals", "unreadable", "added"):
            getattr(settled, name).write.mode("overwrite").parquet(os.path.join(log_dir, name, bid))
        # The batch is read back, so the store takes exactly what the log says.
        added = spark.read.schema(store.schema).parquet(os.path.join(log_dir, "added", bid))
        added.write.mode("overwrite").parquet(store.batch_path(spark, bid))

    run_available(stream, fold, checkpoint)
    return log


@dataclass
class BackfillLog:
    """Tables of what a streamed backfill did over all its batches so far."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(os.path.join(self.folder, name))

    @property
    def added(self) -> DataFrame:
        """Every reading inserted, with the file it came from."""
        return self._read("added", "station string, ts timestamp_ntz, level double, source_file string")

    @property
    def refusals(self) -> DataFrame:
        """Per refused file, the repeated new readings and the stations with unreadable times."""
        return self._read("refusals", "source_file string, reason string, station string, ts timestamp_ntz, n_rows long")

    @property
    def unreadable(self) -> DataFrame:
        """The rows whose times don't parse, as text."""
        return self._read("unreadable", "source_file string, station string, ts_text string, level_text string")


def stream_capture_cycle(
    spark: SparkSession,
    pages_dir: str,
    paths: CapturePaths,
    levels: ParquetStore,
    forecasts: ParquetStore,
    checkpoint: str,
) -> DataFrame:
    """Run the capture cycle on pages as they land, all that have landed in one
    micro-batch; returns the per-page report over all batches so far.

    Each micro-batch is a capture run named after its batch id, so a replayed
    batch resumes that run's recorded steps instead of repeating them.
    """
    report_dir = os.path.join(paths.root, "report")
    stream = spark.readStream.schema(PAGES_SCHEMA).parquet(pages_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-{batch_id:08d}"
        report = capture_cycle(spark, batch, paths, levels, forecasts, run_id=run)
        report.write.mode("overwrite").parquet(os.path.join(report_dir, run))

    run_available(stream, fold, checkpoint)
    return spark.read.option("recursiveFileLookup", "true").parquet(report_dir)


def stream_capture_health(spark: SparkSession, pages_dir: str, sink: str, checkpoint: str) -> DataFrame:
    """Daily fetch outcome counts kept current as pages land, late ones included.

    A streaming aggregation without watermark holds one state row per (day,
    kind); each micro-batch emits the groups it changed (update mode) and the
    sink keeps every emission, so the current counts are the latest emission
    per group.
    """
    pages = spark.readStream.schema(PAGES_SCHEMA).parquet(pages_dir)
    with_tables = with_table_counts(
        pages.select("page_id", "url", "captured_ts", "http_status", "html")
    ).withColumn("_failed", F.col("html").isNull())
    kind = page_kind(F.col("url"))
    status = page_status(kind, F.col("http_status"), F.col("_failed"), F.col("n_tables"))
    agg = with_tables.groupBy(F.to_date("captured_ts").alias("day"), page_kind(F.col("url"), "other").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("_failed")).alias("n_failed"),
        F.count_if(status == "accepted").alias("n_accepted"),
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(sink, f"batch-{batch_id:08d}")
        )

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emitted = spark.read.option("recursiveFileLookup", "true").parquet(sink)
    latest = emitted.groupBy("day", "kind").agg(
        F.max_by(F.struct("n_pages", "n_failed", "n_accepted"), F.col("_batch")).alias("_c")
    )
    return latest.select(
        "day",
        "kind",
        F.col("_c.n_pages").alias("n_pages"),
        F.col("_c.n_failed").alias("n_failed"),
        F.col("_c.n_accepted").alias("n_accepted"),
        (F.col("_c.n_pages") - F.col("_c.n_failed") - F.col("_c.n_accepted")).alias("n_rejected"),
    )


def stream_forecast_scorecard(
    spark: SparkSession,
    level_dir: str,
    forecast_dir: str,
    levels: ParquetStore,
    forecasts: ParquetStore,
    station_map: DataFrame,
    checkpoint_root: str,
    scorecard_dir: str,
) -> DataFrame:
    """Fold both snapshot streams into the stores, then rescore over the stores.

    Scoring is a batch job over the whole stores: a late reading changes the
    interpolation of forecasts already scored, so it cannot be folded in
    incrementally. Each run rewrites the scorecard table.
    """
    stream_ingest_observations(spark, level_dir, levels, os.path.join(checkpoint_root, "levels"))
    stream_ingest_forecasts(spark, forecast_dir, forecasts, os.path.join(checkpoint_root, "forecasts"))
    forecast_scorecard(levels.read(spark), forecasts.read(spark), station_map).write.mode("overwrite").parquet(scorecard_dir)
    return spark.read.parquet(scorecard_dir)
