"""Loading the stores: snapshot ingest, history backfill, null-level repair and
the refresh-then-score job.

Every load is "insert unseen keys": first-seen dedup of the batch, a null-safe
anti-join against the store's key columns (Catalyst prunes the scan to them),
and an append of the result as a new batch. Running a load twice inserts
nothing the second time, null keys included.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.times import parse_iso_wall_clock
from tidewatch.operators.keys import anti_join_new, dealt_by_key, semi_join_stored
from tidewatch.plans.scoring import forecast_scorecard
from tidewatch.plans.snapshots import keys_near, new_forecast_rows, new_observation_rows
from tidewatch.sources.history import read_history_csv, type_history
from tidewatch.sources.store import LEVEL_KEYS, ParquetStore, forecast_store, level_store
from tidewatch.sources.tables import new_run_dir, read_table


@dataclass
class LoadResult:
    """Rows a load appended (read back from the written batch) and their count."""

    rows: DataFrame
    count: int
    batch_path: str | None


def _append_counted(spark: SparkSession, store: ParquetStore, rows: DataFrame) -> LoadResult:
    obs = Observation()
    counted = rows.observe(obs, F.count(F.lit(1)).alias("n"))
    path = store.append(counted)
    n = int(obs.get.get("n", 0))
    return LoadResult(store.read_batch(spark, path), n, path)


def ingest_observations(spark: SparkSession, snapshots: DataFrame, store: ParquetStore) -> LoadResult:
    """Insert snapshot rows whose (station, ts) key is not stored yet.

    First seen wins by (capture_hour, seq), even with a null level; stored rows
    are never changed, so a stored null level stays null.
    """
    store.ensure(spark)
    stored = keys_near(store.read(spark, near=snapshots), snapshots, "ts")
    new = new_observation_rows(snapshots, stored).select("station", "ts", "level")
    return _append_counted(spark, store, new)


def ingest_forecasts(spark: SparkSession, snapshots: DataFrame, store: ParquetStore) -> LoadResult:
    """Insert snapshot rows whose (place, valid_ts, issued_ts) key is not stored yet."""
    store.ensure(spark)
    stored = keys_near(store.read(spark, near=snapshots), snapshots, "issued_ts")
    new = new_forecast_rows(snapshots, stored).select("place", "state", "level", "valid_ts", "issued_ts")
    return _append_counted(spark, store, new)


def scan_backfill(history: DataFrame) -> DataFrame:
    """History rows typed; ``ok`` is false where the time does not parse."""
    return type_history(history)


def unreadable_history(history: DataFrame) -> DataFrame:
    """The history rows whose time does not parse, as text."""
    unreadable = parse_iso_wall_clock(F.col("ts_text")).isNull()
    return history.where(unreadable).select("source_file", "station", "ts_text", "level_text")


def quarantine_backfill(history: DataFrame, folder: str) -> str:
    """Write the history rows whose time does not parse to a quarantine table."""
    out = os.path.join(folder, "backfill_quarantine")
    unreadable_history(history).write.mode("overwrite").parquet(out)
    return out


def backfill_new_rows(history: DataFrame, stored: DataFrame) -> DataFrame:
    """History rows whose (station, ts) is absent from the store (source_file kept)."""
    typed = type_history(history).where(F.col("ok")).select("source_file", "station", "ts", "level")
    return anti_join_new(typed, stored.select(*LEVEL_KEYS), list(LEVEL_KEYS))


def backfill_key_violations(history: DataFrame, stored: DataFrame) -> DataFrame:
    """New keys the history gives more than once; non-empty means the backfill refuses."""
    new = backfill_new_rows(history, stored)
    return new.groupBy("station", "ts").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


def backfill_conflicts(history: DataFrame, stored: DataFrame) -> DataFrame:
    """History rows whose key is stored with a different level (null on one side differs)."""
    typed = type_history(history).where(F.col("ok")).select("station", "ts", F.col("level").alias("history_level"))
    s = stored.where(F.col("station").isNotNull() & F.col("ts").isNotNull()).select(
        "station", "ts", F.col("level").alias("stored_level")
    )
    keys = ["station", "ts"]
    j = dealt_by_key(typed, keys).join(dealt_by_key(s, keys).hint("merge"), keys, "inner")
    return j.where(~F.col("stored_level").eqNullSafe(F.col("history_level"))).select(
        "station", "ts", "stored_level", "history_level"
    )


def backfill_summary(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Per gauge: rows, unparseable rows, new keys, stored keys and conflicts."""
    typed = type_history(history)
    counts = typed.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("ok")).alias("n_bad")
    )
    keys = typed.where(F.col("ok")).select("station", "ts").distinct()
    stored_keys = stored.select("station", "ts").where(F.col("station").isNotNull() & F.col("ts").isNotNull())
    flagged = keys.join(stored_keys.distinct().withColumn("_stored", F.lit(True)), ["station", "ts"], "left")
    key_counts = flagged.groupBy("station").agg(
        F.count_if(F.col("_stored").isNull()).alias("n_new_keys"),
        F.count_if(F.col("_stored").isNotNull()).alias("n_stored_keys"),
    )
    conflicts = backfill_conflicts(history, stored).groupBy("station").agg(F.count(F.lit(1)).alias("n_conflicts"))
    zero = F.lit(0).cast("bigint")
    return (
        counts.join(key_counts, "station", "left")
        .join(conflicts, "station", "left")
        .select(
            "station",
            "n_rows",
            "n_bad",
            F.coalesce("n_new_keys", zero).alias("n_new_keys"),
            F.coalesce("n_stored_keys", zero).alias("n_stored_keys"),
            F.coalesce("n_conflicts", zero).alias("n_conflicts"),
        )
    )


class BackfillRefused(RuntimeError):
    """The history batch repeats a new key or holds an unparseable time."""


def backfill_observations(spark: SparkSession, history: DataFrame, store: ParquetStore) -> LoadResult:
    """Fill absent (station, ts) keys from history; stored values are never replaced.

    The whole batch is refused (nothing written) when a time does not parse or
    a new key appears twice. Both checks run inside the write job: a failing
    row raises, the job aborts and its output is never committed.
    """
    store.ensure(spark)
    typed = type_history(history)
    parse_guard = F.when(~F.col("ok"), F.raise_error(F.lit("backfill refused: unparseable time"))).otherwise(
        F.lit(True)
    )
    checked = typed.where(parse_guard).select("station", "ts", "level")
    new = anti_join_new(checked, store.read(spark).select(*LEVEL_KEYS), list(LEVEL_KEYS))
    per_key = F.count(F.lit(1)).over(Window.partitionBy("station", "ts"))
    repeat_guard = F.when(F.col("_n") > 1, F.raise_error(F.lit("backfill refused: repeated new key"))).otherwise(
        F.lit(True)
    )
    rows = new.withColumn("_n", per_key).where(repeat_guard).drop("_n")
    try:
        return _append_counted(spark, store, rows)
    except Exception as exc:
        if "backfill refused" in str(exc):
            raise BackfillRefused(str(exc).split("\n")[0]) from exc
        raise


def backfill_folder(spark: SparkSession, folder: str, store: ParquetStore) -> LoadResult:
    """Backfill the store from a folder of history files; a missing folder adds nothing."""
    return backfill_observations(spark, read_history_csv(spark, folder), store)


def repair_null_levels(spark: SparkSession, snapshots: DataFrame, store: ParquetStore) -> tuple[DataFrame, int]:
    """Give stored null levels the first known snapshot value for their key.

    One output row per stored row; only rows with non-null station and ts and
    a null level change. The store is rewritten as a new generation; a rerun
    finds nothing to repair and leaves the store as it is.
    """
    stored = store.read(spark)
    known = (
        snapshots.where(F.col("station").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .groupBy("station", "ts")
        .agg(F.min_by("level", F.struct("capture_hour", "seq")).alias("_fix"))
    )
    joined = stored.join(known, ["station", "ts"], "left")
    fixable = F.col("level").isNull() & F.col("_fix").isNotNull()
    obs = Observation()
    repaired = joined.select(
        "station", "ts", F.when(fixable, F.col("_fix")).otherwise(F.col("level")).alias("level"), fixable.alias("_fixed")
    ).observe(obs, F.count_if(F.col("_fixed")).alias("n"))
    candidates = stored.where(F.col("level").isNull() & F.col("station").isNotNull() & F.col("ts").isNotNull())
    if semi_join_stored(candidates, known.select("station", "ts"), ["station", "ts"]).isEmpty():
        return stored, 0
    store.rewrite(repaired.drop("_fixed"))
    return store.read(spark), int(obs.get.get("n", 0))


def repair_candidates(stored: DataFrame, snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Stored null levels for which a snapshot or a history file has a value."""
    cand = stored.where(F.col("station").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNull()).select(
        "station", "ts"
    ).distinct()
    snap = (
        snapshots.where(F.col("station").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .groupBy("station", "ts")
        .agg(F.min_by("level", F.struct("capture_hour", "seq")).alias("snapshot_level"))
    )
    hist = (
        type_history(history)
        .where(F.col("ok") & F.col("level").isNotNull())
        .groupBy("station", "ts")
        .agg(F.min("level").alias("history_min"), F.max("level").alias("history_max"))
    )
    out = cand.join(snap, ["station", "ts"], "left").join(hist, ["station", "ts"], "left")
    return out.where(F.col("snapshot_level").isNotNull() | F.col("history_min").isNotNull())


# ---------------------------------------------------------------- table runs


def _stores(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[ParquetStore, ParquetStore]:
    run = new_run_dir(spark, purpose)
    return (
        level_store(os.path.join(run, "stored_levels"), os.path.join(tables_dir, "stored_levels.parquet")),
        forecast_store(os.path.join(run, "stored_forecasts"), os.path.join(tables_dir, "stored_forecasts.parquet")),
    )


def run_ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels, _ = _stores(spark, tables_dir, "ingest-observations")
    return ingest_observations(spark, read_table(spark, tables_dir, "level_snapshots"), levels).rows


def run_ingest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, forecasts = _stores(spark, tables_dir, "ingest-forecasts")
    return ingest_forecasts(spark, read_table(spark, tables_dir, "forecast_snapshots"), forecasts).rows


def run_backfill_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels, _ = _stores(spark, tables_dir, "backfill")
    return backfill_observations(spark, read_table(spark, tables_dir, "gauge_history"), levels).rows


def run_scan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = read_table(spark, tables_dir, "gauge_history")
    quarantine_backfill(history, new_run_dir(spark, "scan-backfill"))
    return scan_backfill(history)


def run_backfill_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_key_violations(read_table(spark, tables_dir, "gauge_history"), read_table(spark, tables_dir, "stored_levels"))


def run_backfill_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_conflicts(read_table(spark, tables_dir, "gauge_history"), read_table(spark, tables_dir, "stored_levels"))


def run_backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_summary(read_table(spark, tables_dir, "gauge_history"), read_table(spark, tables_dir, "stored_levels"))


def run_repair_null_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels, _ = _stores(spark, tables_dir, "repair")
    out, _ = repair_null_levels(spark, read_table(spark, tables_dir, "level_snapshots"), levels)
    return out


def run_repair_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_candidates(
        read_table(spark, tables_dir, "stored_levels"),
        read_table(spark, tables_dir, "level_snapshots"),
        read_table(spark, tables_dir, "gauge_history"),
    )


def refresh_and_score(
    spark: SparkSession,
    level_snapshots: DataFrame,
    forecast_snapshots: DataFrame,
    history: DataFrame,
    levels: ParquetStore,
    forecasts: ParquetStore,
    station_map: DataFrame,
) -> DataFrame:
    """Ingest snapshots, then backfill history, then ingest forecasts; score
    over the stores once all three loads have committed."""
    ingest_observations(spark, level_snapshots, levels)
    backfill_observations(spark, history, levels)
    ingest_forecasts(spark, forecast_snapshots, forecasts)
    return forecast_scorecard(levels.read(spark), forecasts.read(spark), station_map)


def run_refresh_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels, forecasts = _stores(spark, tables_dir, "refresh")
    return refresh_and_score(
        spark,
        read_table(spark, tables_dir, "level_snapshots"),
        read_table(spark, tables_dir, "forecast_snapshots"),
        read_table(spark, tables_dir, "gauge_history"),
        levels,
        forecasts,
        read_table(spark, tables_dir, "station_map"),
    )
