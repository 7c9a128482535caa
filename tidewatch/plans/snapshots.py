"""Analyses of the snapshot log: first-seen rows per key, key checks, arrival
and disagreement between overlapping captures.

Each capture repeats the previous day, so a key appears in several snapshots.
"First seen" is made explicit as the lowest (capture_hour, seq)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import APPROX_DISTINCT_RSD
from tidewatch.functions.times import capture_hour_start, hours_between
from tidewatch.operators.keys import anti_join_new, dedup_first, key_violations
from tidewatch.sources.tables import read_table

OBS_KEYS = ["station", "ts"]
FC_KEYS = ["place", "valid_ts", "issued_ts"]
FIRST_SEEN = ["capture_hour", "seq"]


def dedup_first_observations(snapshots: DataFrame) -> DataFrame:
    """One row per (station, ts), null-safe; the lowest (capture_hour, seq) wins,
    even when its level is null."""
    return dedup_first(snapshots, OBS_KEYS, FIRST_SEEN).select("station", "ts", "level", "seq", "capture_hour")


def dedup_first_forecasts(snapshots: DataFrame) -> DataFrame:
    """One row per (place, valid_ts, issued_ts), null-safe, first seen winning."""
    return dedup_first(snapshots, FC_KEYS, FIRST_SEEN).select(
        "place", "state", "level", "valid_ts", "issued_ts", "seq", "capture_hour"
    )


def snapshot_key_violations(snapshots: DataFrame) -> DataFrame:
    return key_violations(snapshots, OBS_KEYS, "level").select("station", "ts", "n_rows", "n_levels")


def forecast_key_violations(snapshots: DataFrame) -> DataFrame:
    return key_violations(snapshots, FC_KEYS, "level").select("place", "valid_ts", "issued_ts", "n_rows", "n_levels")


def approx_distinct_readings(snapshots: DataFrame, *, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct reading times per station."""
    return (
        snapshots.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("ts", rsd).cast("bigint").alias("approx_keys"))
    )


def arrival_delay(snapshots: DataFrame) -> DataFrame:
    """Hours from a reading's time to the start of the first capture hour holding it."""
    keys = (
        snapshots.where(F.col("station").isNotNull() & F.col("ts").isNotNull())
        .groupBy("station", "ts")
        .agg(F.min("capture_hour").alias("first_hour"))
    )
    delay = hours_between(F.col("ts"), capture_hour_start(F.col("first_hour")))
    return keys.withColumn("_d", delay).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min("_d").alias("min_delay"),
        F.avg("_d").alias("avg_delay"),
        F.max("_d").alias("max_delay"),
    )


def snapshot_disagreements(snapshots: DataFrame) -> DataFrame:
    """Keys whose captures give two or more distinct non-null levels."""
    grouped = (
        snapshots.where(F.col("station").isNotNull() & F.col("ts").isNotNull())
        .groupBy("station", "ts")
        .agg(
            F.count_distinct("level").alias("n_values"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
            F.count_distinct("capture_hour").alias("n_captures"),
            F.min_by("level", F.struct("capture_hour", "seq")).alias("first_level"),
        )
    )
    return grouped.where(F.col("n_values") >= 2)


def keys_near(stored: DataFrame, batch: DataFrame, time_col: str) -> DataFrame:
    """Stored rows whose ``time_col`` lies within the batch's time range, or is null.

    Only such stored keys can match the batch, and the range is pushed into the
    store scan as a literal filter, so Parquet skips row groups (and files) of
    other periods. The range is one small aggregate over the batch. Its bounds
    travel as text: a Python datetime would be shifted by the difference between
    the time zones of Python and of the session.
    """
    lo, hi = batch.agg(F.min(time_col).cast("string"), F.max(time_col).cast("string")).first()
    if lo is None:
        return stored.where(F.col(time_col).isNull())
    return stored.where(F.col(time_col).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")) | F.col(time_col).isNull())


def new_rows(snapshots: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """First-seen snapshot rows whose key is not stored yet, with the columns they came with."""
    first = dedup_first(snapshots, keys, FIRST_SEEN, keep_safe_keys=True)
    return anti_join_new(first, stored.select(*keys), keys)


def new_observation_rows(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """First-seen snapshot rows whose (station, ts) key is not stored yet."""
    return new_rows(snapshots, stored, OBS_KEYS).select("station", "ts", "level", "seq", "capture_hour")


def new_forecast_rows(snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """First-seen snapshot rows whose (place, valid_ts, issued_ts) key is not stored yet."""
    return new_rows(snapshots, stored, FC_KEYS).select(
        "place", "state", "level", "valid_ts", "issued_ts", "seq", "capture_hour"
    )


def ingest_report(
    level_snapshots: DataFrame, forecast_snapshots: DataFrame, stored_levels: DataFrame, stored_forecasts: DataFrame
) -> DataFrame:
    """Per capture hour: snapshot rows and the new keys it would add to each store.

    Only keys and the order of captures are compared, so levels and states don't move.
    """
    def n_new(snapshots: DataFrame, stored: DataFrame, keys: list[str], name: str) -> DataFrame:
        return new_rows(snapshots.select(*keys, *FIRST_SEEN), stored, keys).groupBy("capture_hour").agg(F.count(F.lit(1)).alias(name))

    obs_rows = level_snapshots.groupBy("capture_hour").agg(F.count(F.lit(1)).alias("n_obs_rows"))
    fc_rows = forecast_snapshots.groupBy("capture_hour").agg(F.count(F.lit(1)).alias("n_fc_rows"))
    obs_new = n_new(level_snapshots, stored_levels, OBS_KEYS, "n_obs_new")
    fc_new = n_new(forecast_snapshots, stored_forecasts, FC_KEYS, "n_fc_new")
    out = obs_rows.join(fc_rows, "capture_hour", "full_outer")
    out = out.join(obs_new, "capture_hour", "left").join(fc_new, "capture_hour", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "capture_hour",
        F.coalesce("n_obs_rows", zero).alias("n_obs_rows"),
        F.coalesce("n_obs_new", zero).alias("n_obs_new"),
        F.coalesce("n_fc_rows", zero).alias("n_fc_rows"),
        F.coalesce("n_fc_new", zero).alias("n_fc_new"),
    )


def run_dedup_first_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_first_observations(read_table(spark, tables_dir, "level_snapshots"))


def run_dedup_first_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_first_forecasts(read_table(spark, tables_dir, "forecast_snapshots"))


def run_snapshot_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_key_violations(read_table(spark, tables_dir, "level_snapshots"))


def run_forecast_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_key_violations(read_table(spark, tables_dir, "forecast_snapshots"))


def run_approx_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_readings(read_table(spark, tables_dir, "level_snapshots"))


def run_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delay(read_table(spark, tables_dir, "level_snapshots"))


def run_snapshot_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_disagreements(read_table(spark, tables_dir, "level_snapshots"))


def run_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_report(
        read_table(spark, tables_dir, "level_snapshots"),
        read_table(spark, tables_dir, "forecast_snapshots"),
        read_table(spark, tables_dir, "stored_levels"),
        read_table(spark, tables_dir, "stored_forecasts"),
    )
