"""Analyses of the observation store: extremes, grids, statistics, episodes,
gaps, spikes and filled series. All are grouped aggregates with map-side
combining or bucketed window operators, so no station is funnelled through a
single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import APPROX_ACCURACY, DEFAULT_BUCKET_HOURS
from tidewatch.functions.times import floor_hour, hours_between
from tidewatch.operators.series import interpolate_at, linear_between, runs_above, strict_neighbours
from tidewatch.plans.scoring import station_readings, time_bounds
from tidewatch.sources.tables import read_table


def valid_readings(levels: DataFrame) -> DataFrame:
    """Readings with non-null station, time and level."""
    return station_readings(levels).where(F.col("level").isNotNull()).select("station", "ts", "level")


def daily_extremes(levels: DataFrame) -> DataFrame:
    """Lowest and highest level per station and day, with the earliest time of each."""
    r = valid_readings(levels)
    return r.groupBy("station", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("level").alias("min_level"),
        F.min_by("ts", F.struct(F.col("level"), F.col("ts"))).alias("min_ts"),
        F.max("level").alias("max_level"),
        F.min_by("ts", F.struct(-F.col("level"), F.col("ts"))).alias("max_ts"),
    )


def monthly_level_stats(levels: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation and range per station and month."""
    r = valid_readings(levels)
    return r.groupBy("station", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("level").alias("mean_level"),
        F.stddev_samp("level").alias("std_level"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )


def approx_level_quantiles(levels: DataFrame, *, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of level per station."""
    r = valid_readings(levels)
    pct = F.percentile_approx("level", [0.05, 0.5, 0.95], accuracy)
    return r.groupBy("station").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")).select(
        "station", "n", F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p95")
    )


def latest_levels(levels: DataFrame) -> DataFrame:
    """Most recent valid reading per station and the station's reading count."""
    r = valid_readings(levels)
    return r.groupBy("station").agg(
        F.max_by(F.struct("ts", "level"), F.struct("ts", "level")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    ).select("station", F.col("_last.ts").alias("ts"), F.col("_last.level").alias("level"), "readings")


def hourly_levels(levels: DataFrame, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Each station's level on the whole hours between its first and last valid
    reading, interpolated linearly in time; ``exact`` marks hours with a reading."""
    r = valid_readings(levels)
    bounds = r.groupBy("station").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    start = F.when(floor_hour(F.col("first")) == F.col("first"), F.col("first")).otherwise(
        floor_hour(F.col("first")) + F.expr("INTERVAL 1 HOUR")
    )
    end = floor_hour(F.col("last"))
    grid = (
        bounds.select("station", start.alias("_s"), end.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select("station", F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    )
    return interpolate_at(
        r,
        grid,
        key="station",
        time_col="ts",
        value_col="level",
        target_time="hour",
        out_col="level",
        exact_col="exact",
        bucket_hours=bucket_hours,
    ).select("station", "hour", "level", "exact")


def fill_level_gaps(levels: DataFrame, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Every stored row with a time, null levels filled by time interpolation."""
    rows = levels.where(F.col("ts").isNotNull()).select("station", "ts", "level")
    readings = rows.where(F.col("level").isNotNull())
    filled = interpolate_at(
        readings,
        rows,
        key="station",
        time_col="ts",
        value_col="level",
        target_time="ts",
        out_col="_interp",
        bucket_hours=bucket_hours,
    )
    return filled.select(
        "station",
        "ts",
        F.coalesce(F.col("level"), F.col("_interp")).alias("level_filled"),
        F.col("level").isNull().alias("was_null"),
    )


def high_water_events(levels: DataFrame, threshold: float = 2.0, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Maximal runs of consecutive valid readings strictly above ``threshold``."""
    return runs_above(valid_readings(levels), "station", "ts", "level", threshold, bucket_hours=bucket_hours).select(
        "station", "start_ts", "end_ts", "n_readings", "peak_level", "peak_ts"
    )


def reading_gaps(levels: DataFrame, gap_hours: float = 2.0, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Consecutive valid readings more than ``gap_hours`` apart."""
    nb = strict_neighbours(valid_readings(levels), "station", "ts", "level", bucket_hours=bucket_hours)
    length = hours_between(F.col("ts"), F.col("_next.t"))
    return nb.where(F.col("_next").isNotNull() & (length > F.lit(gap_hours))).select(
        "station", F.col("ts").alias("gap_start"), F.col("_next.t").alias("gap_end"), length.alias("gap_hours_len")
    )


def spike_readings(levels: DataFrame, delta: float = 0.5, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Readings further than ``delta`` from the line between their neighbours."""
    nb = strict_neighbours(valid_readings(levels), "station", "ts", "level", bucket_hours=bucket_hours)
    expected = linear_between(F.col("_prev"), F.col("_next"), F.col("ts"))
    out = nb.where(F.col("_prev").isNotNull() & F.col("_next").isNotNull()).select(
        "station", "ts", "level", expected.alias("expected")
    )
    out = out.withColumn("deviation", F.col("level") - F.col("expected"))
    return out.where(F.abs(F.col("deviation")) > F.lit(delta))


def station_time_bounds(levels: DataFrame) -> DataFrame:
    return time_bounds(levels).select("station", "first_ts", "last_ts", "n_readings", "n_null_level")


def _levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_levels")


def run_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_extremes(_levels(spark, tables_dir))


def run_monthly_level_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_level_stats(_levels(spark, tables_dir))


def run_approx_level_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_level_quantiles(_levels(spark, tables_dir))


def run_latest_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_levels(_levels(spark, tables_dir))


def run_hourly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_levels(_levels(spark, tables_dir))


def run_fill_level_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_level_gaps(_levels(spark, tables_dir))


def run_high_water_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_water_events(_levels(spark, tables_dir))


def run_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_gaps(_levels(spark, tables_dir))


def run_spike_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spike_readings(_levels(spark, tables_dir))


def run_station_time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_time_bounds(_levels(spark, tables_dir))
