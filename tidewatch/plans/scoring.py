"""Forecast verification: align forecasts with observed levels and score them.

The whole verification is one lazy plan for all stations: the station map pairs
gauges with forecast places, each station's last reading time clips the
forecasts, a bucketed two-sided as-of join interpolates the observed level at
every forecast's valid time, and grouped aggregates turn the errors into
scores. There is no loop over stations and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_BUCKET_HOURS, DEFAULT_QUANTILE_BIN, ERROR_QUANTILE, ERROR_THRESHOLD_M
from tidewatch.functions.times import hours_between
from tidewatch.operators.quantiles import approx_quantiles, exact_quantile
from tidewatch.operators.series import interpolate_at
from tidewatch.sources.tables import read_table

ERROR_COLUMNS = [
    "station",
    "valid_ts",
    "forecast",
    "issued_ts",
    "observed",
    "lead_hours",
    "abs_error",
    "rel_error_pct",
]


def station_readings(levels: DataFrame) -> DataFrame:
    """Stored readings usable as a time axis: non-null station and time."""
    return levels.where(F.col("station").isNotNull() & F.col("ts").isNotNull())


def time_bounds(levels: DataFrame) -> DataFrame:
    """First and last reading time per station, null-level readings counting."""
    return station_readings(levels).groupBy("station").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("level").isNull()).alias("n_null_level"),
    )


def mapped_forecasts(forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Forecasts of mapped places with their station; names match exactly.

    The station map is a small dimension; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return forecasts.where(F.col("place").isNotNull()).join(station_map.select("station", "place"), "place", "inner")


def clip_to_observed(forecasts: DataFrame, levels: DataFrame, station_map: DataFrame) -> DataFrame:
    """Mapped forecasts valid no later than their station's last reading.

    The bound is inclusive, counts null-level readings and there is no lower
    bound. Written as an aggregate plus join, not a correlated subquery.
    """
    bounds = time_bounds(levels).select("station", "last_ts")
    fc = mapped_forecasts(forecasts.where(F.col("valid_ts").isNotNull()), station_map)
    return fc.join(bounds, "station", "inner").where(F.col("valid_ts") <= F.col("last_ts")).drop("last_ts")


def interpolate_observed(
    levels: DataFrame,
    forecasts: DataFrame,
    station_map: DataFrame,
    *,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Observed level at each clipped forecast's valid time, all repeats kept.

    Columns: station, valid_ts, issued_ts, forecast, observed. Forecasts whose
    station has no valid reading at all are dropped.
    """
    mapped = mapped_forecasts(forecasts.where(F.col("valid_ts").isNotNull()), station_map).select(
        "station", "valid_ts", "issued_ts", F.col("level").alias("forecast")
    )
    aligned = interpolate_at(
        station_readings(levels).select("station", "ts", "level"),
        mapped,
        key="station",
        time_col="ts",
        value_col="level",
        target_time="valid_ts",
        out_col="observed",
        last_col="_last_ts",
        bucket_hours=bucket_hours,
    )
    # Forecasts past the last reading are dropped here rather than by a join on station.
    return aligned.where(F.col("observed").isNotNull() & (F.col("valid_ts") <= F.col("_last_ts"))).drop("_last_ts")


def forecast_errors(
    levels: DataFrame,
    forecasts: DataFrame,
    station_map: DataFrame,
    *,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Error of every scored forecast against the interpolated observation.

    Steps: interpolate; drop null forecasts; lead time in fractional hours and
    keep leads >= 0; collapse repeats of one value for one valid time to the
    earliest issue (a revised value is scored again); absolute and relative
    error, the latter null when the observation is zero.
    """
    aligned = interpolate_observed(levels, forecasts, station_map, bucket_hours=bucket_hours)
    scored = aligned.where(F.col("forecast").isNotNull()).withColumn(
        "lead_hours", hours_between(F.col("issued_ts"), F.col("valid_ts"))
    )
    scored = scored.where(F.col("lead_hours") >= 0)
    # Earliest issue per (station, valid_ts, forecast). The observed value only
    # depends on (station, valid_ts), so it is the same across the group, and
    # plain min/max keep the aggregate hash-based with map-side combining.
    first = scored.groupBy("station", "valid_ts", "forecast").agg(
        F.min("issued_ts").alias("issued_ts"), F.max("observed").alias("observed")
    )
    obs = F.col("observed")
    fc = F.col("forecast")
    return first.select(
        "station",
        "valid_ts",
        "forecast",
        "issued_ts",
        obs.alias("observed"),
        hours_between(F.col("issued_ts"), F.col("valid_ts")).alias("lead_hours"),
        F.abs(obs - fc).alias("abs_error"),
        F.try_divide(F.lit(100.0) * (obs - fc), obs).alias("rel_error_pct"),
    )


def score(
    errors: DataFrame,
    keys: Sequence[str],
    *,
    threshold: float = ERROR_THRESHOLD_M,
    q: float = ERROR_QUANTILE,
    quantile_col: str = "p97",
    with_bias: bool = False,
    bin_width: float = DEFAULT_QUANTILE_BIN,
) -> DataFrame:
    """Scores per group of error rows: n, rmse, pct_over, exact quantile, bias.

    rmse divides by n; pct_over is the share of absolute errors strictly above
    ``threshold`` on unrounded values, in percent; the quantile is exact and
    linear at rank ``q*(n-1)``; bias is the mean of (observed - forecast).
    Everything comes out of one shuffle of the error rows.
    """
    diff = F.col("forecast") - F.col("observed")
    sums: dict[str, Column] = {
        "_sq": diff * diff,
        "_over": (F.col("abs_error") > F.lit(threshold)).cast("long"),
    }
    if with_bias:
        sums["_bias"] = F.col("observed") - F.col("forecast")
    qdf = exact_quantile(errors, keys, "abs_error", q, out_col=quantile_col, bin_width=bin_width, extra_sums=sums)
    n = F.col("_n")
    cols = [
        *keys,
        n.cast("bigint").alias("n"),
        F.sqrt(F.col("_sq") / n).alias("rmse"),
        (F.lit(100.0) * F.col("_over") / n).alias("pct_over"),
        F.col(quantile_col),
    ]
    if with_bias:
        cols.append((F.col("_bias") / n).alias("bias"))
    return qdf.select(*cols)


def forecast_scorecard(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Per station: n, RMSE, percent of absolute errors over 0.20 m, exact p97."""
    return score(forecast_errors(levels, forecasts, station_map), ["station"])


def scorecard_by_lead_day(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Scores per station and lead day, floor(lead_hours / 24)."""
    errors = forecast_errors(levels, forecasts, station_map).withColumn(
        "lead_day", F.floor(F.col("lead_hours") / 24).cast("int")
    )
    return score(errors, ["station", "lead_day"], with_bias=True)


def scorecard_by_month(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Scores per station and calendar month of the valid time."""
    errors = forecast_errors(levels, forecasts, station_map).withColumn(
        "month", F.trunc(F.to_date("valid_ts"), "month")
    )
    return score(errors, ["station", "month"], with_bias=True)


def station_bias(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Mean signed error and shares of under- and over-forecasts per station."""
    e = forecast_errors(levels, forecasts, station_map)
    return e.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("observed") - F.col("forecast")).alias("bias"),
        F.avg((F.col("forecast") < F.col("observed")).cast("double")).alias("share_under"),
        F.avg((F.col("forecast") > F.col("observed")).cast("double")).alias("share_over"),
    )


def approx_forecast_scorecard(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Scorecard with a sketch-based 97th percentile; n, rmse and pct_over exact.

    Every aggregate here is partial, so this variant needs one shuffle of
    per-partition summaries and suits series of any length.
    """
    e = forecast_errors(levels, forecasts, station_map)
    diff = F.col("forecast") - F.col("observed")
    return e.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        (F.avg((F.col("abs_error") > F.lit(ERROR_THRESHOLD_M)).cast("double")) * 100).alias("pct_over"),
        *approx_quantiles(e, ["station"], "abs_error", [ERROR_QUANTILE], ["p97_approx"]),
    )


def merged_timeline(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Full outer match of clipped forecasts and readings on exact time, per station."""
    fc = clip_to_observed(forecasts, levels, station_map).select(
        "station", F.col("valid_ts").alias("ts"), F.col("level").alias("forecast"), "issued_ts"
    )
    mapped = station_map.select("station").distinct()
    obs = station_readings(levels).join(mapped, "station", "left_semi").select(
        "station", "ts", F.col("level").alias("observed")
    )
    return fc.join(obs, ["station", "ts"], "full_outer").select("station", "ts", "forecast", "issued_ts", "observed")


def forecast_lead_times(forecasts: DataFrame) -> DataFrame:
    """Lead time of every stored forecast with a valid time, negative included."""
    return forecasts.where(F.col("valid_ts").isNotNull()).select(
        "place", "valid_ts", "issued_ts", "level", hours_between(F.col("issued_ts"), F.col("valid_ts")).alias("lead_hours")
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "stored_levels"),
        read_table(spark, tables_dir, "stored_forecasts"),
        read_table(spark, tables_dir, "station_map"),
    )


def run_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_errors(*_inputs(spark, tables_dir))


def run_forecast_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_scorecard(*_inputs(spark, tables_dir))


def run_interpolate_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interpolate_observed(*_inputs(spark, tables_dir))


def run_clip_forecasts_to_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lv, fc, sm = _inputs(spark, tables_dir)
    return clip_to_observed(fc, lv, sm).select("station", "place", "state", "level", "valid_ts", "issued_ts")


def run_scorecard_by_lead_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard_by_lead_day(*_inputs(spark, tables_dir))


def run_scorecard_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard_by_month(*_inputs(spark, tables_dir))


def run_station_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_bias(*_inputs(spark, tables_dir))


def run_approx_forecast_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_forecast_scorecard(*_inputs(spark, tables_dir))


def run_merged_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_timeline(*_inputs(spark, tables_dir))


def run_forecast_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_lead_times(read_table(spark, tables_dir, "stored_forecasts"))
