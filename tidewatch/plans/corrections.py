"""Correct forecasts by the mean error that their station had before they were issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import ERROR_QUANTILE
from tidewatch.operators.quantiles import exact_quantile
from tidewatch.operators.series import earlier_totals
from tidewatch.plans.scoring import forecast_errors, mapped_forecasts
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table


def correction_backtest(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Per station, the error of past forecasts as issued and as they would have been corrected.

    A forecast is corrected by the mean of observed - forecast over the station's
    errors whose valid time lies before its issue, or not at all if there are none;
    ``n_corrected`` counts those that were.
    """
    errors = forecast_errors(levels, forecasts, station_map).withColumn("error", F.col("observed") - F.col("forecast"))
    judged = earlier_totals(errors, "station", time_col="valid_ts", value_col="error", as_of="issued_ts")
    left = F.col("error") - F.coalesce(F.try_divide("sum_earlier", "n_earlier"), F.lit(0.0))
    return judged.groupBy("station").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("n_earlier") > 0).alias("n_corrected"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.sqrt(F.avg(left * left)).alias("corrected_rmse"),
    )


def corrected_outlook(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Each station's newest forecast, corrected by its mean past error, with the band of past errors.

    Past errors are those valid before the newest issue. The band reaches as far to
    both sides of the corrected value as 97% of them lay from their mean. Without past
    errors ``n_past`` is 0 and the corrected values are null.
    """
    ensure_checkpoint_dir(levels.sparkSession)
    newest = forecasts.where(F.col("place").isNotNull()).groupBy("place").agg(F.max("issued_ts").alias("issued_ts"))
    issues = mapped_forecasts(newest, station_map).select("station", F.col("issued_ts").alias("issue"))
    outlook = (
        mapped_forecasts(forecasts.where("level is not null and valid_ts >= issued_ts").join(newest, ["place", "issued_ts"], "left_semi"), station_map)
        .select("station", "valid_ts", F.col("level").alias("forecast"), "issued_ts")
        .distinct()
    )
    past = forecast_errors(levels, forecasts, station_map).join(issues, "station").where("valid_ts < issue")
    past = past.select("station", (F.col("observed") - F.col("forecast")).alias("error")).checkpoint()
    bias = past.groupBy("station").agg(F.avg("error").alias("bias"))
    spread = past.join(bias, "station").select("station", "bias", F.abs(F.col("error") - F.col("bias")).alias("distance"))
    margin = exact_quantile(spread, ["station", "bias"], "distance", ERROR_QUANTILE, out_col="margin")
    corrected = F.col("forecast") + F.col("bias")
    return outlook.join(margin, "station", "left").select(
        "station",
        "valid_ts",
        "forecast",
        "issued_ts",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_past"),
        corrected.alias("corrected"),
        (corrected - F.col("margin")).alias("low"),
        (corrected + F.col("margin")).alias("high"),
    )


def _inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("stored_levels", "stored_forecasts", "station_map")]


def run_correction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correction_backtest(*_inputs(spark, tables_dir))


def run_corrected_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected_outlook(*_inputs(spark, tables_dir))
