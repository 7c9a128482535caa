"""What both stores will hold after the next loads, and what that changes, without loading anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.ingest import backfill_new_rows, unreadable_history
from tidewatch.plans.scoring import forecast_errors, forecast_scorecard
from tidewatch.plans.snapshots import new_forecast_rows, new_observation_rows
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

#: Observed levels that differ by less are the same.
SAME_LEVEL_M = 1e-9


def levels_after_loads(levels: DataFrame, snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Stored readings, then snapshot rows with keys not stored, then history rows with keys in neither.

    As in the loads, the first snapshot row with a key takes it, even without a level, and
    history counts only if all its times parse and no such key is given twice.
    """
    ensure_checkpoint_dir(levels.sparkSession)
    columns = ["station", "ts", "level"]
    known = levels.select(columns).unionByName(new_observation_rows(snapshots, levels).select(columns))
    if not unreadable_history(history).isEmpty():
        return known
    filled = backfill_new_rows(history, known).select(columns).checkpoint()
    repeated = filled.groupBy("station", "ts").count().where("count > 1")
    return known.unionByName(filled) if repeated.isEmpty() else known


def forecasts_after_loads(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored forecasts, then snapshot rows with keys not stored, the first of each key."""
    return forecasts.unionByName(new_forecast_rows(snapshots, forecasts).select(forecasts.columns))


def scorecard_after_loads(
    level_snapshots: DataFrame, forecast_snapshots: DataFrame, history: DataFrame, levels: DataFrame, forecasts: DataFrame, station_map: DataFrame
) -> DataFrame:
    """The scorecard that the stores will give once all loads have run."""
    return forecast_scorecard(levels_after_loads(levels, level_snapshots, history), forecasts_after_loads(forecasts, forecast_snapshots), station_map)


def forecast_error_changes(
    level_snapshots: DataFrame, forecast_snapshots: DataFrame, history: DataFrame, levels: DataFrame, forecasts: DataFrame, station_map: DataFrame
) -> DataFrame:
    """The forecast errors that the next loads add or change, with their old values beside the new."""
    key = ["station", "valid_ts", "forecast"]
    old = forecast_errors(levels, forecasts, station_map).select(*key, F.col("observed").alias("old_observed"), F.col("issued_ts").alias("old_issued_ts"))
    new = forecast_errors(levels_after_loads(levels, level_snapshots, history), forecasts_after_loads(forecasts, forecast_snapshots), station_map)
    moved = (F.abs(F.col("observed") - F.col("old_observed")) > SAME_LEVEL_M) | (F.col("issued_ts") != F.col("old_issued_ts"))
    change = F.when(F.col("old_issued_ts").isNull(), "added").when(moved, "changed")
    compared = new.join(old, key, "left").withColumn("change", change).where("change is not null")
    return compared.select(*key, "change", "old_observed", "observed", "old_issued_ts", "issued_ts")


def _inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    names = ("level_snapshots", "forecast_snapshots", "gauge_history", "stored_levels", "stored_forecasts", "station_map")
    return [read_table(spark, tables_dir, name) for name in names]


def run_scorecard_after_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard_after_loads(*_inputs(spark, tables_dir))


def run_forecast_error_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_error_changes(*_inputs(spark, tables_dir))
