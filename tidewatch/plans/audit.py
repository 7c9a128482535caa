"""Explain for every stored forecast whether it was scored, and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.series import row_numbers
from tidewatch.plans.scoring import station_readings
from tidewatch.sources.tables import read_table

#: Outcomes of forecasts that were compared with a reading and so have a row number.
COMPARED = ("issued_late", "repeated", "scored")


def forecast_scoring_audit(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Each stored forecast with its station, the outcome of its scoring and its row number.

    ``outcome`` is the first that holds: ``unmapped`` (no station), ``incomplete`` (no
    valid time or level), ``unobserved`` (no readings, or none so late), ``issued_late``
    (after its valid time), ``repeated`` (an earlier row gave the same value) or
    ``scored``. ``row_no`` counts a station's compared forecasts from 0, by valid time,
    issue and level. It is the number that the exported error files give the scored ones.
    """
    reach = station_readings(levels).groupBy("station").agg(F.max("ts").alias("last_ts"), F.max("level").alias("any_level"))
    rows = forecasts.join(station_map.select("station", "place"), "place", "left").join(reach, "station", "left")
    observed = F.col("any_level").isNotNull() & (F.col("valid_ts") <= F.col("last_ts"))
    outcome = (
        F.when(F.col("station").isNull(), "unmapped")
        .when(F.col("valid_ts").isNull() | F.col("level").isNull(), "incomplete")
        .when(~F.coalesce(observed, F.lit(False)), "unobserved")
        .when(F.coalesce(F.col("issued_ts") <= F.col("valid_ts"), F.lit(False)), "scored")
        .otherwise("issued_late")
    )
    judged = rows.select("place", "station", "valid_ts", "issued_ts", "level", outcome.alias("outcome"))
    compared = row_numbers(judged.where(F.col("outcome").isin(*COMPARED)), "station", "valid_ts", ["issued_ts", "level"], "row_no")
    same = Window.partitionBy("station", "valid_ts", "level", "outcome").orderBy("row_no")
    repeated = (F.col("outcome") == "scored") & (F.row_number().over(same) > 1)
    numbered = compared.withColumn("outcome", F.when(repeated, "repeated").otherwise(F.col("outcome")))
    others = judged.where(~F.col("outcome").isin(*COMPARED)).withColumn("row_no", F.lit(None).cast("long"))
    return numbered.select(others.columns).unionByName(others)


def run_forecast_scoring_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_scoring_audit(*[read_table(spark, tables_dir, name) for name in ("stored_levels", "stored_forecasts", "station_map")])
