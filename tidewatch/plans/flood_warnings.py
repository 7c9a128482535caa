"""Check the forecasts as flood warnings: which high waters they foretold, and how far ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import hours_between, time_bucket
from tidewatch.operators.series import runs_above
from tidewatch.plans.scoring import mapped_forecasts
from tidewatch.sources.tables import read_table

#: Level in metres above which the water is high.
THRESHOLD = 2.0
WINDOW_HOURS = 3


def high_water_warnings(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame, threshold: float = THRESHOLD, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """One row per high water and per false alarm of every mapped station.

    A high water is a run of readings above ``threshold`` without a gap of more than
    ``window_hours``. Forecasts for a time up to that far from it belong to it, and
    those above ``threshold`` are warnings. ``outcome`` is ``warned``, ``missed`` (only
    lower forecasts) or ``unforecast``. A warning away from all high waters is a
    ``false_alarm`` if readings lie near it on both sides; else nothing is known.

    High waters, forecasts and readings meet by station and time bucket, so no
    station is joined as a whole. All issues for one time are one row before that.
    """
    reach = F.expr(f"INTERVAL {window_hours} HOURS")
    bucket = lambda t: time_bucket(t, window_hours)
    known = levels.where("ts is not null and level is not null").join(station_map.select("station").distinct(), "station", "left_semi")
    readings = known.groupBy("station", "ts").agg(F.max("level").alias("level"))
    highs = runs_above(readings, "station", "ts", "level", threshold, most_hours=window_hours).select("station", "start_ts", "end_ts", F.col("peak_level").alias("peak"))

    valid = mapped_forecasts(forecasts.where("level is not null and valid_ts >= issued_ts"), station_map)
    warned = F.min(F.when(F.col("level") > threshold, F.col("issued_ts"))).alias("first_issued_ts")
    foretold = valid.groupBy("station", "valid_ts").agg(warned).withColumn("bucket", bucket(F.col("valid_ts")))

    # A forecast time away from all high waters keeps one row without a start.
    first, last = F.col("start_ts") - reach, F.col("end_ts") + reach
    near = highs.select("station", "start_ts", first.alias("first"), last.alias("last"), F.explode(F.sequence(bucket(first), bucket(last))).alias("bucket"))
    belongs = foretold.join(near, (foretold.station == near.station) & (foretold.bucket == near.bucket) & F.col("valid_ts").between(F.col("first"), F.col("last")), "left")
    belongs = belongs.select(foretold.station, "valid_ts", "first_issued_ts", "start_ts")

    found = belongs.where("start_ts is not null").groupBy("station", "start_ts").agg(F.min("first_issued_ts").alias("first_issued_ts"), F.lit(True).alias("forecast"))
    outcome = F.when(F.col("first_issued_ts").isNotNull(), "warned").when(F.col("forecast"), "missed").otherwise("unforecast")
    waters = highs.join(found, ["station", "start_ts"], "left").select("station", outcome.alias("outcome"), "start_ts", "end_ts", "peak", "first_issued_ts")

    alarms = belongs.where("start_ts is null and first_issued_ts is not null").drop("start_ts")
    around = alarms.withColumn("bucket", F.explode(F.sequence(bucket(F.col("valid_ts") - reach), bucket(F.col("valid_ts") + reach))))
    seen = around.join(readings.select("station", "ts", bucket(F.col("ts")).alias("bucket")), ["station", "bucket"])
    seen = seen.where(F.col("ts").between(F.col("valid_ts") - reach, F.col("valid_ts") + reach)).groupBy("station", "valid_ts", "first_issued_ts")
    both_sides = seen.agg(F.min("ts").alias("before"), F.max("ts").alias("after")).where("before <= valid_ts and after >= valid_ts")
    false_alarms = both_sides.select(
        "station", F.lit("false_alarm").alias("outcome"), F.col("valid_ts").alias("start_ts"), F.col("valid_ts").alias("end_ts"), F.lit(None).cast("double").alias("peak"), "first_issued_ts"
    )
    return waters.unionByName(false_alarms).withColumn("notice_hours", hours_between(F.col("first_issued_ts"), F.col("start_ts")))


def run_high_water_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_water_warnings(*[read_table(spark, tables_dir, name) for name in ("stored_levels", "stored_forecasts", "station_map")])
