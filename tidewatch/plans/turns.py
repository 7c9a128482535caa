"""Compare the forecast high and low waters with the turns of the tide in the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import normalize_state
from tidewatch.functions.times import micros_between, time_bucket
from tidewatch.plans.scoring import mapped_forecasts
from tidewatch.sources.tables import read_table

#: How forecasts name a high and a low water.
KINDS = {"pleamar": "high", "bajamar": "low"}
WINDOW_HOURS = 3


def tide_turn_timing(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame, window_hours: int = WINDOW_HOURS) -> DataFrame:
    """When the tide turned near each forecast high or low water, and how late that was.

    The turn is the highest or lowest reading at most ``window_hours`` from the
    forecast time, the earliest of equal ones. Events whose turn is the first or last
    of these readings are left out, as the tide may have turned outside of them.

    Readings and events meet by time buckets as wide as the whole window. An event lies
    in two of them at most, so a station's series is never joined as a whole.
    """
    width, reach = 2 * window_hours, F.expr(f"INTERVAL {window_hours} HOURS")
    kind = F.create_map(*[F.lit(word) for pair in KINDS.items() for word in pair])[normalize_state(F.col("state"))]
    events = (
        mapped_forecasts(forecasts.where("issued_ts <= valid_ts").withColumn("kind", kind).where("kind is not null"), station_map)
        .select("station", "kind", "valid_ts")
        .distinct()
    )
    first, last = (time_bucket(t, width) for t in (F.col("valid_ts") - reach, F.col("valid_ts") + reach))
    near = events.select("*", F.explode(F.sequence(first, last)).alias("bucket"))
    readings = levels.where("ts is not null and level is not null").select("station", "ts", "level", time_bucket(F.col("ts"), width).alias("bucket"))
    met = near.join(readings, ["station", "bucket"]).where(F.col("ts").between(F.col("valid_ts") - reach, F.col("valid_ts") + reach))
    height = F.when(F.col("kind") == "high", -F.col("level")).otherwise(F.col("level"))
    turns = met.groupBy("station", "kind", "valid_ts").agg(
        F.min(F.struct(height.alias("height"), "ts", "level")).alias("turn"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    late = micros_between(F.col("valid_ts"), F.col("turn.ts")) / 60_000_000.0
    return turns.where("turn.ts > first and turn.ts < last").select(
        "station", "kind", "valid_ts", F.col("turn.ts").alias("observed_ts"), F.col("turn.level").alias("observed"), late.alias("minutes_late")
    )


def run_tide_turn_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tide_turn_timing(*[read_table(spark, tables_dir, name) for name in ("stored_levels", "stored_forecasts", "station_map")])
