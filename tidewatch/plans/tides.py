"""Fit the astronomical tide to each gauge and use it: surge, tide tables, forecast skill.

A tide is a constant and four cosines of known speeds. Fitting it by least squares
needs only sums of products over the readings. These are combined before the
shuffle, so a gauge of any length adds one small row, which is solved by itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewatch.functions.times import micros_between
from tidewatch.plans.scoring import forecast_errors
from tidewatch.sources.tables import read_table

#: Degrees per hour of the constituents M2, S2, K1 and O1.
SPEEDS = {"M2": 28.9841042, "S2": 30.0, "K1": 15.0410686, "O1": 13.9430356}
#: A gauge needs this many reading times and days between the first and the last.
LEAST_TIMES = 100
LEAST_DAYS = 30
#: Months that the tide tables cover.
TABLE_MONTHS = 4
#: The tables look at steps of this many minutes, and at single minutes only where the tide can turn.
STEP_MINUTES = 15

_N_TERMS = 1 + 2 * len(SPEEDS)
_START = "2000-01-01 00:00:00"


def _minutes(ts: Column) -> Column:
    return micros_between(F.lit(_START).cast("timestamp_ntz"), ts) / 60_000_000.0


def _terms(minutes: Column) -> list[Column]:
    """The constant and each constituent's cosine and sine at a time."""
    angles = [F.radians(minutes * (speed / 60.0) % 360.0) for speed in SPEEDS.values()]
    return [F.lit(1.0), *[wave(angle) for angle in angles for wave in (F.cos, F.sin)]]


def _tide(minutes: Column) -> Column:
    return sum((F.col("tide_terms")[i] * term for i, term in enumerate(_terms(minutes))), F.lit(0.0))


@F.pandas_udf(ArrayType(DoubleType()))
def _solved(products: pd.Series, moments: pd.Series) -> pd.Series:
    """Least-squares weights from the upper triangle of each gauge's products and its moments."""
    found = []
    for upper, right in zip(products, moments):
        matrix = np.zeros((_N_TERMS, _N_TERMS))
        matrix[np.triu_indices(_N_TERMS)] = upper
        matrix += np.triu(matrix, 1).T
        weights = np.linalg.lstsq(matrix, np.asarray(right, float), rcond=1e-13)[0]
        # What is left of a wave that isn't there is rounding, far below any gauge's millimetres.
        weights[np.abs(weights) < 1e-10] = 0.0
        found.append(weights)
    return pd.Series(found)


def fit_tides(levels: DataFrame) -> DataFrame:
    """``station, tide_terms`` of every gauge with enough readings, each reading weighted alike.

    Readings need a station, a time and a level. Gauges with fewer than
    :data:`LEAST_TIMES` times, or less than :data:`LEAST_DAYS` days between the first
    and the last, have no tide.
    """
    times = _valid(levels).groupBy("station", "ts").agg(F.count("*").alias("n"), F.sum("level").alias("level"))
    terms = _terms(_minutes(F.col("ts")))
    named = times.select("station", "ts", "n", "level", *[t.alias(f"t{i}") for i, t in enumerate(terms)])
    t = [F.col(f"t{i}") for i in range(_N_TERMS)]
    sums = named.groupBy("station").agg(
        F.count("*").alias("n_times"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.array(*[F.sum(F.col("n") * t[i] * t[j]) for i in range(_N_TERMS) for j in range(i, _N_TERMS)]).alias("products"),
        F.array(*[F.sum(F.col("level") * t[i]) for i in range(_N_TERMS)]).alias("moments"),
    )
    enough = (F.col("n_times") >= LEAST_TIMES) & (F.col("last") >= F.col("first") + F.expr(f"INTERVAL {LEAST_DAYS} DAYS"))
    return sums.where(enough).select("station", _solved("products", "moments").alias("tide_terms"))


def _valid(levels: DataFrame) -> DataFrame:
    return levels.where("station is not null and ts is not null and level is not null")


def surge_residuals(levels: DataFrame) -> DataFrame:
    """Every reading split into its gauge's fitted tide and the surge that is left."""
    tide = _tide(_minutes(F.col("ts")))
    fitted = _valid(levels).join(fit_tides(levels), "station").select("station", "ts", "level", tide.alias("tide"))
    return fitted.withColumn("surge", F.col("level") - F.col("tide"))


def tide_tables(levels: DataFrame) -> DataFrame:
    """High and low waters of the four calendar months after that of the latest reading.

    Times are whole minutes: a high is a minute higher than the one before and no lower
    than the one after, a low the reverse. No readings give no rows.
    """
    latest = _valid(levels).agg(F.max("ts").cast("string")).first()[0]
    month = F.trunc(F.lit(latest).cast("date"), "month")
    days = F.sequence(F.add_months(month, 1), F.date_sub(F.add_months(month, 1 + TABLE_MONTHS), 1))
    each_day = fit_tides(levels).select("station", "tide_terms", F.explode(days).alias("day")).repartition("station", "day")
    midnight = _minutes(F.col("day").cast("timestamp_ntz")).cast("long")
    steps = each_day.select("station", "tide_terms", F.explode(F.sequence(midnight, midnight + 1439, F.lit(STEP_MINUTES))).alias("step")).where(_may_turn())
    # The same whole minute always gives the same number, whichever step asks for it.
    curve = F.transform(F.sequence(F.col("step") - 1, F.col("step") + STEP_MINUTES), _tide)
    # Exploding one array of one curve keeps it from being computed again for each use.
    curves = steps.select("station", "step", F.explode(F.array(curve)).alias("curve"))

    def minute(i: Column) -> Column:
        before, level, after = (F.get("curve", i + k) for k in range(3))
        kind = F.when((level > before) & (level >= after), "high").when((level < before) & (level <= after), "low")
        return F.struct((F.col("step") + i).alias("minute"), kind.alias("kind"), level.alias("level"))

    found = curves.select("station", F.inline(F.transform(F.sequence(F.lit(0), F.lit(STEP_MINUTES - 1)), minute))).where("kind is not null")
    ts = F.timestamp_add("MINUTE", F.col("minute"), F.lit(_START).cast("timestamp_ntz"))
    return found.select("station", ts.alias("ts"), "kind", "level")


def _may_turn() -> Column:
    """Whether the tide can turn within a step: the slope at its middle is no steeper than it can bend away until the ends."""
    middle = F.col("step") + F.lit(STEP_MINUTES / 2)
    waves = _terms(middle)[1:]
    slope, bend = F.lit(0.0), F.lit(0.0)
    for i, speed in enumerate(SPEEDS.values()):
        turn = math.radians(speed) / 60.0
        cosine, sine = F.col("tide_terms")[1 + 2 * i], F.col("tide_terms")[2 + 2 * i]
        slope += turn * (sine * waves[2 * i] - cosine * waves[2 * i + 1])
        bend += turn * turn * (F.abs(cosine) + F.abs(sine))
    return F.abs(slope) <= bend * (STEP_MINUTES / 2 + 1)


def forecast_skill_over_tide(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Per station and lead day, the forecasts' error beside that of the fitted tide alone.

    ``skill`` is positive where the forecasts are better, and null if the tide has no error.
    """
    errors = forecast_errors(levels, forecasts, station_map).join(fit_tides(levels), "station")
    tide_error = _tide(_minutes(F.col("valid_ts"))) - F.col("observed")
    scored = errors.select("station", F.floor(F.col("lead_hours") / 24).cast("int").alias("lead_day"), "abs_error", tide_error.alias("tide_error"))
    sums = scored.groupBy("station", "lead_day").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"),
        F.sqrt(F.avg(F.col("tide_error") * F.col("tide_error"))).alias("tide_rmse"),
    )
    ratio = F.try_divide("rmse", "tide_rmse")
    return sums.withColumn("skill", 1 - ratio * ratio)


def run_surge_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return surge_residuals(read_table(spark, tables_dir, "stored_levels"))


def run_tide_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tide_tables(read_table(spark, tables_dir, "stored_levels"))


def run_forecast_skill_over_tide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_skill_over_tide(*[read_table(spark, tables_dir, name) for name in ("stored_levels", "stored_forecasts", "station_map")])
