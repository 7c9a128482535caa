"""Order-dependent operators on long, irregular time series, built to scale.

A window partitioned by station alone puts a whole station in one task, and a
single busy gauge may hold a large share of all rows. Every operator here
therefore partitions by (station, time bucket): each bucket is windowed in
parallel, and a small per-bucket summary (first and last point of each bucket)
carries the nearest point across bucket borders. Gaps of any length are still
bridged, because the carry runs over the summary of all earlier or later
buckets, not over a fixed overlap.

Points are structs whose first field is the time, so struct ordering equals the
row order used by the windows and ``max``/``min`` over the summary pick the last
and first point of a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_BUCKET_HOURS
from tidewatch.functions.times import hours_between, micros_between, time_bucket
from tidewatch.operators.keys import safe_key_columns, safe_key_names


def neighbour_points(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    point: str,
    *,
    tiebreak: Sequence[Column] = (),
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
    prev_inclusive: bool = True,
    next_inclusive: bool = False,
    prev_name: str = "_prev",
    next_name: str = "_next",
    bucket_col: str | None = None,
    null_safe_keys: bool = True,
) -> DataFrame:
    """Add the nearest non-null ``point`` before and after each row.

    Rows are ordered by ``time_col`` then ``tiebreak`` within ``keys``
    (null-safe). ``prev_inclusive`` lets a row see its own point as previous;
    ``next_inclusive`` likewise for next. The result keeps all input columns and
    adds ``prev_name`` and ``next_name``; rows with no such point get null.

    ``bucket_col`` names a bucket column the caller already computed, and
    ``null_safe_keys=False`` says the keys are never null; with both, a caller
    that has already partitioned by (keys, bucket) adds no shuffle here.
    """
    bucket = F.col(bucket_col) if bucket_col else time_bucket(F.col(time_col), bucket_hours)
    if null_safe_keys:
        key_names = safe_key_names(keys)
        base = df.select("*", *safe_key_columns(df, keys), bucket.alias("_bucket"))
    else:
        key_names = list(keys)
        base = df.select("*", bucket.alias("_bucket"))
    part = [*key_names, "_bucket"]

    w = Window.partitionBy(*part).orderBy(F.col(time_col), *tiebreak)
    prev_frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if prev_inclusive else -1)
    prev_in = F.last(F.col(point), ignorenulls=True).over(prev_frame)
    next_in = F.expr(f"lead(`{point}`) ignore nulls").over(w)
    if next_inclusive:
        next_in = F.coalesce(F.col(point), next_in)
    windowed = base.withColumn("_prev_in", prev_in).withColumn("_next_in", next_in)

    # One row per (key, bucket): the bucket's last and first point. This table is
    # smaller than the data by the number of rows per bucket.
    summary = base.groupBy(*part).agg(F.max(point).alias("_last"), F.min(point).alias("_first"))
    by_key = Window.partitionBy(*key_names)
    carry = summary.select(
        *part,
        F.max("_last").over(by_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_carry"),
        F.min("_first")
        .over(by_key.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_carry"),
    )
    joined = windowed.join(carry, part, "inner")
    return joined.select(
        *df.columns,
        F.coalesce("_prev_in", "_prev_carry").alias(prev_name),
        F.coalesce("_next_in", "_next_carry").alias(next_name),
    )


def _interpolate(prev: Column, nxt: Column, t: Column) -> Column:
    """Value at ``t`` from the points ``prev`` (at or before) and ``nxt`` (after).

    An exact hit uses the reading; otherwise linear in elapsed time between the
    two neighbours however far apart; beyond either end the nearest value holds.
    """
    exact = prev.isNotNull() & (prev["t"] == t)
    slope_part = (nxt["v"] - prev["v"]) * micros_between(prev["t"], t)
    interp = prev["v"] + F.try_divide(slope_part, micros_between(prev["t"], nxt["t"]).cast("double"))
    return (
        F.when(exact, prev["v"])
        .when(prev.isNull(), nxt["v"])
        .when(nxt.isNull(), prev["v"])
        .otherwise(interp)
    )


def interpolate_at(
    readings: DataFrame,
    targets: DataFrame,
    *,
    key: str,
    time_col: str,
    value_col: str,
    target_time: str,
    out_col: str = "observed",
    exact_col: str | None = None,
    last_col: str | None = None,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Two-sided as-of join: the series value at each target's time.

    ``readings`` holds (key, time, value) with a non-null time. ``targets`` may
    carry any columns; it must have ``key`` and a non-null ``target_time``. Each
    target row is returned once with ``out_col`` added (null when its key has no
    value at all). If asked, a flag tells whether a value falls exactly on the
    target time, and ``last_col`` gives the key's last reading time, which counts
    readings without a value. Several readings at one time count as one reading
    with the mean of their values.

    Plan: readings and targets are read once and shuffled once, on (key, bucket).
    The bucket summary takes the same shuffled rows; only its rows, one per key
    and bucket, are windowed by key.
    """
    moment = lambda c: F.col(c).cast("timestamp_ntz")
    value, payload = F.col(value_col).cast("double"), F.struct(*[F.col(c) for c in targets.columns])
    r = readings.select(F.col(key).alias("_k"), moment(time_col).alias("_t"), value.alias("_v"), F.lit(None).cast(targets.schema).alias("_target"))
    t = targets.select(F.col(key).alias("_k"), moment(target_time).alias("_t"), F.lit(None).cast("double").alias("_v"), payload.alias("_target"))
    part = ["_kn", "_kv", "_b"]
    both = (
        r.unionByName(t)
        .select(
            F.col("_k").isNull().alias("_kn"),
            F.coalesce("_k", F.lit("")).alias("_kv"),
            F.coalesce(time_bucket(F.col("_t"), bucket_hours), F.lit(0)).alias("_b"),
            "_t",
            "_v",
            "_target",
        )
        .repartition(*part)
    )
    # Every row at a time sees the mean of the values at that time, targets too, so
    # rows that share a time may stand in any order.
    mean = F.avg("_v").over(Window.partitionBy(*part, "_t"))
    pointed = both.withColumn("_pt", F.when(mean.isNotNull(), F.struct(F.col("_t").alias("t"), mean.alias("v"))))
    in_time = Window.partitionBy(*part).orderBy("_t")
    windowed = pointed.withColumns(
        {
            "_prev_in": F.last("_pt", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next_in": F.expr("lead(_pt) ignore nulls").over(in_time),
        }
    ).where(F.col("_target").isNotNull())

    # Both uses of the shuffled rows need the same columns, as targets are counted here,
    # and no key is nullable, which would filter one use only. The planner then
    # computes these rows once.
    summary = pointed.groupBy(*part).agg(
        F.max("_pt").alias("_last"),
        F.min("_pt").alias("_first"),
        F.max(F.when(F.col("_target").isNull(), F.col("_t"))).alias("_last_t"),
        F.count("_target").alias("_n_targets"),
    )
    by_key = Window.partitionBy("_kn", "_kv")
    earlier = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    later = by_key.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        F.max("_last").over(earlier).alias("_prev_carry"),
        F.min("_first").over(later).alias("_next_carry"),
        F.max("_last_t").over(by_key).alias("_last_t"),
        "_n_targets",
    ).where("_n_targets > 0")

    out = windowed.join(carry, part).select(
        "_target", "_t", "_last_t", F.coalesce("_prev_in", "_prev_carry").alias("_prev"), F.coalesce("_next_in", "_next_carry").alias("_next")
    )
    cols = [F.col(f"_target.{c}").alias(c) for c in targets.columns]
    cols.append(_interpolate(F.col("_prev"), F.col("_next"), F.col("_t")).alias(out_col))
    if exact_col:
        cols.append((F.col("_prev").isNotNull() & (F.col("_prev.t") == F.col("_t"))).alias(exact_col))
    if last_col:
        cols.append(F.col("_last_t").alias(last_col))
    return out.select(*cols)


def earlier_totals(rows: DataFrame, key: str, *, time_col: str, value_col: str, as_of: str, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """Each row with the count and the sum of the values of its key before its ``as_of`` time.

    Adds ``n_earlier`` and ``sum_earlier`` (null if there are none) over all rows of the
    same ``key`` whose ``time_col`` lies strictly before. Keys and both times must not be
    null. Plan: each row is shuffled twice, as a value and as a question, on (key,
    bucket); totals of whole buckets reach later ones through the bucket summary.
    """
    moment = lambda c: F.col(c).cast("timestamp_ntz").alias("_t")
    asked = F.struct(*[F.col(c) for c in rows.columns])
    value = F.struct(moment(time_col), F.col(value_col).cast("double").alias("_v"), F.lit(None).cast(rows.schema).alias("_row"))
    question = F.struct(moment(as_of), F.lit(None).cast("double").alias("_v"), asked.alias("_row"))
    part = ["_key", "_b"]
    both = (
        rows.select(F.col(key).alias("_key"), F.inline(F.array(value, question)))
        .select(F.coalesce("_key", F.lit("")).alias("_key"), F.coalesce(time_bucket(F.col("_t"), bucket_hours), F.lit(0)).alias("_b"), "_t", "_v", "_row")
        .repartition(*part)
    )
    # At one time, questions come before values.
    so_far = Window.partitionBy(*part).orderBy("_t", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.withColumns({"_n_in": F.count("_v").over(so_far), "_sum_in": F.sum("_v").over(so_far)}).where(F.col("_row").isNotNull())
    # As in interpolate_at, counting the questions lets the shuffled rows be computed once.
    summary = both.groupBy(*part).agg(F.count("_v").alias("_n"), F.sum("_v").alias("_sum"), F.count("_row").alias("_n_asked"), F.max("_t").alias("_unused"))
    before = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, "_n_asked", F.sum("_n").over(before).alias("_n_carry"), F.sum("_sum").over(before).alias("_sum_carry")).where("_n_asked > 0")
    n = F.col("_n_in") + F.coalesce("_n_carry", F.lit(0))
    total = F.coalesce(F.col("_sum_in") + F.col("_sum_carry"), "_sum_in", "_sum_carry")
    return inside.join(carry, part).select("_row.*", n.alias("n_earlier"), total.alias("sum_earlier"))


def row_numbers(rows: DataFrame, key: str, time_col: str, tiebreak: Sequence[str], name: str, *, bucket_hours: int = DEFAULT_BUCKET_HOURS) -> DataFrame:
    """``rows`` numbered from 0 within each ``key``, by ``time_col`` and then ``tiebreak``.

    Neither key nor time may be null. Rows are numbered inside (key, bucket); the
    counts of earlier buckets, one row each, are added.
    """
    bucketed = rows.withColumn("_b", time_bucket(F.col(time_col), bucket_hours))
    inside = F.row_number().over(Window.partitionBy(key, "_b").orderBy(time_col, *tiebreak)) - 1
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = bucketed.groupBy(key, "_b").agg(F.count("*").alias("_n")).select(key, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = bucketed.withColumn("_inside", inside).join(before, [key, "_b"])
    return numbered.select(*rows.columns, (F.col("_inside") + F.col("_before")).cast("long").alias(name))


def strict_neighbours(
    readings: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    *,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Each reading with its previous and next reading of the same key.

    Adds ``_prev`` and ``_next`` structs ``(t, v)``; null at the series ends.
    """
    pts = readings.withColumn("_pt", F.struct(F.col(time_col).alias("t"), F.col(value_col).cast("double").alias("v")))
    return neighbour_points(
        pts,
        [key],
        time_col,
        "_pt",
        tiebreak=[F.col(value_col)],
        bucket_hours=bucket_hours,
        prev_inclusive=False,
        next_inclusive=False,
    ).drop("_pt")


def linear_between(prev: Column, nxt: Column, t: Column) -> Column:
    """Linear interpolation at ``t`` strictly between two points; null if either is missing."""
    slope_part = (nxt["v"] - prev["v"]) * micros_between(prev["t"], t)
    return prev["v"] + F.try_divide(slope_part, micros_between(prev["t"], nxt["t"]).cast("double"))


def runs_above(
    readings: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    threshold: float,
    *,
    most_hours: float | None = None,
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Maximal runs of consecutive readings strictly above ``threshold``.

    A reading starts a run when it is above and its previous reading is not, or
    lies more than ``most_hours`` before it if that is given.
    Each above-threshold reading then belongs to the latest run start at or
    before it, found with the same bucketed carry; the runs are aggregated per
    (key, start) with partial aggregation.
    """
    nb = strict_neighbours(readings, key, time_col, value_col, bucket_hours=bucket_hours)
    above = F.col(value_col) > F.lit(threshold)
    parted = F.col("_prev").isNull() | (F.col("_prev.v") <= F.lit(threshold))
    if most_hours is not None:
        parted |= hours_between(F.col("_prev.t"), F.col(time_col)) > F.lit(most_hours)
    starts = nb.where(above).withColumn("_start", F.when(parted, F.struct(F.col(time_col).alias("t"))))
    owned = neighbour_points(
        starts.drop("_prev", "_next"),
        [key],
        time_col,
        "_start",
        tiebreak=[F.col(value_col)],
        bucket_hours=bucket_hours,
        prev_inclusive=True,
        prev_name="_run",
        next_name="_unused",
    )
    peak = F.min_by(F.col(time_col), F.struct(-F.col(value_col), F.col(time_col)))
    return owned.groupBy(key, F.col("_run.t").alias("start_ts")).agg(
        F.max(time_col).alias("end_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max(value_col).alias("peak_level"),
        peak.alias("peak_ts"),
    )
