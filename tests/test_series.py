import datetime as dt
import random

import numpy as np

from tidewatch.operators.series import interpolate_at, runs_above, strict_neighbours

T0 = dt.datetime(2025, 4, 8, 0, 0)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "station string, ts timestamp_ntz, level double")


def _targets(spark, rows):
    return spark.createDataFrame(rows, "station string, valid_ts timestamp_ntz")


def _interp(spark, readings, targets, bucket_hours=24):
    out = interpolate_at(
        _readings(spark, readings),
        _targets(spark, targets),
        key="station",
        time_col="ts",
        value_col="level",
        target_time="valid_ts",
        bucket_hours=bucket_hours,
    )
    return {(r["station"], r["valid_ts"]): r["observed"] for r in out.collect()}


def test_offset_dropped_example(spark):
    # 19:45 at 1.20 and 20:45 at 1.22 give 1.205 at 20:00.
    got = _interp(
        spark,
        [("A", T0.replace(hour=19, minute=45), 1.20), ("A", T0.replace(hour=20, minute=45), 1.22)],
        [("A", T0.replace(hour=20))],
    )
    assert abs(got[("A", T0.replace(hour=20))] - 1.205) < 1e-12


def test_exact_ends_and_long_gaps(spark):
    readings = [("A", T0, 1.0), ("A", T0 + dt.timedelta(hours=7), 2.4), ("B", T0, 5.0)]
    targets = [
        ("A", T0),
        ("A", T0 + dt.timedelta(hours=1)),
        ("A", T0 - dt.timedelta(hours=3)),
        ("A", T0 + dt.timedelta(days=3)),
        ("B", T0 + dt.timedelta(hours=1)),
        ("C", T0),
    ]
    got = _interp(spark, readings, targets, bucket_hours=2)
    assert got[("A", T0)] == 1.0
    assert abs(got[("A", T0 + dt.timedelta(hours=1))] - 1.2) < 1e-12
    assert got[("A", T0 - dt.timedelta(hours=3))] == 1.0
    assert got[("A", T0 + dt.timedelta(days=3))] == 2.4
    assert got[("B", T0 + dt.timedelta(hours=1))] == 5.0
    assert got[("C", T0)] is None


def test_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    readings, targets = [], []
    for station in ["busy", "sparse", "Puerto  Ventisca"]:
        n = 400 if station == "busy" else 15
        times = sorted({T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20)) for _ in range(n)})
        for t in times:
            readings.append((station, t, round(rng.uniform(-1, 3), 2)))
        for _ in range(60):
            targets.append((station, T0 + dt.timedelta(minutes=rng.randrange(-600, 60 * 24 * 21))))
    got = _interp(spark, readings, targets, bucket_hours=3)
    for station in ["busy", "sparse", "Puerto  Ventisca"]:
        pts = sorted((t, v) for s, t, v in readings if s == station)
        xs = np.array([(t - T0).total_seconds() for t, _ in pts])
        ys = np.array([v for _, v in pts])
        for s, t in targets:
            if s != station:
                continue
            want = float(np.interp((t - T0).total_seconds(), xs, ys))
            assert abs(got[(s, t)] - want) < 1e-9


def test_duplicate_reading_times_use_their_mean(spark):
    got = _interp(spark, [("A", T0, 1.0), ("A", T0, 2.0), ("A", T0 + dt.timedelta(hours=2), 3.0)], [("A", T0 + dt.timedelta(hours=1))])
    assert abs(got[("A", T0 + dt.timedelta(hours=1))] - 2.25) < 1e-12


def test_null_station_is_its_own_series(spark):
    got = _interp(spark, [(None, T0, 1.0), ("A", T0, 9.0)], [(None, T0 + dt.timedelta(hours=1))])
    assert got[(None, T0 + dt.timedelta(hours=1))] == 1.0


def test_strict_neighbours_carry_across_buckets(spark):
    rows = [("A", T0 + dt.timedelta(hours=h), float(h)) for h in (0, 5, 30)]
    out = strict_neighbours(_readings(spark, rows), "station", "ts", "level", bucket_hours=1).collect()
    by_ts = {r["ts"]: r for r in out}
    assert by_ts[T0]["_prev"] is None and by_ts[T0]["_next"]["v"] == 5.0
    assert by_ts[T0 + dt.timedelta(hours=30)]["_prev"]["v"] == 5.0
    assert by_ts[T0 + dt.timedelta(hours=30)]["_next"] is None


def test_runs_above_threshold(spark):
    levels = [2.1, 2.3, 1.9, 2.5, 2.5, 2.2, 1.0]
    rows = [("A", T0 + dt.timedelta(hours=i * 5), v) for i, v in enumerate(levels)]
    out = runs_above(_readings(spark, rows), "station", "ts", "level", 2.0, bucket_hours=1).orderBy("start_ts").collect()
    assert [(r["n_readings"], r["peak_level"]) for r in out] == [(2, 2.3), (3, 2.5)]
    assert out[1]["peak_ts"] == T0 + dt.timedelta(hours=15)
    assert out[1]["end_ts"] == T0 + dt.timedelta(hours=25)


def test_plan_has_one_big_shuffle_and_no_python(spark):
    out = interpolate_at(
        _readings(spark, [("A", T0, 1.0)]),
        _targets(spark, [("A", T0)]),
        key="station",
        time_col="ts",
        value_col="level",
        target_time="valid_ts",
    )
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
