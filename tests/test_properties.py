import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewatch.operators.series import interpolate_at
from tidewatch.plans.scoring import forecast_errors, forecast_scorecard

T0 = dt.datetime(2025, 3, 1)

series = st.lists(
    st.tuples(st.integers(0, 60 * 24 * 6), st.integers(-150, 400)),
    min_size=1,
    max_size=25,
    unique_by=lambda p: p[0],
)
probes = st.lists(st.integers(-600, 60 * 24 * 7), min_size=1, max_size=15)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=series, times=probes, bucket=st.sampled_from([1, 5, 24]), parts=st.integers(1, 6))
def test_interpolation_matches_numpy_for_any_layout(spark, points, times, bucket, parts):
    readings = spark.createDataFrame(
        [("S", T0 + dt.timedelta(minutes=m), v / 100) for m, v in points], "station string, ts timestamp_ntz, level double"
    ).repartition(parts)
    targets = spark.createDataFrame(
        [("S", T0 + dt.timedelta(minutes=m)) for m in times], "station string, valid_ts timestamp_ntz"
    ).repartition(parts)
    got = interpolate_at(
        readings, targets, key="station", time_col="ts", value_col="level", target_time="valid_ts", bucket_hours=bucket
    ).collect()
    pts = sorted(points)
    xs = np.array([m for m, _ in pts], dtype=float)
    ys = np.array([v / 100 for _, v in pts])
    assert len(got) == len(times)
    for row in got:
        m = (row["valid_ts"] - T0).total_seconds() / 60
        want = float(np.interp(m, xs, ys))
        assert abs(row["observed"] - want) < 1e-9
        assert min(ys) - 1e-12 <= row["observed"] <= max(ys) + 1e-12


def _tables(spark, levels, forecasts, smap):
    return (
        spark.createDataFrame(levels, "station string, ts timestamp_ntz, level double"),
        spark.createDataFrame(
            forecasts, "place string, state string, level double, valid_ts timestamp_ntz, issued_ts timestamp_ntz"
        ),
        spark.createDataFrame(smap, "station string, place string"),
    )


def test_stations_never_affect_each_other(spark):
    h = dt.timedelta(hours=1)
    levels = [("A", T0 + i * h, 1.0 + 0.1 * i) for i in range(10)] + [("B", T0 + i * h, 2.0 - 0.1 * i) for i in range(10)]
    fa = [("PA", None, 1.0 + 0.05 * i, T0 + i * h + h / 2, T0) for i in range(9)]
    fb = [("PB", None, 1.5, T0 + i * h + h / 2, T0 - h) for i in range(9)]
    smap = [("A", "PA"), ("B", "PB")]
    both = {r["station"]: tuple(r) for r in forecast_scorecard(*_tables(spark, levels, fa + fb, smap)).collect()}
    only_a = {r["station"]: tuple(r) for r in forecast_scorecard(*_tables(spark, levels, fa, smap)).collect()}
    assert both["A"] == only_a["A"]
    shuffled = _tables(spark, list(reversed(levels)), list(reversed(fa + fb)), smap)
    again = {r["station"]: tuple(r) for r in forecast_scorecard(*(t.repartition(5) for t in shuffled)).collect()}
    assert again == both


def test_scoring_plan_is_all_jvm_and_partitioned(spark):
    h = dt.timedelta(hours=1)
    tables = _tables(spark, [("A", T0, 1.0), ("A", T0 + h, 2.0)], [("PA", None, 1.0, T0, T0)], [("A", "PA")])
    for df in (forecast_errors(*tables), forecast_scorecard(*tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "SinglePartition" not in plan
