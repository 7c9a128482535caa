"""Tides, corrections and turns against numpy and plain loops, over small made-up gauges."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tidewatch.plans import tides
from tidewatch.plans.corrections import correction_backtest, corrected_outlook
from tidewatch.plans.flood_warnings import high_water_warnings
from tidewatch.plans.scoring import forecast_errors, forecast_scorecard
from tidewatch.plans.turns import tide_turn_timing

T0 = dt.datetime(2025, 1, 5, 2, 45)
LEVELS = "station string, ts timestamp_ntz, level double"
FORECASTS = "place string, state string, level double, valid_ts timestamp_ntz, issued_ts timestamp_ntz"


def hours(n):
    return dt.timedelta(hours=n)


def curve(h, m2=0.6, k1=0.2):
    return 1.0 + m2 * math.cos(math.radians(28.9841042 * h - 40)) + k1 * math.cos(math.radians(15.0410686 * h + 10))


def gauge(name, n, noise, seed=1, step=1.5):
    rng = random.Random(seed)
    return [(name, T0 + hours(step * i), curve(step * i) + noise * rng.uniform(-1, 1)) for i in range(n)]


def fitted(rows):
    """Numpy's least squares over the same terms."""
    h = np.array([(r[1] - T0).total_seconds() / 3600 for r in rows])
    terms = [np.ones_like(h)] + [f(np.radians(s * h)) for s in tides.SPEEDS.values() for f in (np.cos, np.sin)]
    a = np.stack(terms, 1)
    return a @ np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0]


def test_surge_equals_the_rest_of_a_plain_fit(spark):
    rows = gauge("A", 700, 0.3) + gauge("B", 700, 0.1, seed=2)
    rows += rows[:3]  # repeated rows count again
    short = gauge("short", 99, 0.1, step=10) + gauge("brief", 200, 0.1, step=3) + [("A", None, 1.0), (None, T0, 1.0), ("A", T0, None)]
    found = tides.surge_residuals(spark.createDataFrame(rows + short, LEVELS).repartition(5)).collect()
    assert {r.station for r in found} == {"A", "B"} and len(found) == len(rows)
    for name in "AB":
        own = sorted(r for r in rows if r[0] == name)
        got = sorted(tuple(r) for r in found if r.station == name)
        assert np.allclose([r[3] for r in got], fitted(own), atol=1e-8)
        assert abs(sum(r[4] for r in got)) < 1e-6


def test_surge_stays_when_levels_or_times_shift(spark):
    rows = gauge("A", 700, 0.3)
    shifted = [(s, t + hours(1000.25), v + 5) for s, t, v in rows]
    surge = lambda r: [x.surge for x in tides.surge_residuals(spark.createDataFrame(r, LEVELS)).orderBy("ts").collect()]
    assert np.allclose(surge(rows), surge(shifted), atol=1e-8)


def test_tide_tables_hold_every_turn_of_the_curve(spark):
    rows = gauge("A", 900, 0.0)  # up to 2 March, so the tables start in April
    found = tides.tide_tables(spark.createDataFrame(rows, LEVELS)).orderBy("ts").collect()
    start = dt.datetime(2025, 4, 1)
    level = [curve((start + dt.timedelta(minutes=m) - T0).total_seconds() / 3600) for m in range(-1, 122 * 1440 + 1)]
    turns = [(m, "high" if level[m + 1] > level[m] else "low") for m in range(122 * 1440) if (level[m + 1] > level[m]) != (level[m + 2] > level[m + 1])]
    assert len(found) == len(turns) > 400
    for row, (m, kind) in zip(found, turns):
        # The fit differs from the curve by rounding only, which may move a flat turn by a minute.
        assert row.kind == kind and abs((row.ts - start).total_seconds() / 60 - m) <= 1
        assert abs(row.level - level[m + 1]) < 1e-6
    assert tides.tide_tables(spark.createDataFrame([], LEVELS)).collect() == []


@pytest.fixture(scope="module")
def scored(spark):
    """Two gauges with forecasts that were issued up to three days ahead."""
    rng = random.Random(4)
    levels = gauge("A", 800, 0.2) + gauge("B", 800, 0.2, seed=3)
    forecasts = []
    for place in "PQ":
        for _ in range(300):
            valid = T0 + hours(rng.randrange(1100))
            issued = valid - hours(rng.randrange(-5, 72))
            forecasts.append((place, rng.choice(["Pleamar ", "BAJAMAR", "other", None]), round(curve(rng.randrange(20)), 2), valid, issued))
    names = spark.createDataFrame([("A", "P"), ("B", "Q")], "station string, place string")
    return spark.createDataFrame(levels, LEVELS), spark.createDataFrame(forecasts, FORECASTS), names


def test_backtest_equals_a_plain_loop(scored):
    errors = [r.asDict() | {"e": r.observed - r.forecast} for r in forecast_errors(*scored).collect()]
    scores = {r.station: r for r in forecast_scorecard(*scored).collect()}
    found = correction_backtest(*scored).collect()
    assert len(found) == 2
    for row in found:
        own = [r for r in errors if r["station"] == row.station]
        past = [[p["e"] for p in own if p["valid_ts"] < r["issued_ts"]] for r in own]
        left = [r["e"] - (sum(p) / len(p) if p else 0) for r, p in zip(own, past)]
        assert (row.n, row.n_corrected) == (len(own), sum(map(bool, past)))
        assert row.rmse == pytest.approx(scores[row.station].rmse)
        assert row.corrected_rmse == pytest.approx(math.sqrt(sum(x * x for x in left) / len(left)))


def test_outlook_holds_the_newest_issue_with_its_band(scored):
    errors, forecasts = forecast_errors(*scored).collect(), scored[1].collect()
    found = corrected_outlook(*scored).collect()
    expected = set()
    for station, place in (("A", "P"), ("B", "Q")):
        newest = max(r.issued_ts for r in forecasts if r.place == place)
        past = np.array([r.observed - r.forecast for r in errors if r.station == station and r.valid_ts < newest])
        margin = np.percentile(np.abs(past - past.mean()), 97)
        for r in forecasts:
            if r.place == place and r.issued_ts == newest and r.valid_ts >= newest:
                corrected = r.level + past.mean()
                expected.add((station, r.valid_ts, len(past), *np.round([corrected, corrected - margin, corrected + margin], 9)))
    assert {(r.station, r.valid_ts, r.n_past, *np.round([r.corrected, r.low, r.high], 9)) for r in found} == expected


def test_turns_equal_a_search_through_all_readings(scored):
    levels, forecasts, _ = scored
    readings = {name: sorted((r.ts, r.level) for r in levels.collect() if r.station == name) for name in "AB"}
    expected = set()
    for r in forecasts.collect():
        kind = {"pleamar": "high", "bajamar": "low"}.get((r.state or "").strip().lower())
        if kind and r.issued_ts <= r.valid_ts:
            station = {"P": "A", "Q": "B"}[r.place]
            near = [x for x in readings[station] if abs(x[0] - r.valid_ts) <= hours(3)]
            turn = min(near, key=lambda x: (-x[1] if kind == "high" else x[1], x[0])) if near else None
            if near and near[0][0] < turn[0] < near[-1][0]:
                expected.add((station, kind, r.valid_ts, *turn, (turn[0] - r.valid_ts).total_seconds() / 60))
    found = [tuple(r) for r in tide_turn_timing(*scored).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_skill_compares_forecasts_with_the_tide(scored):
    errors = forecast_errors(*scored).collect()
    tide = {(r.station, r.ts): r.tide for r in tides.surge_residuals(scored[0]).collect()}
    rows = tides.forecast_skill_over_tide(*scored).collect()
    assert sum(r.n for r in rows) == len(errors) and {r.lead_day for r in rows} == {0, 1, 2}
    assert tide and all(r.skill == pytest.approx(1 - (r.rmse / r.tide_rmse) ** 2) for r in rows)


def test_high_waters_and_their_warnings(spark):
    at = lambda h: T0 + hours(h)
    levels = [(0, 1.0), (1, 2.5), (1, 1.0), (2, 3.0), (3, 1.0), (20, 2.1), (23, 2.2), (26.5, 2.3), (40, 2.6), (50, 1.0), (52, 1.0), (60, None), (70, 2.0)]
    levels = [("A", at(h), v) for h, v in levels] + [("A", None, 5.0), (None, at(1), 5.0), ("unmapped", at(1), 5.0)]
    # Hour, level and lead; a forecast may belong to two high waters, and one issued too late to none.
    forecasts = [(5, 2.4, 6), (5, 2.2, 9), (1, 1.0, 20), (24, 2.0, 4), (43, 2.5, -1), (51, 2.5, 5), (51, 2.6, 2), (60, 3.0, 5), (70, 2.1, 0), (72, 2.1, 0), (90, None, 1)]
    forecasts = [("P", None, v, at(h), at(h - lead)) for h, v, lead in forecasts] + [("P", None, 3.0, None, at(0)), (None, None, 3.0, at(1), at(0))]
    names = spark.createDataFrame([("A", "P")], "station string, place string")
    tables = spark.createDataFrame(levels, LEVELS), spark.createDataFrame(forecasts, FORECASTS)
    found = sorted(((r.start_ts - T0).total_seconds() / 3600, (r.end_ts - T0).total_seconds() / 3600, r.outcome, r.peak, r.notice_hours) for r in high_water_warnings(*tables, names).collect())
    assert found == [
        (1, 2, "warned", 3.0, 5),
        (20, 23, "missed", 2.2, None),
        (26.5, 26.5, "missed", 2.3, None),
        (40, 40, "unforecast", 2.6, None),
        (51, 51, "false_alarm", None, 5),
        (70, 70, "false_alarm", None, 0),
    ]
    assert high_water_warnings(tables[0].limit(0), tables[1], names).isEmpty()
