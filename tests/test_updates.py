"""Stores after their next loads, error changes and the scoring audit, over the small tables."""

import os

import pytest

from tidewatch.plans import audit, ingest, scoring, updates
from tidewatch.sources.tables import read_table

ERROR_KEY = ("station", "valid_ts", "forecast")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rounded(rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


def errors(frame):
    return {tuple(r[k] for k in ERROR_KEY): (round(r.observed, 9), r.issued_ts) for r in frame.collect()}


def test_the_foretold_scorecard_is_that_after_the_loads(spark, folder):
    assert rounded(updates.run_scorecard_after_loads(spark, folder).collect()) == rounded(ingest.run_refresh_and_score(spark, folder).collect())


def test_changes_put_into_the_old_errors_give_the_new(spark, folder):
    snapshots, fc_snapshots, history, levels, forecasts, names = updates._inputs(spark, folder)
    after = updates.levels_after_loads(levels, snapshots, history).checkpoint(), updates.forecasts_after_loads(forecasts, fc_snapshots).checkpoint()
    old, new = errors(scoring.forecast_errors(levels, forecasts, names)), errors(scoring.forecast_errors(*after, names))
    changes = updates.forecast_error_changes(snapshots, fc_snapshots, history, levels, forecasts, names).collect()
    assert {r.change for r in changes} == {"added", "changed"}
    for r in changes:
        key = tuple(r[k] for k in ERROR_KEY)
        assert (r.change == "added") == (key not in old)
        old[key] = round(r.observed, 9), r.issued_ts
    assert old == new
    assert updates.forecast_error_changes(snapshots, fc_snapshots, history, *after, names).collect() == []


def test_history_with_a_repeated_or_unreadable_time_does_not_count(spark, folder):
    _, _, _, levels, _, _ = updates._inputs(spark, folder)
    none = read_table(spark, folder, "level_snapshots").limit(0)
    schema = "station string, ts_text string, level_text string, source_file string"
    for texts, n in ((["2030-01-01 00:45:00", "2030-01-01 01:45:00"], 2), (["2030-01-01 00:45:00"] * 2, 0), (["2030-01-01 00:45:00", "soon"], 0)):
        history = spark.createDataFrame([("A", t, "1", "a.csv") for t in texts], schema)
        assert updates.levels_after_loads(levels, none, history).count() == levels.count() + n


def test_audit_covers_every_forecast_and_numbers_the_compared_ones(spark, data_dir):
    _, _, _, levels, forecasts, names = updates._inputs(spark, os.path.join(data_dir, "sf0.01"))
    forecasts = forecasts.unionByName(forecasts.limit(200))
    rows = audit.forecast_scoring_audit(levels, forecasts, names).collect()
    assert len(rows) == forecasts.count()
    scored = {(r.station, r.valid_ts, r.level, r.issued_ts) for r in rows if r.outcome == "scored"}
    assert scored == {(*(r[k] for k in ERROR_KEY), r.issued_ts) for r in scoring.forecast_errors(levels, forecasts, names).collect()}
    assert {r.outcome for r in rows} == {"unmapped", "incomplete", "unobserved", "issued_late", "repeated", "scored"}
    for station in {r.station for r in rows}:
        own = sorted((r.row_no, r.valid_ts, r.issued_ts, r.level) for r in rows if r.station == station and r.outcome in audit.COMPARED)
        assert [r[0] for r in own] == list(range(len(own)))
        assert [r[1:] for r in own] == sorted(r[1:] for r in own)
    assert all((r.row_no is None) == (r.outcome not in audit.COMPARED) for r in rows)
