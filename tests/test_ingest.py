import datetime as dt
import os

import pytest

from tidewatch.operators.keys import dedup_first, key_violations
from tidewatch.plans.ingest import (
    BackfillRefused,
    backfill_folder,
    backfill_observations,
    ingest_forecasts,
    ingest_observations,
    repair_null_levels,
)
from tidewatch.sources.store import forecast_store, level_store

T0 = dt.datetime(2025, 1, 5, 2, 45)
H = dt.timedelta(hours=1)
SNAP = "station string, ts timestamp_ntz, level double, seq long, capture_hour string"


def test_first_seen_wins_even_with_null_level(spark):
    rows = [
        ("A", T0, None, 5, "2025-01-05_08"),
        ("A", T0, 1.5, 9, "2025-01-05_14"),
        ("A", T0, 1.7, 1, "2025-01-05_14"),
        ("A", None, 2.0, 3, "2025-01-05_08"),
        ("A", None, 2.1, 2, "2025-01-05_08"),
    ]
    out = {(r["station"], r["ts"]): r["level"] for r in dedup_first(spark.createDataFrame(rows, SNAP), ["station", "ts"], ["capture_hour", "seq"]).collect()}
    assert out == {("A", T0): None, ("A", None): 2.1}


def test_key_violations_count_null_as_a_value(spark):
    rows = [("A", T0, None, 1, "h"), ("A", T0, 1.0, 2, "h"), ("A", T0, 1.0, 3, "h"), ("B", T0, 1.0, 4, "h")]
    out = key_violations(spark.createDataFrame(rows, SNAP), ["station", "ts"], "level").collect()
    assert [(r["station"], r["n_rows"], r["n_levels"]) for r in out] == [("A", 3, 2)]


def test_ingest_twice_inserts_nothing_null_keys_included(spark, scratch):
    store = level_store(os.path.join(scratch, "levels"))
    snaps = spark.createDataFrame(
        [("A", T0, 1.0, 1, "h1"), ("A", None, 2.0, 2, "h1"), ("A ", T0, 3.0, 3, "h1"), ("A", T0, 9.0, 4, "h2")], SNAP
    )
    first = ingest_observations(spark, snaps, store)
    assert first.count == 3
    assert {(r["station"], r["ts"], r["level"]) for r in first.rows.collect()} == {
        ("A", T0, 1.0),
        ("A", None, 2.0),
        ("A ", T0, 3.0),
    }
    second = ingest_observations(spark, snaps, store)
    assert second.count == 0
    assert store.read(spark).count() == 3


def test_ingest_keeps_every_issue(spark, scratch):
    store = forecast_store(os.path.join(scratch, "fc"))
    schema = "place string, state string, level double, valid_ts timestamp_ntz, issued_ts timestamp_ntz, seq long, capture_hour string"
    rows = [("P", "x", 1.0, T0, T0 - H, 1, "h1"), ("P", "y", 1.1, T0, T0, 2, "h2"), ("P", "z", 1.2, T0, T0, 3, "h2")]
    out = ingest_forecasts(spark, spark.createDataFrame(rows, schema), store)
    assert out.count == 2
    assert ingest_forecasts(spark, spark.createDataFrame(rows, schema), store).count == 0


def _history(spark, rows):
    return spark.createDataFrame(rows, "station string, ts_text string, level_text string, source_file string")


def test_backfill_fills_only_absent_keys(spark, scratch):
    store = level_store(os.path.join(scratch, "levels"))
    ingest_observations(spark, spark.createDataFrame([("A", T0, None, 1, "h")], SNAP), store)
    hist = _history(
        spark,
        [
            ("A", "2025-01-05 02:45:00-03:00", "1.20", "A.csv"),
            ("A", "2025-01-05 03:45:00-03:00", "2", "A.csv"),
            ("A", "2025-01-05 04:45:00-03:00", "", "A.csv"),
        ],
    )
    out = backfill_observations(spark, hist, store)
    assert {(r["ts"], r["level"]) for r in out.rows.collect()} == {(T0 + H, 2.0), (T0 + 2 * H, None)}
    assert backfill_observations(spark, hist, store).count == 0
    stored = {r["ts"]: r["level"] for r in store.read(spark).collect()}
    assert stored[T0] is None


def test_backfill_refuses_a_repeated_new_key(spark, scratch):
    store = level_store(os.path.join(scratch, "levels"))
    hist = _history(
        spark,
        [("A", "2025-01-05 02:45:00-03:00", "1.2", "A.csv"), ("A", "2025-01-05 02:45:00-03:00", "1.3", "B.csv")],
    )
    with pytest.raises(BackfillRefused):
        backfill_observations(spark, hist, store)
    assert store.read(spark).count() == 0


def test_backfill_reads_a_folder_of_history_files(spark, scratch):
    store = level_store(os.path.join(scratch, "levels"))
    folder = os.path.join(scratch, "history")
    assert backfill_folder(spark, folder, store).count == 0
    os.mkdir(folder)
    assert backfill_folder(spark, folder, store).count == 0
    for name, level in (("A", "1.5"), ("B ", "")):
        with open(os.path.join(folder, f"{name.strip()}.csv"), "w", encoding="utf-8") as f:
            f.write(f"Fecha,Mareografo,Nivel\n2025-01-05 02:45:00-03:00,{name},{level}\n")
    out = backfill_folder(spark, folder, store)
    assert {tuple(r) for r in out.rows.select("station", "ts", "level").collect()} == {("A", T0, 1.5), ("B ", T0, None)}
    assert backfill_folder(spark, folder, store).count == 0


def test_repair_is_idempotent(spark, scratch):
    store = level_store(os.path.join(scratch, "levels"))
    ingest_observations(spark, spark.createDataFrame([("A", T0, None, 1, "h"), ("B", T0, None, 2, "h")], SNAP), store)
    snaps = spark.createDataFrame([("A", T0, 1.5, 7, "h2"), ("A", T0, 1.6, 3, "h3")], SNAP)
    repaired, n = repair_null_levels(spark, snaps, store)
    assert n == 1
    assert {(r["station"], r["level"]) for r in repaired.collect()} == {("A", 1.5), ("B", None)}
    again, n2 = repair_null_levels(spark, snaps, store)
    assert n2 == 0 and again.count() == 2
