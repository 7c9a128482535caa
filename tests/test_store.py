"""Merging the batches of a store by month."""

import datetime as dt
import os

import pytest

from tidewatch.plans.ingest import ingest_observations
from tidewatch.sources.store import level_store

SNAP = "station string, ts timestamp_ntz, level double, seq long, capture_hour string"


def day(month, n=1):
    return dt.datetime(2025, month, n, 0, 45)


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def content(spark, store):
    return sorted((tuple(r) for r in store.read(spark).collect()), key=str)


@pytest.fixture()
def store(spark, scratch):
    # The starting store holds one row twice.
    spark.createDataFrame([("A", day(1), 1.0)] * 2 + [("A", None, 2.0)], "station string, ts timestamp_ntz, level double").write.parquet(f"{scratch}/base")
    return level_store(f"{scratch}/store", f"{scratch}/base")


def load(spark, store, *rows):
    return ingest_observations(spark, spark.createDataFrame([(s, t, 5.0, i, "h") for i, (s, t) in enumerate(rows)], SNAP), store).count


def test_merging_keeps_all_rows_and_leaves_one_file_for_each_month(spark, store):
    for n in range(1, 13):
        assert load(spark, store, ("A", day(2, n)), ("A", day(3, n)), ("A", None)) == 2
    before, old_files, reader = content(spark, store), files(store.root), store.read(spark)
    assert store.merge(spark) == 4
    assert content(spark, store) == before
    assert len(files(store.root) - old_files) == 4
    # A reader of the old files goes on, and a second merge has nothing to do.
    assert reader.count() == len(before) == 27
    assert store.merge(spark) == 0
    assert {(str(r.month), r.n_rows) for r in store.months(spark).collect()} == {("2025-01-01", 2), ("2025-02-01", 12), ("2025-03-01", 12), ("None", 1)}


def test_later_loads_read_and_rewrite_only_the_months_they_touch(spark, store):
    load(spark, store, ("A", day(2)), ("A", day(3)))
    store.merge(spark)
    batch = spark.createDataFrame([("A", day(3))], "station string, ts timestamp_ntz")
    assert {f.split("month=")[1].split("/")[0] for f in store.read(spark, near=batch).inputFiles()} == {"2025-03-01", "none"}
    assert load(spark, store, ("A", day(3)), ("A", day(3, 2)), ("A", None), ("A", day(1))) == 1
    old_files = files(store.root)
    assert store.merge(spark) == 1
    assert len(files(store.root) - old_files) == 1
    assert len(content(spark, store)) == 6


def test_a_merge_that_stops_leaves_the_store_as_it_was(spark, store, monkeypatch):
    load(spark, store, ("A", day(2)))
    before = content(spark, store)
    monkeypatch.setattr("tidewatch.sources.store.add_record", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.merge(spark)
    assert content(spark, store) == before
