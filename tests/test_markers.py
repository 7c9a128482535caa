import datetime as dt
import os

from pyspark.sql import functions as F

from tidewatch.sources.markers import add_record, committed, read_records
from tidewatch.sources.store import level_store

T0 = dt.datetime(2025, 1, 5, 2, 45)


def test_commit_check_and_records(spark, scratch):
    out = os.path.join(scratch, "out")
    assert not committed(spark, out)
    spark.range(3).write.parquet(out)
    assert committed(spark, out)
    folder = os.path.join(scratch, "records")
    assert read_records(spark, folder) == []
    add_record(spark, folder, "step-a")
    add_record(spark, folder, "gen", "g1")
    assert sorted(read_records(spark, folder), key=str) == sorted([("step-a", None), ("gen", "g1")], key=str)


def test_store_under_a_uri_root_appends_and_rewrites(spark, scratch):
    # The root is given as a URI, as it would be on HDFS or an object store.
    store = level_store("file://" + os.path.join(scratch, "levels")).ensure(spark)
    assert store.read(spark).count() == 0
    rows = spark.createDataFrame([("A", T0, 1.0), ("B", T0, None)], "station string, ts timestamp_ntz, level double")
    store.append(rows, "b1")
    assert store.has_batch(spark, "b1") and not store.has_batch(spark, "b2")
    assert store.read(spark).count() == 2
    store.rewrite(store.read(spark).where("level is not null"))
    assert [tuple(r) for r in store.read(spark).collect()] == [("A", T0, 1.0)]
    store.rewrite(store.read(spark).withColumn("level", F.col("level") + 1))
    assert [r["level"] for r in store.read(spark).collect()] == [2.0]


def test_store_read_can_leave_out_one_batch(spark, scratch):
    store = level_store(os.path.join(scratch, "levels")).ensure(spark)
    schema = "station string, ts timestamp_ntz, level double"
    store.append(spark.createDataFrame([("A", T0, 1.0)], schema), "s-00000001")
    store.append(spark.createDataFrame([("B", T0, 2.0), ("C", None, None)], schema), "s-00000002")
    assert store.read(spark).count() == 3
    assert sorted(r["station"] for r in store.read(spark, without_batch="s-00000002").collect()) == ["A"]
    assert store.read(spark, without_batch="s-0000000").count() == 3
