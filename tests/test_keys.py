import datetime as dt
from tidewatch.sources.tables import few_listing_tasks

T0 = dt.datetime(2025, 1, 5, 2)
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_many_files_are_listed_in_a_task_per_core(spark):
    before = spark.conf.get(LISTING)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(LISTING)) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING) == before
