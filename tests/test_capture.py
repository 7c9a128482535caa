"""Capture runs: new pages, resumed runs, rejects, and time zones."""

import datetime as dt
import os
import time

import pytest

from tidewatch.functions.times import capture_hour_label, floor_hour
from tidewatch.plans.ingest import ingest_observations
from tidewatch.sources.store import level_store

PAGES = "page_id long, url string, captured_ts timestamp_ntz, http_status int, html string, error string"


def observation_page(page_id, day):
    html = (
        f"<table class='table-striped'><thead><tr><th></th><th></th><th>{day:02}/01/2025 02:45</th></tr></thead>"
        "<tbody><tr><td></td><td>Isla</td><td>1,5</td></tr></tbody></table>"
    )
    return page_id, "http://x/alturas_horarias.asp", dt.datetime(2025, 1, day, 8), 200, html, None


def forecast_page(page_id):
    table = "<table class='table-striped'><tbody><tr><td>P</td><td>Bajamar</td><td>01:00</td><td>0,9</td><td>07/01/2025</td></tr><tr><td>P</td><td>x</td></tr></tbody></table>"
    return page_id, "http://x/pronostico.asp", dt.datetime(2025, 1, 6, 8), 200, table * 2, None


@pytest.fixture
def other_zones(spark):
    """Python in Buenos Aires, the session in New York."""
    before = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "America/Argentina/Buenos_Aires"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    os.environ.pop("TZ") if before[0] is None else os.environ.__setitem__("TZ", before[0])
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", before[1])


def test_reruns_insert_nothing_whatever_the_time_zones(spark, scratch, other_zones):
    times = [f"2025-03-09 {h:02}:30:00" for h in range(6)]
    rows = spark.createDataFrame([("A", t, 1.0, i, "h") for i, t in enumerate(times)], "station string, t string, level double, seq long, capture_hour string")
    rows = rows.withColumn("ts", rows["t"].cast("timestamp_ntz")).drop("t")
    store = level_store(os.path.join(scratch, "levels"))
    assert ingest_observations(spark, rows, store).count == 6
    assert ingest_observations(spark, rows, store).count == 0


def test_hours_do_not_depend_on_the_session(spark, other_zones):
    row = spark.range(1).selectExpr("timestamp_ntz '2025-03-09 02:30:15.5' as t")
    row = row.select(floor_hour(row["t"]).cast("string"), capture_hour_label(row["t"])).first()
    assert tuple(row) == ("2025-03-09 02:00:00", "2025-03-09_02")
