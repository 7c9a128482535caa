import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions import (
    capture_hour_start,
    hours_between,
    parse_day_first,
    parse_decimal_comma,
    parse_decimal_point,
    parse_iso_wall_clock,
)


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_decimal_comma(spark):
    cases = {
        "1,5": 1.5,
        "-0,10": -0.1,
        "2": 2.0,
        "1.234,5": None,
        "s/d": None,
        "": None,
        "nan": None,
        "inf": None,
        "1.5d": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_decimal_comma, text) == want, text


def test_decimal_point_integer_form(spark):
    assert _one(spark, parse_decimal_point, "2") == 2.0
    assert _one(spark, parse_decimal_point, "1.35") == 1.35
    assert _one(spark, parse_decimal_point, "") is None


def test_day_first(spark):
    assert _one(spark, parse_day_first, " 06/01/2025 02:45") == dt.datetime(2025, 1, 6, 2, 45)
    assert _one(spark, parse_day_first, "6/1/2025  2:45") == dt.datetime(2025, 1, 6, 2, 45)
    assert _one(spark, parse_day_first, "31/02/2025 07:45") is None
    assert _one(spark, parse_day_first, "06/01/202502:45") is None
    assert _one(spark, parse_day_first, "junk") is None


def test_iso_offset_dropped_not_applied(spark):
    assert _one(spark, parse_iso_wall_clock, "2025-04-08 15:45:00-03:00") == dt.datetime(2025, 4, 8, 15, 45)
    assert _one(spark, parse_iso_wall_clock, "2024-03-02 10:00") == dt.datetime(2024, 3, 2, 10, 0)
    assert _one(spark, parse_iso_wall_clock, "2025-04-08 10") == dt.datetime(2025, 4, 8, 10, 0)
    assert _one(spark, parse_iso_wall_clock, "2025-04-08 10:4") is None
    assert _one(spark, parse_iso_wall_clock, "not a time") is None


def test_hours_between_keeps_fractions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 9, 30))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(hours_between(F.col("a"), F.col("b"))).first()[0] == -0.5


def test_hour_labels_are_matched_once(spark):
    cases = {"2025-01-05_02": dt.datetime(2025, 1, 5, 2), "2025-02-31_02": None, "2025-01-05_24": None, "2025-01-05 02": None, None: None}
    for label, want in cases.items():
        assert _one(spark, capture_hour_start, label) == want, label
    assert "regexp_extract" not in str(capture_hour_start(F.col("x")))
