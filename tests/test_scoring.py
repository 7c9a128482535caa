import datetime as dt

from tidewatch.plans.scoring import forecast_errors, forecast_scorecard, interpolate_observed

T0 = dt.datetime(2025, 4, 8, 0, 0)
H = dt.timedelta(hours=1)


def _tables(spark, levels, forecasts, smap):
    return (
        spark.createDataFrame(levels, "station string, ts timestamp_ntz, level double"),
        spark.createDataFrame(
            forecasts, "place string, state string, level double, valid_ts timestamp_ntz, issued_ts timestamp_ntz"
        ),
        spark.createDataFrame(smap, "station string, place string"),
    )


def _case(spark):
    levels = [
        ("Buenos  Aires", T0, 1.0),
        ("Buenos  Aires", T0 + 2 * H, 1.4),
        ("Buenos  Aires", T0 + 6 * H, None),  # last reading time, null level still counts for the cutoff
        ("Buenos Aires", T0, 9.0),  # single space: another gauge, unmapped
        ("Z", T0, 0.0),
        ("Z", T0 + 2 * H, 0.0),
    ]
    forecasts = [
        ("BA", "Pleamar", 1.0, T0 + H, T0 - 2 * H),  # A
        ("BA", "Pleamar", 1.5, T0 + H, T0 - H),  # B, a revision
        ("BA", "pleamar ", 1.0, T0 + H, T0),  # A again: collapses into the first A
        ("BA", None, 1.3, T0 + 6 * H, T0),  # at the cutoff, kept
        ("BA", None, 1.3, T0 + 7 * H, T0),  # after the cutoff
        ("BA", None, 1.2, T0 + H, T0 + 2 * H),  # negative lead
        ("BA", None, None, T0 + 2 * H, T0),  # null level
        ("ZP", None, 0.5, T0 + H, T0 + H),  # zero lead, zero observation
    ]
    smap = [("Buenos  Aires", "BA"), ("Z", "ZP"), ("Nowhere", "NP")]
    return _tables(spark, levels, forecasts, smap)


def test_error_rules(spark):
    rows = {(r["station"], r["valid_ts"], r["forecast"]): r for r in forecast_errors(*_case(spark)).collect()}
    assert set(rows) == {
        ("Buenos  Aires", T0 + H, 1.0),
        ("Buenos  Aires", T0 + H, 1.5),
        ("Buenos  Aires", T0 + 6 * H, 1.3),
        ("Z", T0 + H, 0.5),
    }
    a = rows[("Buenos  Aires", T0 + H, 1.0)]
    assert a["issued_ts"] == T0 - 2 * H and a["lead_hours"] == 3.0
    assert abs(a["observed"] - 1.2) < 1e-12
    assert abs(a["rel_error_pct"] - 100 * 0.2 / 1.2) < 1e-9
    assert rows[("Buenos  Aires", T0 + 6 * H, 1.3)]["observed"] == 1.4
    z = rows[("Z", T0 + H, 0.5)]
    assert z["lead_hours"] == 0.0 and z["observed"] == 0.0 and z["rel_error_pct"] is None


def test_interpolate_keeps_repeats_and_null_forecasts(spark):
    rows = interpolate_observed(*_case(spark)).collect()
    assert len(rows) == 8 - 1  # everything mapped and within the cutoff
    assert any(r["forecast"] is None for r in rows)


def test_scorecard_threshold_is_strict_on_unrounded_values(spark):
    levels = [("S", T0, 0.9), ("S", T0 + H, 1.2), ("S", T0 + 2 * H, 1.0)]
    forecasts = [("P", None, 0.7, T0, T0), ("P", None, 1.0, T0 + H, T0), ("P", None, 1.0, T0 + 2 * H, T0)]
    card = forecast_scorecard(*_tables(spark, levels, forecasts, [("S", "P")])).first()
    # 0.9 - 0.7 is just above 0.2 in binary floating point; 1.2 - 1.0 is just below.
    assert card["n"] == 3
    assert abs(card["pct_over"] - 100 / 3) < 1e-9


def test_station_without_rows_is_absent(spark):
    names = {r["station"] for r in forecast_scorecard(*_case(spark)).collect()}
    assert names == {"Buenos  Aires", "Z"}


def test_errors_read_forecasts_and_readings_once(spark, scratch):
    """Also where no table is small enough to be broadcast."""
    levels = spark.createDataFrame([("A", T0, 1.0)], "station string, ts timestamp_ntz, level double")
    forecasts = spark.createDataFrame([("P", "x", 1.0, T0, T0)], "place string, state string, level double, valid_ts timestamp_ntz, issued_ts timestamp_ntz")
    tables = {"levels": levels, "forecasts": forecasts, "map": spark.createDataFrame([("A", "P")], "station string, place string")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        errors = forecast_errors(*[spark.read.parquet(f"{scratch}/{name}") for name in tables])
        assert errors.count() == 1
        errors.collect()
        plan = errors._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [plan.count(f"{scratch}/{name}") for name in tables] == [1, 1, 1]
