"""Plain SQL statements of what the batch queries compute.

Each constant states one query's result in standard SQL over the collection
tables registered as views under their own names. The tests run them on an
embedded SQL engine (DuckDB) to check the Spark plans, which are written very
differently (bucketed windows instead of ``ASOF`` joins, binned ranks instead
of ``quantile_cont``). Only queries whose result is fully determined appear.
"""

FORECAST_ERRORS_SQL = """
WITH readings AS (
    SELECT station, ts, avg(level) AS level FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY station, ts
),
bounds AS (
    SELECT station, max(ts) AS last_ts FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station
),
fc AS (
    SELECT m.station, f.valid_ts, f.issued_ts, f.level AS forecast
    FROM stored_forecasts f
    JOIN station_map m ON f.place = m.place
    JOIN bounds b ON b.station = m.station
    WHERE f.valid_ts IS NOT NULL AND f.valid_ts <= b.last_ts
),
prev_side AS (
    SELECT fc.*, p.ts AS p_ts, p.level AS p_v
    FROM fc ASOF LEFT JOIN readings p ON fc.station = p.station AND fc.valid_ts >= p.ts
),
both_sides AS (
    SELECT ps.*, n.ts AS n_ts, n.level AS n_v
    FROM prev_side ps ASOF LEFT JOIN readings n ON ps.station = n.station AND ps.valid_ts < n.ts
),
aligned AS (
    SELECT station, valid_ts, issued_ts, forecast,
        CASE
            WHEN p_ts = valid_ts THEN p_v
            WHEN p_ts IS NULL THEN n_v
            WHEN n_ts IS NULL THEN p_v
            ELSE p_v + (n_v - p_v) * (epoch_us(valid_ts) - epoch_us(p_ts))
                 / CAST(epoch_us(n_ts) - epoch_us(p_ts) AS DOUBLE)
        END AS observed
    FROM both_sides
),
scored AS (
    SELECT *, (epoch_us(valid_ts) - epoch_us(issued_ts)) / 3600000000.0 AS lead_hours
    FROM aligned WHERE forecast IS NOT NULL AND observed IS NOT NULL
),
first_issue AS (
    SELECT station, valid_ts, forecast, min(issued_ts) AS issued_ts,
        any_value(observed) AS observed
    FROM scored WHERE lead_hours >= 0
    GROUP BY station, valid_ts, forecast
)
SELECT station, valid_ts, forecast, issued_ts, observed,
    (epoch_us(valid_ts) - epoch_us(issued_ts)) / 3600000000.0 AS lead_hours,
    abs(observed - forecast) AS abs_error,
    CASE WHEN observed = 0 THEN NULL ELSE 100.0 * (observed - forecast) / observed END AS rel_error_pct
FROM first_issue
"""

INTERPOLATE_OBSERVED_SQL = FORECAST_ERRORS_SQL.split("scored AS (")[0].rstrip().rstrip(",") + """
SELECT station, valid_ts, issued_ts, forecast, observed FROM aligned WHERE observed IS NOT NULL
"""


def _over_errors(select: str) -> str:
    return f"WITH fe AS ({FORECAST_ERRORS_SQL}) {select}"


FORECAST_SCORECARD_SQL = _over_errors("""
SELECT station, count(*) AS n,
    sqrt(avg((forecast - observed) * (forecast - observed))) AS rmse,
    100.0 * avg(CASE WHEN abs_error > 0.20 THEN 1.0 ELSE 0.0 END) AS pct_over,
    quantile_cont(abs_error, 0.97) AS p97
FROM fe GROUP BY station
""")

STATION_BIAS_SQL = _over_errors("""
SELECT station, count(*) AS n, avg(observed - forecast) AS bias,
    avg(CASE WHEN forecast < observed THEN 1.0 ELSE 0.0 END) AS share_under,
    avg(CASE WHEN forecast > observed THEN 1.0 ELSE 0.0 END) AS share_over
FROM fe GROUP BY station
""")

SCORECARD_BY_LEAD_DAY_SQL = _over_errors("""
SELECT station, CAST(floor(lead_hours / 24) AS INTEGER) AS lead_day, count(*) AS n,
    sqrt(avg((forecast - observed) * (forecast - observed))) AS rmse,
    100.0 * avg(CASE WHEN abs_error > 0.20 THEN 1.0 ELSE 0.0 END) AS pct_over,
    quantile_cont(abs_error, 0.97) AS p97,
    avg(observed - forecast) AS bias
FROM fe GROUP BY station, CAST(floor(lead_hours / 24) AS INTEGER)
""")

SCORECARD_BY_MONTH_SQL = _over_errors("""
SELECT station, CAST(date_trunc('month', valid_ts) AS DATE) AS month, count(*) AS n,
    sqrt(avg((forecast - observed) * (forecast - observed))) AS rmse,
    100.0 * avg(CASE WHEN abs_error > 0.20 THEN 1.0 ELSE 0.0 END) AS pct_over,
    quantile_cont(abs_error, 0.97) AS p97,
    avg(observed - forecast) AS bias
FROM fe GROUP BY station, CAST(date_trunc('month', valid_ts) AS DATE)
""")

SCORECARD_REPORT_SQL = """
WITH sc AS (""" + FORECAST_SCORECARD_SQL + """)
SELECT station, n,
    CAST(round(CAST(CAST(rmse AS VARCHAR) AS DECIMAL(38, 18)), 3) AS VARCHAR) AS rmse_text,
    CAST(round(CAST(CAST(pct_over AS VARCHAR) AS DECIMAL(38, 18)), 2) AS VARCHAR) AS pct_over_text,
    CAST(round(CAST(CAST(p97 AS VARCHAR) AS DECIMAL(38, 18)), 3) AS VARCHAR) AS p97_text
FROM sc
"""

STATION_SCORECARD_SQL = FORECAST_SCORECARD_SQL.replace("AS p97", "AS pq")

STATION_FORECAST_ERRORS_SQL = FORECAST_ERRORS_SQL

EXPORT_ERRORS_SQL = FORECAST_ERRORS_SQL

COMPARISON_SERIES_SQL = _over_errors("""
, bounds AS (
    SELECT station, min(ts) - INTERVAL 6 HOURS AS range_start, max(ts) + INTERVAL 24 HOURS AS range_end
    FROM stored_levels WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station
),
scored AS (SELECT DISTINCT station FROM fe),
pts AS (
    SELECT station, 'observed' AS series, ts, level FROM stored_levels
    WHERE ts IS NOT NULL AND station IN (SELECT station FROM scored)
    UNION ALL SELECT station, 'interpolated', valid_ts, observed FROM fe
    UNION ALL SELECT station, 'forecast', valid_ts, forecast FROM fe
)
SELECT p.station, p.series, p.ts, p.level, b.range_start, b.range_end
FROM pts p JOIN bounds b ON b.station = p.station
""")

CLIP_FORECASTS_TO_OBSERVED_SQL = """
WITH bounds AS (
    SELECT station, max(ts) AS last_ts FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station
)
SELECT m.station, f.place, f.state, f.level, f.valid_ts, f.issued_ts
FROM stored_forecasts f
JOIN station_map m ON f.place = m.place
JOIN bounds b ON b.station = m.station
WHERE f.valid_ts IS NOT NULL AND f.valid_ts <= b.last_ts
"""

MERGED_TIMELINE_SQL = """
WITH bounds AS (
    SELECT station, max(ts) AS last_ts FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station
),
fc AS (
    SELECT m.station, f.valid_ts AS ts, f.level AS forecast, f.issued_ts
    FROM stored_forecasts f
    JOIN station_map m ON f.place = m.place
    JOIN bounds b ON b.station = m.station
    WHERE f.valid_ts IS NOT NULL AND f.valid_ts <= b.last_ts
),
obs AS (
    SELECT station, ts, level AS observed FROM stored_levels
    WHERE ts IS NOT NULL AND station IN (SELECT station FROM station_map)
)
SELECT coalesce(fc.station, obs.station) AS station, coalesce(fc.ts, obs.ts) AS ts,
    fc.forecast, fc.issued_ts, obs.observed
FROM fc FULL OUTER JOIN obs ON fc.station = obs.station AND fc.ts = obs.ts
"""

FORECAST_LEAD_TIMES_SQL = """
SELECT place, valid_ts, issued_ts, level,
    (epoch_us(valid_ts) - epoch_us(issued_ts)) / 3600000000.0 AS lead_hours
FROM stored_forecasts WHERE valid_ts IS NOT NULL
"""

STATION_TIME_BOUNDS_SQL = """
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
    count(*) FILTER (WHERE level IS NULL) AS n_null_level
FROM stored_levels WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station
"""

DAILY_EXTREMES_SQL = """
SELECT station, CAST(ts AS DATE) AS day, count(*) AS n_readings,
    min(level) AS min_level, arg_min(ts, (level, ts)) AS min_ts,
    max(level) AS max_level, arg_min(ts, (-level, ts)) AS max_ts
FROM stored_levels
WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY station, CAST(ts AS DATE)
"""

MONTHLY_LEVEL_STATS_SQL = """
SELECT station, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n,
    avg(level) AS mean_level, stddev_samp(level) AS std_level,
    min(level) AS min_level, max(level) AS max_level
FROM stored_levels
WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY station, CAST(date_trunc('month', ts) AS DATE)
"""

LATEST_LEVELS_SQL = """
SELECT station, max(ts) AS ts, arg_max(level, (ts, level)) AS level, count(*) AS readings
FROM stored_levels
WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY station
"""

FILL_LEVEL_GAPS_SQL = """
WITH rows_ AS (SELECT station, ts, level FROM stored_levels WHERE ts IS NOT NULL),
readings AS (SELECT station, ts, avg(level) AS level FROM rows_ WHERE level IS NOT NULL GROUP BY station, ts),
prev_side AS (
    SELECT r.*, p.ts AS p_ts, p.level AS p_v
    FROM rows_ r ASOF LEFT JOIN readings p
    ON r.station IS NOT DISTINCT FROM p.station AND r.ts >= p.ts
),
both_sides AS (
    SELECT ps.*, n.ts AS n_ts, n.level AS n_v
    FROM prev_side ps ASOF LEFT JOIN readings n
    ON ps.station IS NOT DISTINCT FROM n.station AND ps.ts < n.ts
)
SELECT station, ts,
    coalesce(level, CASE
        WHEN p_ts = ts THEN p_v
        WHEN p_ts IS NULL THEN n_v
        WHEN n_ts IS NULL THEN p_v
        ELSE p_v + (n_v - p_v) * (epoch_us(ts) - epoch_us(p_ts))
             / CAST(epoch_us(n_ts) - epoch_us(p_ts) AS DOUBLE)
    END) AS level_filled,
    level IS NULL AS was_null
FROM both_sides
"""

HOURLY_LEVELS_SQL = """
WITH readings AS (
    SELECT station, ts, avg(level) AS level FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY station, ts
),
bounds AS (
    SELECT station,
        CASE WHEN date_trunc('hour', min(ts)) = min(ts) THEN min(ts)
             ELSE date_trunc('hour', min(ts)) + INTERVAL 1 HOUR END AS s,
        date_trunc('hour', max(ts)) AS e
    FROM readings GROUP BY station
),
grid AS (
    SELECT station, unnest(generate_series(s, e, INTERVAL 1 HOUR)) AS hour
    FROM bounds WHERE s <= e
),
prev_side AS (
    SELECT g.*, p.ts AS p_ts, p.level AS p_v
    FROM grid g ASOF LEFT JOIN readings p ON g.station = p.station AND g.hour >= p.ts
),
both_sides AS (
    SELECT ps.*, n.ts AS n_ts, n.level AS n_v
    FROM prev_side ps ASOF LEFT JOIN readings n ON ps.station = n.station AND ps.hour < n.ts
)
SELECT station, hour,
    CASE
        WHEN p_ts = hour THEN p_v
        WHEN p_ts IS NULL THEN n_v
        WHEN n_ts IS NULL THEN p_v
        ELSE p_v + (n_v - p_v) * (epoch_us(hour) - epoch_us(p_ts))
             / CAST(epoch_us(n_ts) - epoch_us(p_ts) AS DOUBLE)
    END AS level,
    coalesce(p_ts = hour, false) AS exact
FROM both_sides
"""

_NEIGHBOURS = """
WITH readings AS (
    SELECT station, ts, level FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
),
nb AS (
    SELECT station, ts, level,
        lag(ts) OVER w AS p_ts, lag(level) OVER w AS p_v,
        lead(ts) OVER w AS n_ts, lead(level) OVER w AS n_v
    FROM readings WINDOW w AS (PARTITION BY station ORDER BY ts, level)
)
"""

READING_GAPS_SQL = _NEIGHBOURS + """
SELECT station, ts AS gap_start, n_ts AS gap_end,
    (epoch_us(n_ts) - epoch_us(ts)) / 3600000000.0 AS gap_hours_len
FROM nb WHERE n_ts IS NOT NULL AND (epoch_us(n_ts) - epoch_us(ts)) / 3600000000.0 > 2.0
"""

SPIKE_READINGS_SQL = _NEIGHBOURS + """,
ex AS (
    SELECT station, ts, level,
        p_v + (n_v - p_v) * (epoch_us(ts) - epoch_us(p_ts))
            / CAST(epoch_us(n_ts) - epoch_us(p_ts) AS DOUBLE) AS expected
    FROM nb WHERE p_ts IS NOT NULL AND n_ts IS NOT NULL AND n_ts <> p_ts
)
SELECT station, ts, level, expected, level - expected AS deviation
FROM ex WHERE abs(level - expected) > 0.5
"""

HIGH_WATER_EVENTS_SQL = """
WITH readings AS (
    SELECT station, ts, level FROM stored_levels
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
),
flagged AS (
    SELECT *, level > 2.0 AS above,
        row_number() OVER (PARTITION BY station ORDER BY ts, level)
        - row_number() OVER (PARTITION BY station, level > 2.0 ORDER BY ts, level) AS grp
    FROM readings
)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    max(level) AS peak_level, arg_min(ts, (-level, ts)) AS peak_ts
FROM flagged WHERE above GROUP BY station, grp
"""

HIGH_WATER_WARNINGS_SQL = """
WITH readings AS (
    SELECT station, ts, max(level) AS level FROM stored_levels JOIN station_map USING (station)
    WHERE ts IS NOT NULL AND level IS NOT NULL GROUP BY station, ts
),
steps AS (
    SELECT *, lag(ts) OVER w AS before_ts, lag(level) OVER w AS before_level
    FROM readings WINDOW w AS (PARTITION BY station ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (before_ts IS NULL OR before_level <= 2.0 OR ts - before_ts > INTERVAL 3 HOURS)
        OVER (PARTITION BY station ORDER BY ts) AS run
    FROM steps WHERE level > 2.0
),
highs AS (
    SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, max(level) AS peak FROM numbered GROUP BY station, run
),
valid AS (
    SELECT m.station, f.valid_ts, f.issued_ts, f.level > 2.0 AS warns
    FROM stored_forecasts f JOIN station_map m USING (place)
    WHERE f.level IS NOT NULL AND f.valid_ts >= f.issued_ts
),
waters AS (
    SELECT h.station, CASE WHEN bool_or(v.warns) THEN 'warned' WHEN count(v.valid_ts) > 0 THEN 'missed' ELSE 'unforecast' END AS outcome,
        h.start_ts, h.end_ts, h.peak, min(v.issued_ts) FILTER (v.warns) AS first_issued_ts
    FROM highs h LEFT JOIN valid v ON v.station = h.station
        AND v.valid_ts BETWEEN h.start_ts - INTERVAL 3 HOURS AND h.end_ts + INTERVAL 3 HOURS
    GROUP BY h.station, h.start_ts, h.end_ts, h.peak
),
alarms AS (
    SELECT v.station, 'false_alarm' AS outcome, v.valid_ts AS start_ts, v.valid_ts AS end_ts, NULL AS peak, min(v.issued_ts) AS first_issued_ts
    FROM valid v WHERE v.warns
        AND NOT EXISTS (SELECT 1 FROM highs h WHERE h.station = v.station
            AND v.valid_ts BETWEEN h.start_ts - INTERVAL 3 HOURS AND h.end_ts + INTERVAL 3 HOURS)
        AND EXISTS (SELECT 1 FROM readings r WHERE r.station = v.station AND r.ts BETWEEN v.valid_ts - INTERVAL 3 HOURS AND v.valid_ts)
        AND EXISTS (SELECT 1 FROM readings r WHERE r.station = v.station AND r.ts BETWEEN v.valid_ts AND v.valid_ts + INTERVAL 3 HOURS)
    GROUP BY v.station, v.valid_ts
)
SELECT *, date_diff('microsecond', first_issued_ts, start_ts) / 3600000000.0 AS notice_hours
FROM (SELECT * FROM waters UNION ALL SELECT * FROM alarms)
"""

DEDUP_FIRST_OBSERVATIONS_SQL = """
SELECT station, ts, level, seq, capture_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY capture_hour, seq) AS rn
    FROM level_snapshots
) WHERE rn = 1
"""

DEDUP_FIRST_FORECASTS_SQL = """
SELECT place, state, level, valid_ts, issued_ts, seq, capture_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY place, valid_ts, issued_ts ORDER BY capture_hour, seq) AS rn
    FROM forecast_snapshots
) WHERE rn = 1
"""

SNAPSHOT_KEY_VIOLATIONS_SQL = """
SELECT station, ts, count(*) AS n_rows,
    count(DISTINCT level) + max(CASE WHEN level IS NULL THEN 1 ELSE 0 END) AS n_levels
FROM level_snapshots GROUP BY station, ts HAVING count(*) > 1
"""

FORECAST_KEY_VIOLATIONS_SQL = """
SELECT place, valid_ts, issued_ts, count(*) AS n_rows,
    count(DISTINCT level) + max(CASE WHEN level IS NULL THEN 1 ELSE 0 END) AS n_levels
FROM forecast_snapshots GROUP BY place, valid_ts, issued_ts HAVING count(*) > 1
"""

ARRIVAL_DELAY_SQL = """
WITH k AS (
    SELECT station, ts, min(capture_hour) AS first_hour FROM level_snapshots
    WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station, ts
),
d AS (
    SELECT station, (epoch_us(strptime(first_hour, '%Y-%m-%d_%H')) - epoch_us(ts)) / 3600000000.0 AS delay
    FROM k
)
SELECT station, count(*) AS n_keys, min(delay) AS min_delay, avg(delay) AS avg_delay, max(delay) AS max_delay
FROM d GROUP BY station
"""

SNAPSHOT_DISAGREEMENTS_SQL = """
SELECT station, ts, count(DISTINCT level) AS n_values, min(level) AS min_level, max(level) AS max_level,
    count(DISTINCT capture_hour) AS n_captures,
    (array_agg(level ORDER BY capture_hour, seq))[1] AS first_level
FROM level_snapshots WHERE station IS NOT NULL AND ts IS NOT NULL
GROUP BY station, ts HAVING count(DISTINCT level) >= 2
"""

_NEW_OBS = """
obs_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY capture_hour, seq) AS rn
        FROM level_snapshots
    ) WHERE rn = 1
),
obs_new AS (
    SELECT o.* FROM obs_first o WHERE NOT EXISTS (
        SELECT 1 FROM stored_levels s
        WHERE s.station IS NOT DISTINCT FROM o.station AND s.ts IS NOT DISTINCT FROM o.ts
    )
)
"""

_NEW_FC = """
fc_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY place, valid_ts, issued_ts ORDER BY capture_hour, seq) AS rn
        FROM forecast_snapshots
    ) WHERE rn = 1
),
fc_new AS (
    SELECT f.* FROM fc_first f WHERE NOT EXISTS (
        SELECT 1 FROM stored_forecasts s
        WHERE s.place IS NOT DISTINCT FROM f.place AND s.valid_ts IS NOT DISTINCT FROM f.valid_ts
          AND s.issued_ts IS NOT DISTINCT FROM f.issued_ts
    )
)
"""

INGEST_OBSERVATIONS_SQL = "WITH " + _NEW_OBS + " SELECT station, ts, level FROM obs_new"

INGEST_FORECASTS_SQL = "WITH " + _NEW_FC + " SELECT place, state, level, valid_ts, issued_ts FROM fc_new"

INGEST_REPORT_SQL = "WITH " + _NEW_OBS + "," + _NEW_FC + """,
hours AS (SELECT capture_hour FROM level_snapshots UNION SELECT capture_hour FROM forecast_snapshots)
SELECT h.capture_hour,
    (SELECT count(*) FROM level_snapshots x WHERE x.capture_hour = h.capture_hour) AS n_obs_rows,
    (SELECT count(*) FROM obs_new x WHERE x.capture_hour = h.capture_hour) AS n_obs_new,
    (SELECT count(*) FROM forecast_snapshots x WHERE x.capture_hour = h.capture_hour) AS n_fc_rows,
    (SELECT count(*) FROM fc_new x WHERE x.capture_hour = h.capture_hour) AS n_fc_new
FROM hours h
"""

EARLIEST_ISSUE_SQL = """
SELECT place, valid_ts, level, min(issued_ts) AS issued_ts, count(*) AS n_issues
FROM stored_forecasts
WHERE place IS NOT NULL AND valid_ts IS NOT NULL AND level IS NOT NULL
GROUP BY place, valid_ts, level
"""

LATEST_FORECAST_SQL = """
SELECT place, valid_ts, issued_ts, state, level,
    (epoch_us(valid_ts) - epoch_us(issued_ts)) / 3600000000.0 AS lead_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY place, valid_ts ORDER BY issued_ts DESC) AS rn
    FROM stored_forecasts WHERE place IS NOT NULL AND valid_ts IS NOT NULL
) WHERE rn = 1
"""

FORECAST_REVISIONS_SQL = """
WITH nn AS (
    SELECT place, valid_ts, level,
        lag(level) OVER (PARTITION BY place, valid_ts ORDER BY issued_ts, level) AS prev
    FROM stored_forecasts
    WHERE place IS NOT NULL AND valid_ts IS NOT NULL AND level IS NOT NULL
),
changes AS (
    SELECT place, valid_ts, count(*) FILTER (WHERE prev IS NOT NULL AND level <> prev) AS n_changes
    FROM nn GROUP BY place, valid_ts
)
SELECT f.place, f.valid_ts, count(*) AS n_issues, count(DISTINCT f.level) AS n_values,
    coalesce(any_value(c.n_changes), 0) AS n_changes,
    min(f.level) AS min_level, max(f.level) AS max_level,
    min(f.issued_ts) AS first_issued_ts, max(f.issued_ts) AS last_issued_ts
FROM stored_forecasts f LEFT JOIN changes c ON c.place = f.place AND c.valid_ts = f.valid_ts
WHERE f.place IS NOT NULL AND f.valid_ts IS NOT NULL
GROUP BY f.place, f.valid_ts
"""

FORECAST_HORIZON_SQL = """
SELECT place, issued_ts, count(*) AS n_rows, min(valid_ts) AS first_valid, max(valid_ts) AS last_valid,
    (epoch_us(max(valid_ts)) - epoch_us(issued_ts)) / 3600000000.0 AS max_lead_hours,
    count(*) FILTER (WHERE valid_ts < issued_ts) AS n_negative
FROM stored_forecasts GROUP BY place, issued_ts
"""

STATE_VOCABULARY_SQL = """
WITH n AS (
    SELECT place, state,
        nullif(lower(trim(regexp_replace(state, '\\s+', ' ', 'g'))), '') AS norm_state
    FROM stored_forecasts
)
SELECT norm_state, count(*) AS n_rows, count(DISTINCT place) AS n_places, count(DISTINCT state) AS n_variants
FROM n GROUP BY norm_state
"""

UNMAPPED_NAMES_SQL = """
SELECT 'station' AS kind, station AS name, count(*) AS n_rows FROM stored_levels
WHERE station IS NOT NULL AND station NOT IN (SELECT station FROM station_map) GROUP BY station
UNION ALL
SELECT 'place' AS kind, place AS name, count(*) AS n_rows FROM stored_forecasts
WHERE place IS NOT NULL AND place NOT IN (SELECT place FROM station_map) GROUP BY place
"""

STORE_NULL_KEYS_SQL = """
WITH r AS (
    SELECT 'stored_levels' AS "table", station AS name, 'station' AS null_column FROM stored_levels WHERE station IS NULL
    UNION ALL SELECT 'stored_levels', station, 'ts' FROM stored_levels WHERE ts IS NULL
    UNION ALL SELECT 'stored_forecasts', place, 'place' FROM stored_forecasts WHERE place IS NULL
    UNION ALL SELECT 'stored_forecasts', place, 'valid_ts' FROM stored_forecasts WHERE valid_ts IS NULL
)
SELECT "table", name, null_column, count(*) AS n_rows FROM r GROUP BY "table", name, null_column
"""

_HISTORY_TYPED = """
history_typed AS (
    SELECT source_file, station,
        try_strptime(regexp_extract(ts_text, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2})', 1), '%Y-%m-%d %H:%M:%S') AS ts,
        CASE WHEN regexp_matches(level_text, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(level_text AS DOUBLE) END AS level
    FROM gauge_history
)
"""

SCAN_BACKFILL_SQL = "WITH " + _HISTORY_TYPED + """
SELECT source_file, station, ts, level, ts IS NOT NULL AS ok FROM history_typed
"""

BACKFILL_OBSERVATIONS_SQL = "WITH " + _HISTORY_TYPED + """
SELECT h.station, h.ts, h.level FROM history_typed h
WHERE NOT EXISTS (SELECT 1 FROM stored_levels s WHERE s.station IS NOT DISTINCT FROM h.station AND s.ts IS NOT DISTINCT FROM h.ts)
"""

BACKFILL_KEY_VIOLATIONS_SQL = "WITH " + _HISTORY_TYPED + """
SELECT h.station, h.ts, count(*) AS n_rows FROM history_typed h
WHERE h.ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stored_levels s WHERE s.station IS NOT DISTINCT FROM h.station AND s.ts IS NOT DISTINCT FROM h.ts)
GROUP BY h.station, h.ts HAVING count(*) >= 2
"""

BACKFILL_CONFLICTS_SQL = "WITH " + _HISTORY_TYPED + """
SELECT h.station, h.ts, s.level AS stored_level, h.level AS history_level
FROM history_typed h JOIN stored_levels s ON s.station = h.station AND s.ts = h.ts
WHERE h.ts IS NOT NULL AND s.level IS DISTINCT FROM h.level
"""

BACKFILL_SUMMARY_SQL = "WITH " + _HISTORY_TYPED + """,
keys AS (SELECT DISTINCT station, ts FROM history_typed WHERE ts IS NOT NULL),
flagged AS (
    SELECT k.station, EXISTS (SELECT 1 FROM stored_levels s WHERE s.station = k.station AND s.ts = k.ts) AS stored
    FROM keys k
),
conf AS (
    SELECT h.station, count(*) AS n FROM history_typed h JOIN stored_levels s ON s.station = h.station AND s.ts = h.ts
    WHERE h.ts IS NOT NULL AND s.level IS DISTINCT FROM h.level GROUP BY h.station
)
SELECT c.station, c.n_rows, c.n_bad,
    coalesce((SELECT count(*) FROM flagged f WHERE f.station = c.station AND NOT f.stored), 0) AS n_new_keys,
    coalesce((SELECT count(*) FROM flagged f WHERE f.station = c.station AND f.stored), 0) AS n_stored_keys,
    coalesce((SELECT n FROM conf WHERE conf.station = c.station), 0) AS n_conflicts
FROM (SELECT station, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_bad FROM history_typed GROUP BY station) c
"""

REPAIR_CANDIDATES_SQL = "WITH " + _HISTORY_TYPED + """,
cand AS (SELECT DISTINCT station, ts FROM stored_levels WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NULL),
snap AS (
    SELECT station, ts, arg_min(level, (capture_hour, seq)) AS snapshot_level FROM level_snapshots
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY station, ts
),
hist AS (
    SELECT station, ts, min(level) AS history_min, max(level) AS history_max FROM history_typed
    WHERE ts IS NOT NULL AND level IS NOT NULL GROUP BY station, ts
)
SELECT c.station, c.ts, snap.snapshot_level, hist.history_min, hist.history_max
FROM cand c LEFT JOIN snap USING (station, ts) LEFT JOIN hist USING (station, ts)
WHERE snap.snapshot_level IS NOT NULL OR hist.history_min IS NOT NULL
"""

REPAIR_NULL_LEVELS_SQL = """
WITH snap AS (
    SELECT station, ts, arg_min(level, (capture_hour, seq)) AS fix FROM level_snapshots
    WHERE station IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY station, ts
)
SELECT s.station, s.ts, coalesce(s.level, snap.fix) AS level
FROM stored_levels s LEFT JOIN snap ON snap.station = s.station AND snap.ts = s.ts
"""
