"""tidewatch: station time series collection and forecast verification on Spark.

The package collects tide-gauge readings and tide forecasts from captured web
pages and history files, keeps them in keyed Parquet stores without duplicate
keys, and measures how wrong the forecasts were against the observed levels.

Layout:

* ``functions``  column expressions (text cleaning, number and time parsing)
* ``operators``  reusable DataFrame operators (first-seen dedup, null-safe
  anti-join, bucketed as-of interpolation, exact grouped quantiles, runs)
* ``sources``    tables, CSV snapshots, history files, HTML tables, stores
* ``plans``      the jobs users run (scoring, ingest, backfill, capture, reports)
* ``streaming``  Structured Streaming versions of the ingest and capture jobs
"""

__version__ = "0.1.0"
