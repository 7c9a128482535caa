"""Defaults shared by the jobs.

The scoring defaults follow the published method: an absolute error above
0.20 m counts as a miss and the 97th percentile summarises the error tail.
"""

# Score parameters: exceedance threshold in metres and the error percentile.
ERROR_THRESHOLD_M = 0.20
ERROR_QUANTILE = 0.97

# CSS class token that marks the data tables on both captured pages.
TABLE_CLASS = "table-striped"

# URL fragments that tell an observation page from a forecast page.
OBSERVATION_URL_MARK = "alturas_horarias"
FORECAST_URL_MARK = "pronostico"

# Footnote markers removed from gauge names on the observation page.
FOOTNOTE_MARKS = ("(*)", "(**)", "(***)")

# Snapshot files are written in this character set.
SNAPSHOT_ENCODING = "ISO-8859-1"

# Time bucket used to split long series into parallel window partitions.
DEFAULT_BUCKET_HOURS = 24

# Width of the value bins used by the exact grouped quantile, in metres.
DEFAULT_QUANTILE_BIN = 0.001

# Rank accuracy of the approximate percentile sketch (relative error 1/accuracy).
APPROX_ACCURACY = 10000

# Relative standard deviation of the HyperLogLog++ distinct counter.
APPROX_DISTINCT_RSD = 0.01
