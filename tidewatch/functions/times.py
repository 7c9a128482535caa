"""Time parsing and arithmetic on wall-clock (``timestamp_ntz``) values.

All stored times are station wall-clock times without a zone. Parsing goes
through ``try_make_timestamp_ntz`` on extracted fields, so results never depend
on the session time zone and junk or impossible dates give null under ANSI.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{2})\s*$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2})(:([0-9]{2})(:([0-9]{2}))?(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_HOUR_LABEL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}$"

_MICROS_PER_HOUR = 3_600_000_000.0


def _field(col: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(col, pattern, group).try_cast("int")


def _make(col: Column, pattern: str, y: int, mo: int, d: int, h: int, mi: int, s: int | None) -> Column:
    # A part that the text may leave out is zero.
    secs = F.lit(0) if s is None else F.coalesce(_field(col, pattern, s), F.lit(0))
    made = F.try_make_timestamp_ntz(
        _field(col, pattern, y),
        _field(col, pattern, mo),
        _field(col, pattern, d),
        _field(col, pattern, h),
        F.coalesce(_field(col, pattern, mi), F.lit(0)),
        secs.cast("decimal(8,6)"),
    )
    return F.when(col.rlike(pattern), made)


def parse_day_first(col: Column) -> Column:
    """Parse ``dd/mm/YYYY HH:MM`` (one or two digit day, month and hour; blanks
    around and between allowed). Unparseable or impossible dates give null."""
    iso = F.regexp_replace(col, _DAY_FIRST, "$3-$2-$1 $4:$5:00")
    return F.when(col.rlike(_DAY_FIRST), iso.try_cast("timestamp_ntz"))


def combine_date_time(date_col: Column, time_col: Column) -> Column:
    """Join a ``dd/mm/YYYY`` date cell and an ``HH:MM`` time cell and parse."""
    return parse_day_first(F.concat_ws(" ", date_col, time_col))


def parse_iso_wall_clock(col: Column) -> Column:
    """Parse ``YYYY-MM-DD HH[:MM[:SS]]`` and drop any trailing UTC offset without
    applying it: ``2025-04-08 15:45:00-03:00`` is 15:45 wall-clock time. A text that
    ends with the hour, ``2025-04-08 15``, is the full hour."""
    return _make(col, _ISO, 1, 2, 3, 4, 6, 8)


def floor_hour(col: Column) -> Column:
    """Floor a wall-clock time to the start of its hour, in any session time zone."""
    return F.concat(F.substring(col.cast("string"), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def capture_hour_label(col: Column) -> Column:
    """Snapshot label ``YYYY-MM-DD_HH`` of a capture time."""
    return F.replace(F.substring(col.cast("string"), 1, 13), F.lit(" "), F.lit("_"))


def capture_hour_start(label: Column) -> Column:
    """Start of the hour named by a ``YYYY-MM-DD_HH`` label."""
    hour = F.concat(F.substring(label, 1, 10), F.lit(" "), F.substring(label, 12, 2), F.lit(":00:00"))
    return F.when(label.rlike(_HOUR_LABEL), hour.try_cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours (30 minutes is 0.5, not truncated)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_MICROS_PER_HOUR)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, as a long."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def time_bucket(col: Column, bucket_hours: int) -> Column:
    """Index of the ``bucket_hours``-wide bucket holding a wall-clock time."""
    seconds = F.timestamp_diff("SECOND", _epoch(), col)
    return F.floor(seconds / F.lit(bucket_hours * 3600))
