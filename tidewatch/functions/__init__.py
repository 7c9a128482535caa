"""Column expressions: every helper takes and returns a ``Column`` and runs inside
whole-stage codegen (no Python on executors)."""

from tidewatch.functions.numbers import parse_decimal_comma, parse_decimal_point
from tidewatch.functions.times import (
    capture_hour_label,
    capture_hour_start,
    floor_hour,
    hours_between,
    parse_day_first,
    parse_iso_wall_clock,
)

__all__ = [
    "capture_hour_label",
    "capture_hour_start",
    "floor_hour",
    "hours_between",
    "parse_day_first",
    "parse_decimal_comma",
    "parse_decimal_point",
    "parse_iso_wall_clock",
]
