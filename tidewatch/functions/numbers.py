"""Numeric parsing of level text.

Only plain decimals are accepted. The guard matters under Spark's casts: a bare
cast would read ``1.5d`` as 1.5 and ``nan`` or ``inf`` as special doubles, and
``NaN > 0.2`` is true, which would corrupt exceedance shares.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal_point(col: Column) -> Column:
    """Read a point-decimal or integer text as a double; anything else is null."""
    return F.when(col.rlike(_PLAIN_DECIMAL), col.try_cast("double"))


def parse_decimal_comma(col: Column) -> Column:
    """Read a decimal-comma level: every comma becomes a point, then the text
    must be a plain decimal. ``1.234,5`` therefore becomes null, as does
    ``s/d`` or an empty cell."""
    return parse_decimal_point(F.translate(col, ",", "."))
