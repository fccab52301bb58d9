"""Display formats of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(pct: Column) -> Column:
    """Two decimals (binary halves to even) and '%'; NULL stays NULL."""
    return F.when(pct.isNotNull(), F.concat(F.call_function("format_number", pct, F.lit("0.00")), F.lit("%")))


def grouped_integer(x: Column) -> Column:
    """Integer with ',' every three digits, e.g. '-1,234,567'."""
    return F.format_number(x, 0)


def trend_status(delta: Column) -> Column:
    """'up', 'down' or 'flat' by the sign of a change."""
    return F.when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down")).otherwise(F.lit("flat"))
