"""Parsing of snapshot dates and publication times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.text import utrim

# Day-first formats of snapshot dates, tried in order.  'd' and 'M' also read
# two digits, so 'd/M/yyyy' covers 'dd/MM/yyyy'; 'yy' reads as 20yy.
SNAPSHOT_DATE_FORMATS = ["d/M/yyyy", "d-MMM-yyyy", "dd-MMM-yy"]

# Formats of publication times after the optional weekday is removed and 'GMT'
# is written as '+0000': RFC 822 and ISO 8601 with an offset.
RFC822_FORMATS = ["d MMM yyyy HH:mm:ss Z", "d MMM yyyy HH:mm Z"]
ISO8601_FORMATS = [f"yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]{zone}" for zone in ("XXX", "XX", "X")]


def parse_day_first(text: Column, formats: list[str] | None = None) -> Column:
    """Day-first date text to a DATE; impossible or other text gives NULL."""
    t = utrim(text)
    return F.coalesce(*[F.try_to_date(t, f) for f in (formats or SNAPSHOT_DATE_FORMATS)])


def parse_month(text: Column) -> Column:
    """Snapshot date text to the first day of its month, NULL when unreadable."""
    return F.trunc(parse_day_first(text), "month")


def month_label(month: Column) -> Column:
    """English 'MMM yyyy' label, e.g. 'Jan 2024'."""
    return F.date_format(month, "MMM yyyy")


def parse_published(text: Column) -> Column:
    """Publication text to a UTC timestamp.

    Reads RFC 822 (optional weekday, numeric offset or GMT) and ISO 8601 with
    an offset; anything else, empty or NULL gives NULL.
    """
    t = utrim(text)
    rfc = F.regexp_replace(t, r"^[A-Za-z]{3},\s*", "")
    rfc = F.regexp_replace(rfc, r"\s+GMT$", " +0000")
    rfc = F.regexp_replace(rfc, r"\s+", " ")
    iso = F.regexp_replace(t, r"Z$", "+00:00")
    candidates = [F.try_to_timestamp(rfc, F.lit(f)) for f in RFC822_FORMATS]
    candidates += [F.try_to_timestamp(iso, F.lit(f)) for f in ISO8601_FORMATS]
    return F.coalesce(*candidates)
