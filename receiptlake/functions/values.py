"""Expressions over loaded (typed) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_key(status: Column) -> Column:
    """Case-insensitive status key: upper case, trailing spaces removed; NULL stays NULL."""
    return F.rtrim(F.upper(status))


def rtrim_blank(value: Column) -> Column:
    """True for a string that is empty once trailing spaces are removed."""
    return F.rtrim(value) == ""


def utc_day(time: Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def month_label(day: Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'; NULL for a NULL date."""
    return F.date_format(day, "yyyy-MM")
