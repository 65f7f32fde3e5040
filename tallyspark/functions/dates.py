"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year(col: Column | str) -> Column:
    return F.year(_col(col)).cast("long")


def month(col: Column | str) -> Column:
    return F.month(_col(col)).cast("long")


def quarter(col: Column | str) -> Column:
    return F.quarter(_col(col)).cast("long")


def quarter_label(col: Column | str) -> Column:
    """'Q1' for January-March through 'Q4' for October-December."""
    return F.concat(F.lit("Q"), F.quarter(_col(col)).cast("string"))


def month_name(col: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(col), "MMMM")


def month_start(col: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(col), "month")


def iso_date(col: Column | str) -> Column:
    """Date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(col), "yyyy-MM-dd")


def utc_date(timestamp: Column | str) -> Column:
    """The UTC calendar date of a point in time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """The start of the UTC hour that holds a point in time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
