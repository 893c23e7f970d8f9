"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, month, substring, trunc, year


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(timestamp: Column) -> Column:
    """Return a sequential index that increases by one for each calendar month."""
    return year(timestamp) * 12 + month(timestamp)


def hour_start(timestamp: Column) -> Column:
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def whole_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval second").cast("long")
