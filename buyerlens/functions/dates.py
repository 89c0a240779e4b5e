"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, extract, lit


def calendar_day(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return calendar_day(day).cast("timestamp_ntz")


def order_day() -> Column:
    """Return the date part of ``invoice_date``."""
    return col("invoice_date").cast("date")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps: 23:00 to 10:00 the next day is 0."""
    return extract(lit("DAY"), end - start)


def calendar_days(start: Column, end: date) -> Column:
    """Count calendar days from a timestamp to a date: 23:00 to next day is 1. May be negative."""
    return datediff(calendar_day(end), start.cast("date"))
