"""Wall-clock date and time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    make_dt_interval,
    month,
    to_date,
    trunc,
    try_subtract,
    year,
)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp, "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return year(timestamp) * 12 + month(timestamp)


def truncate_to_hour(timestamp: str) -> Column:
    """Return the start of the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours; negative if ``end`` precedes ``start``."""
    return try_subtract(end, start).cast("decimal(20,6)").cast("double") / 3600
