"""Gap filling for sparse time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from parcelake.operators.joins import null_safe_join


def fill_calendar(
    totals: DataFrame, key: str, period_col: str, step: str, date_range_df: DataFrame
) -> DataFrame:
    """Return a row per ``key`` and ``step`` from the first to the last date in ``date_range_df``.

    ``totals`` has one row per key and date, and is read twice. Missing periods are zero-filled.
    """
    bounds = date_range_df.agg(F.min(period_col), F.max(period_col)).first()
    dates = sequence(
        *(lit(day).cast("date") for day in bounds), expr(f"INTERVAL {step}")
    )
    calendar = totals.select(key).distinct().withColumn(period_col, explode(dates))
    value_cols = [column for column in totals.columns if column not in calendar.columns]
    return null_safe_join(calendar, totals, [key, period_col], "left").fillna(
        0, value_cols
    )
