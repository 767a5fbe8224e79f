"""Delivery delay expressions and related reporting aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, datediff, try_divide

from parcelake.sources.datasets import DELIVERED, PROMISED

DELAY = "delivery_delay_days"


def delivery_delay() -> Column:
    """Return calendar days from promised to actual delivery: positive if late, null if unknown."""
    return datediff(DELIVERED, PROMISED).alias(DELAY)


def is_late() -> Column:
    return col(DELAY) > 0


def delay_counts() -> list[Column]:
    """Return aggregates that count all orders, orders with a known delay, and late orders."""
    return [
        count("*").alias("order_count"),
        count(DELAY).alias("measured_count"),
        count_if(is_late()).alias("late_count"),
    ]


def late_share() -> Column:
    """Return the aggregate late rate among rows with a known delay; null if there are none."""
    return try_divide(count_if(is_late()), count(DELAY)).alias("late_share")


def status_not_in(statuses: tuple[str, ...]) -> Column:
    """Check whether the order status is null or not in ``statuses``."""
    status = col("order_status")
    return status.isNull() | ~status.isin(*statuses)
