"""Money as integer cents: sums are exact, order-independent and cheaper than decimal sums."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

MONEY_TYPE = "decimal(18,2)"

# Below this magnitude, a double has enough precision to distinguish amounts one cent apart.
_EXACT_AMOUNT_LIMIT = 1e13


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def cents(column: str) -> Column:
    """Convert an amount to cents, rounding half up; null if missing or outside ``MONEY_TYPE``."""
    amount = col(column)
    rounded_cents = rint(amount * 100)
    # Casting to decimal goes through a string, so reserve it for amounts that need rounding.
    is_exact = (F.abs(amount) < _EXACT_AMOUNT_LIMIT) & (rounded_cents / 100 == amount)
    return when(is_exact, rounded_cents.cast("bigint")).when(
        is_finite(amount), (amount.try_cast(MONEY_TYPE) * 100).cast("bigint")
    )


def cents_or_zero(column: str) -> Column:
    return coalesce(cents(column), lit(0))


def cents_to_decimal(total_cents: Column | str) -> Column:
    """Convert cents to a decimal amount. Nulls, such as those from an outer join, become 0."""
    decimal_cents = coalesce(total_cents, lit(0)).cast("decimal(19,0)")
    return (decimal_cents * Decimal("0.01")).cast(MONEY_TYPE)
