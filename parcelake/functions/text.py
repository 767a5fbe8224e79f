"""Text normalization and default values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
)
from pyspark.sql.types import StringType

from parcelake import kernels

# Fallback for products without a category (Portuguese for "others").
DEFAULT_CATEGORY = "outros"


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def category_name(column: str = "product_category_name") -> Column:
    """Return the category unchanged, or ``DEFAULT_CATEGORY`` if it is null or empty."""
    return coalesce(empty_to_null(column), lit(DEFAULT_CATEGORY)).alias("category_name")


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip accents, and trim and collapse whitespace; null if the result is empty.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct values to
    limit the Python overhead.
    """
    normalized = pandas_udf(kernels.lower_without_marks, StringType())(text)
    return empty_to_null(trim(regexp_replace(normalized, r"\s+", " ")))
