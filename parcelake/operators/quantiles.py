"""Exact quantiles from a cumulative histogram, without loading a whole group into one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    log2,
    signum,
    struct,
    when,
)

from parcelake.operators.joins import lookup_join
from parcelake.operators.ordered import scan_in_order
from parcelake.scratch import materialize

_BUCKETS_PER_DOUBLING = 128

MEDIAN = Fraction(1, 2)


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the counts ``rows``, ``running_rows`` and ``total_rows`` per group and value."""
    count = F.sum(weight_col) if weight_col else F.count("*")
    histogram = df.groupBy(*keys, value_col).agg(count.alias("rows"))
    return scan_in_order(histogram, keys, [value_col], sums=["rows"])


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate ``cumulative_counts`` output to the value at rank ceil(q * n) of n values."""
    reached = col("running_rows") * q.denominator >= col("total_rows") * q.numerator
    return F.min(when(reached, col(value_col)))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the ``count``, ``mean`` and requested quantiles of a finite-valued column per group.

    Intended for high-cardinality values. They are counted in a bounded number of coarse buckets
    per group, and only the buckets that contain a target rank are sorted. ``df`` is read twice.
    """
    scaled = signum(value_col) * log2(1 + F.abs(value_col)) * _BUCKETS_PER_DOUBLING
    bucketed = df.select(
        struct(*keys, floor(scaled).alias("bucket")).alias("cell"), value_col
    )
    window = Window.partitionBy(*(f"cell.{key}" for key in keys))

    def reaches_quantile(rank: Column, q: Fraction) -> Column:
        return rank * q.denominator >= col("count") * q.numerator

    rows_below = col("below")
    bucket_rows = col("inside")
    contains_quantile = [
        ~reaches_quantile(rows_below, q) & reaches_quantile(rows_below + bucket_rows, q)
        for q in quantiles.values()
    ]
    target_buckets = materialize(
        bucketed.groupBy("cell")
        .agg(F.count("*").alias("inside"), F.sum(value_col).alias("sum"))
        .withColumn(
            "below",
            F.sum(bucket_rows).over(window.orderBy("cell.bucket")) - bucket_rows,
        )
        .withColumns(
            {"count": F.sum(bucket_rows).over(window), "sum": F.sum("sum").over(window)}
        )
        .filter(array_contains(array(*contains_quantile), True))
    )
    histogram = cumulative_counts(
        lookup_join(bucketed, target_buckets, "cell", "left_semi"), ["cell"], value_col
    )
    rank = rows_below + col("running_rows")
    return (
        lookup_join(histogram, target_buckets, "cell")
        .groupBy(*(col(f"cell.{key}").alias(key) for key in keys), "count")
        .agg(
            (F.max("sum") / col("count")).alias("mean"),
            *(
                F.min(when(reaches_quantile(rank, q), col(value_col))).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
