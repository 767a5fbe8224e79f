"""Join helpers that handle skewed and null keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, greatest


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row, or a small bounded number, per ``key``.

    AQE broadcasts the lookup table if its runtime size allows, and otherwise splits skewed
    partitions. Skew handling applies only if no other operator relies on the join's shuffles, so
    the join uses an expression of the key, whose partitioning no upstream or downstream aggregate
    can reuse. Spark infers no not-null filter from that expression, so null keys, which never
    match, are filtered explicitly.
    """
    if how in ("inner", "left_semi"):
        df = df.filter(col(key).isNotNull())
    renamed = lookup_df.filter(col(key).isNotNull()).withColumnRenamed(
        key, "_lookup_key"
    )
    return df.join(
        renamed, _opaque_join_key(key) == _opaque_join_key("_lookup_key"), how
    ).drop("_lookup_key")


def _opaque_join_key(key: str) -> Column:
    """Wrap the key in an identity expression that the optimizer does not simplify."""
    return greatest(key, key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
