"""Reproducible samples for exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    lit,
    row_number,
    shiftright,
    xxhash64,
    zeroifnull,
)

from parcelake.marketplace import Marketplace, state
from parcelake.operators.joins import null_safe_join
from parcelake.scratch import materialize

# Order hashes are counted in 2 ** 12 range buckets per state.
_RANGE_BITS = 12


def stratified_order_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Return a reproducible stratified sample: 1 / ``one_in`` of each state's orders, rounded up.

    Each state's weights sum to its order count. Orders are hashed by seed and id, and the lowest
    hashes are selected. Counts per hash bucket include or exclude nearly all orders; only the
    boundary bucket, where a state reaches its sample size, is sorted.
    """
    orders = Marketplace(spark, data_dir).orders(customer=[state()])
    order_hash = xxhash64(lit(seed), "order_id")
    bucketed = materialize(orders).withColumn(
        "range", shiftright(order_hash, 64 - _RANGE_BITS)
    )

    bucket_window = Window.partitionBy("state").orderBy("range")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    stratum_size = F.sum("count").over(
        bucket_window.rowsBetween(frame_start, frame_end)
    )
    sample_size = ceil(stratum_size / one_in)
    prior_count = zeroifnull(
        F.sum("count").over(bucket_window.rowsBetween(frame_start, -1))
    )
    selected_buckets = materialize(
        bucketed.groupBy("state", "range")
        .count()
        .withColumns(
            {"wanted": sample_size - prior_count, "weight": stratum_size / sample_size}
        )
        .filter("wanted > 0")
    )
    candidates = null_safe_join(bucketed, selected_buckets, ["state", "range"], "inner")
    rank = row_number().over(
        Window.partitionBy("state").orderBy(order_hash, "order_id")
    )
    boundary = (
        candidates.filter("count > wanted")
        .withColumn("rank", rank)
        .filter("rank <= wanted")
    )
    full_buckets = candidates.filter("count <= wanted")
    return full_buckets.union(boundary.drop("rank")).select(
        "order_id", "state", "weight"
    )
