"""Exact co-occurrence counts for item pairs that appear in multiple baskets.

Pairs in small baskets are enumerated directly, with bounded fan-out per row. A large basket would
produce quadratically many pairs, nearly all of which occur nowhere else. However, a pair that
shares ``t`` baskets still shares one after each item's ``t - 1`` largest baskets are excluded: the
prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins" (2006). Excluded
baskets therefore generate no candidates and are only probed for pairs found elsewhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.session import fixed_partitions

MAX_SMALL_BASKET_SIZE = 100

_PAIR = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Count the ``baskets`` per pair ``item_a`` < ``item_b`` that shares at least ``min_baskets``.

    ``basket_items`` holds distinct (``basket``, ``item``) rows and is read several times.
    ``size_threshold`` affects only the execution strategy, not the result.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(sizes.filter(col("size") > size_threshold))
    if large_baskets.isEmpty():
        counts = _count(_enumerate_pairs(basket_items))
    else:
        in_small = lookup_join(basket_items, large_baskets, "basket", "left_anti")
        in_large = materialize(
            lookup_join(basket_items, large_baskets, "basket", "inner")
        )
        excluded = _largest_baskets(in_large, min_baskets - 1)
        remaining = in_large.join(excluded, ["basket", "item"], "left_anti")
        candidates = materialize(
            _count(
                _enumerate_pairs(in_small).union(
                    _tiled_pairs(remaining, size_threshold)
                )
            )
        )
        partial_counts = candidates.unionByName(
            _count(_probe_excluded_baskets(candidates, excluded, in_large))
        )
        counts = partial_counts.groupBy(*_PAIR).agg(F.sum("baskets").alias("baskets"))
    return counts.filter(col("baskets") >= min_baskets)


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(count("*").alias("baskets"))


def _largest_baskets(basket_items: DataFrame, per_item: int) -> DataFrame:
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = basket_items.withColumn("rank", row_number().over(size_window))
    return ranked.filter(col("rank") <= per_item).select("basket", "item")


def _enumerate_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("index", "item_a"))
    following_items = F.slice("items", col("index") + 2, size("items"))
    return exploded.select("item_a", explode(following_items).alias("item_b"))


def _tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Enumerate the remaining pairs in large baskets, tiled to distribute the work across tasks."""
    tile_count = ceil(col("size") / tile_size)
    tile = pmod(xxhash64("item"), tile_count)
    tiles = basket_items.groupBy("basket", "size", tile.alias("tile")).agg(
        collect_list("item").alias("items")
    )
    tile_pairs = tiles.select(
        "basket", "items", "tile", explode(sequence(lit(0), tile_count - 1))
    )
    join_keys = ["basket", "tile_a", "tile_b"]
    num_partitions = fixed_partitions(basket_items.sparkSession)
    left = tile_pairs.toDF("basket", "items_a", "tile_a", "tile_b").filter(
        "tile_a <= tile_b"
    )
    right = tile_pairs.toDF("basket", "items_b", "tile_b", "tile_a").filter(
        "tile_a <= tile_b"
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.hint("merge"), join_keys)
        .withColumn("item_a", explode("items_a"))
        .withColumn("item_b", explode("items_b"))
        .filter("tile_a < tile_b OR item_a < item_b")
        .select(least(*_PAIR).alias("item_a"), greatest(*_PAIR).alias("item_b"))
    )


def _probe_excluded_baskets(
    pairs: DataFrame, excluded: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return a row per pair and basket that contains both items but was excluded for either."""

    def build_probes(item_col: str, other_col: str) -> DataFrame:
        joined = lookup_join(
            pairs, excluded.withColumnRenamed("item", item_col), item_col, "inner"
        )
        return joined.select(*_PAIR, "basket", col(other_col).alias("item"))

    probes = build_probes("item_a", "item_b").union(build_probes("item_b", "item_a"))
    return (
        probes.join(basket_items, ["basket", "item"], "left_semi")
        .select(*_PAIR, "basket")
        .distinct()
    )
