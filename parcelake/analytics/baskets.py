"""Market basket analysis. A basket is the set of distinct products or categories in an order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from parcelake.marketplace import Marketplace
from parcelake.operators.components import label_components
from parcelake.operators.cooccurrence import frequent_pairs
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import ORDER_ITEMS
from parcelake.sources.deliveries import ParquetDelivery


def _product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = (
        ParquetDelivery(spark, data_dir)
        .read(ORDER_ITEMS)
        .filter("product_id IS NOT NULL")
    )
    return materialize(
        lines.select("order_id", "product_id").distinct().toDF("basket", "item")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Return cross-sell candidates: product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = _product_baskets(spark, data_dir)
    basket_count = basket_items.select("basket").distinct().count()
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        side_counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup_join(pairs, side_counts, f"product_{side}")
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders") * float(basket_count) / lift_denominator
    )


def product_families(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Group products into families for shelving: connected components of the co-purchase graph.

    An edge connects two products that share at least ``min_orders`` orders. Returns one row per
    product sold; ``family_id`` is the smallest product id in the family.

    Products with identical order sets are adjacent to each other and have the same neighbors, so
    the pair search uses one representative per group, weighted by the group size.
    """
    basket_items = _product_baskets(spark, data_dir)
    fingerprint = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    signature = struct(count("*").alias("orders"), *fingerprint).alias("history")
    products = materialize(basket_items.groupBy("item").agg(signature))
    representatives = materialize(
        products.filter(col("history.orders") >= min_orders)
        .groupBy("history")
        .agg(F.min("item").alias("node"), count("*").alias("weight"))
    )
    weights = representatives.select("node", "weight")
    representative_items = materialize(
        lookup_join(basket_items, weights.toDF("item", "weight"), "item", "left_semi")
    )
    edges = materialize(
        frequent_pairs(representative_items, min_orders).drop("baskets")
    )

    symmetric_edges = edges.union(edges.select(*reversed(edges.columns))).toDF(
        "node", "other"
    )
    neighbors = lookup_join(
        symmetric_edges, weights.toDF("other", "weight"), "other"
    ).groupBy("node")
    nodes = label_components(representatives, "node", edges).join(
        neighbors.sum("weight"), "node", "left"
    )
    nodes = materialize(nodes.withColumnRenamed("sum(weight)", "partners"))
    component_sizes = nodes.groupBy("component").agg(F.sum("weight").alias("products"))
    return lookup_join(
        products, lookup_join(nodes, component_sizes, "component"), "history"
    ).select(
        col("item").alias("product_id"),
        coalesce("component", "item").alias("family_id"),
        coalesce("products", lit(1)).alias("family_size"),
        (zeroifnull(col("weight") - 1) + zeroifnull("partners")).alias("link_count"),
    )


def frequent_category_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_support: Fraction = Fraction(5, 10_000),
) -> DataFrame:
    """Find frequent itemsets of two or more categories with FP-growth.

    An itemset must appear in at least ``min_orders`` orders and at least a ``min_support`` fraction
    of all orders. Its subsets are also returned.
    """
    market = Marketplace(spark, data_dir)
    lines = market.with_category(market.tables.read(ORDER_ITEMS))
    order_categories = materialize(lines.select("order_id", "category_name").distinct())
    order_count = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(order_count * min_support))

    # Keep only frequent categories, so that the support threshold bounds the basket size.
    frequent_categories = (
        order_categories.groupBy("category_name")
        .count()
        .filter(col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(
            order_categories,
            materialize(frequent_categories),
            "category_name",
            "left_semi",
        )
        .groupBy("order_id")
        .agg(collect_list("category_name").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    # FPGrowth converts minSupport to a count; subtract 0.5 so it rounds up to exactly min_count.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(order_count)).alias("support"),
    )
