"""Product recommendations based on popularity and each buyer's category affinity.

A product's score is its buyer count, boosted by the buyer's purchases in its category relative to
that category's market share. The ranking within a category is therefore the same for every buyer.
To find the top N unpurchased products, it is enough to check the first N + (purchase count) ranks
of each ranking scope (the ``shelf`` column): the buyer's categories and the global ranking.

Most buyers have few purchases, so the top ranks are broadcast and their candidates are never
shuffled. The few heavy buyers are distributed across tasks and joined to the full rankings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from parcelake.marketplace import BUYER_KEY, Marketplace
from parcelake.models import CUTOFF_DATE
from parcelake.operators.joins import lookup_join
from parcelake.operators.ordered import scan_in_order
from parcelake.scratch import materialize
from parcelake.session import fixed_partitions
from parcelake.sources.datasets import ORDER_ITEMS, PURCHASED

# Smoothing prior for category affinity: this many pseudo-purchases in market-wide proportions.
MARKET_WEIGHT = 10

# Ranking scope that covers all products. No category has this name.
_GLOBAL_SCOPE = ""

# These two thresholds affect only the execution strategy, not the results.
FEW_PURCHASES = 100
_BROADCAST_PLACES = 200_000

# Heavy buyers need many ranks, so these are distributed across tasks in chunks of this size.
_RANKS_PER_ROW = 1000


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE, top: int = 10
) -> DataFrame:
    """Return each buyer's ``top`` recommendations among products that only others have bought.

    Only purchases before ``cutoff`` count. Position 1 is the best.
    """
    market = Marketplace(spark, data_dir)
    orders = market.buyer_orders().filter(to_date(PURCHASED) < cutoff).drop(PURCHASED)
    lines = market.tables.read(ORDER_ITEMS).filter("product_id IS NOT NULL")
    purchases = (
        lookup_join(lines, orders, "order_id", "inner")
        .select(BUYER_KEY, "product_id")
        .distinct()
    )
    return recommend(materialize(market.with_category(purchases)), top)


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Recommend products from distinct (buyer, ``product_id``, ``category_name``) rows."""
    rankings = materialize(_rank_by_popularity(_with_ranking_scopes(purchases)))
    counts = purchases.groupBy(BUYER_KEY).count()
    heavy_buyers = materialize(
        counts.filter(col("count") > FEW_PURCHASES).select(BUYER_KEY)
    )

    market_share = col("shelf_buyers") / max(purchases.count(), 1)
    affinity = when(col("shelf") == _GLOBAL_SCOPE, 0).otherwise(
        col("owns") / market_share
    )
    score = (col("buyers") * (MARKET_WEIGHT + affinity)).alias("score")
    score_window = Window.partitionBy(BUYER_KEY).orderBy(desc("score"), "product_id")

    def select_top(candidates: DataFrame) -> DataFrame:
        return (
            candidates.select(BUYER_KEY, "product_id", score)
            .select(
                BUYER_KEY,
                row_number().over(score_window).alias("position"),
                "product_id",
            )
            .filter((col("position") <= top) & isnotnull("product_id"))
        )

    light_df = _candidates_for_light_buyers(
        lookup_join(purchases, heavy_buyers, BUYER_KEY, "left_anti"), rankings, top
    )
    heavy_df = _candidates_for_heavy_buyers(
        lookup_join(purchases, heavy_buyers, BUYER_KEY, "left_semi"), rankings, top
    )
    return select_top(light_df).union(select_top(heavy_df))


def _with_ranking_scopes(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(
        "shelf", explode(array("category_name", lit(_GLOBAL_SCOPE)))
    )


def _candidate_struct() -> Column:
    """Return the exclusion key: the category in the global scope, otherwise the product.

    A purchased category is excluded from the global scope because its own scope already covers it.
    """
    is_global = col("shelf") == _GLOBAL_SCOPE
    return when(is_global, col("category_name")).otherwise(col("product_id"))


def _candidates_for_light_buyers(
    purchases: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Generate candidates for buyers of at most ``FEW_PURCHASES`` products, each in one task."""
    top_ranked = materialize(rankings.filter(col("place.rank") <= FEW_PURCHASES + top))
    if top_ranked.count() <= _BROADCAST_PLACES:
        top_ranked = broadcast(top_ranked)
    candidate_ranks = (
        _with_ranking_scopes(
            purchases.repartition(fixed_partitions(purchases.sparkSession), BUYER_KEY)
        )
        .groupBy(BUYER_KEY, "shelf")
        .agg(
            count("*").alias("owns"),
            collect_set(_candidate_struct()).alias("ruled_out"),
        )
        .withColumn("rank", explode(sequence(lit(1), col("owns") + top)))
        .withColumn("place", struct("shelf", "rank"))
    )
    # Spark underestimates the size of the exploded side and would broadcast it in an inner join.
    is_excluded = array_contains("ruled_out", _candidate_struct()).eqNullSafe(True)
    return lookup_join(candidate_ranks, top_ranked, "place").filter(~is_excluded)


def _candidates_for_heavy_buyers(
    purchases: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Generate candidates for buyers with any number of purchases."""
    scoped = _with_ranking_scopes(purchases)
    scope_counts = scoped.groupBy(BUYER_KEY, "shelf").agg(count("*").alias("owns"))
    exclusions = scoped.select(
        BUYER_KEY, "shelf", _candidate_struct().alias("offer")
    ).distinct()
    candidates = lookup_join(
        _candidate_ranks(scope_counts, top), rankings, "place"
    ).withColumn("offer", _candidate_struct())
    return candidates.join(exclusions, exclusions.columns, "left_anti")


def _rank_by_popularity(scoped_purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count within each scope. ``place`` holds the scope and rank."""
    buyer_count = count("*").alias("buyers")
    products = scoped_purchases.groupBy("shelf", "product_id", "category_name").agg(
        buyer_count
    )
    products = products.withColumns({"descending": -col("buyers"), "products": lit(1)})
    order_by = ["descending", "product_id"]
    return scan_in_order(
        products, ["shelf"], order_by, sums=["buyers", "products"]
    ).select(
        struct("shelf", col("running_products").alias("rank")).alias("place"),
        "product_id",
        "category_name",
        "buyers",
        col("total_buyers").alias("shelf_buyers"),
    )


def _candidate_ranks(scope_counts: DataFrame, top: int) -> DataFrame:
    max_rank = col("owns") + top
    starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    ranks = explode(
        sequence("start", least(col("start") + _RANKS_PER_ROW - 1, max_rank))
    )
    num_partitions = fixed_partitions(scope_counts.sparkSession)
    chunks = scope_counts.withColumn("start", starts).repartition(
        num_partitions, BUYER_KEY, "shelf", "start"
    )
    return chunks.withColumn("rank", ranks).withColumn("place", struct("shelf", "rank"))
