"""Predict a product's category from its measurements, price and seller.

The classifier is Gaussian naive Bayes, with a prior based on the seller's other products. Missing
features are skipped rather than imputed. Its sufficient statistics are sums, so one pass trains an
out-of-fold model for every fold, and a product's own label never leaks into its prediction.

Each product gets the highest-scoring category overall. A model with a few hundred categories is
broadcast and scored map-side. A larger one uses branch-and-bound search: a product's blocking keys,
such as its seller and the grid cells of its measurements, select their most frequent categories as
candidates. The best candidate only sets a lower bound on the score: a category is pruned for a cell
of similar products if its upper bound there is below that score, and all the others are scored.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from parcelake.functions.money import is_finite
from parcelake.functions.text import DEFAULT_CATEGORY
from parcelake.marketplace import Marketplace
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import PRODUCT_MEASURES

FEATURES = (*PRODUCT_MEASURES, "price")
NUM_FOLDS = 5

# These three settings affect performance, not results. Each cell size must divide the previous one.
BROADCAST_CATEGORIES = 500
CANDIDATES_PER_BLOCKING_KEY = 5
_SEARCH_CELL_SIZES = (4.0, 2.0, 1.0)

# Keeps a category whose score ties with the best one after rounding.
_SCORE_TOLERANCE = 1e-6

# Log-scale cell sizes for blocking keys: for a single feature, and for all measurements jointly.
_SINGLE_CELL = 0.1
_JOINT_CELLS = (2.0, 1.0, 0.3, 0.001)

# Pseudo-count and prior variance used for smoothing, so that no variance is 0.
_PRIOR_PRODUCTS, _PRIOR_VARIANCE = 2, 0.25

# Pseudo-count for smoothing a seller's category counts towards the market-wide distribution.
_MARKET_PRIOR_WEIGHT = 10


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category, to impute missing ones and detect mislabeled products.

    ``known_category`` is null where the source category is missing, blank or the default.
    """
    products = _assign_folds(
        materialize(_product_features(Marketplace(spark, data_dir)))
    )
    labeled = products.filter("known_category IS NOT NULL")
    classes = materialize(_fit_class_statistics(labeled))
    seller_counts = materialize(_count_seller_categories(labeled))
    can_broadcast = classes.count() <= BROADCAST_CATEGORIES * (NUM_FOLDS + 1)
    candidates = (_score_all_categories if can_broadcast else _score_pruned_categories)(
        products, classes, seller_counts
    )
    best_category = F.max(struct(F.round(_log_posterior(), 9), "share", "category"))[
        "category"
    ]
    predictions = candidates.groupBy("product_id").agg(
        best_category.alias("predicted_category")
    )
    return products.select("product_id", "known_category").join(
        predictions, "product_id", "left"
    )


def _lookup_by_composite_key(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    rows, table = (df.withColumn("key", struct(*keys)) for df in (rows, table))
    return lookup_join(rows, table.drop(*keys), "key", how).drop("key")


def _with_score_lower_bound(products: DataFrame, candidates: DataFrame) -> DataFrame:
    lower_bounds = candidates.groupBy("product_id").agg(
        F.max(_log_posterior()).alias("to_beat")
    )
    return products.join(lower_bounds, "product_id")


def _score_all_categories(
    products: DataFrame, classes: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Score all categories and return those tied for each product's best score.

    Scoring twice is cheaper than sorting or shuffling a row per product and category. The market
    prior underestimates only the seller's own categories (``ranges``), so those are also scored
    separately with the seller's counts.
    """
    model = broadcast(classes)

    def join_categories(rows: DataFrame) -> DataFrame:
        seller_candidates = _lookup_by_composite_key(
            rows.filter("seller_id IS NOT NULL"), ranges, ["fold", "seller_id"]
        )
        seller_candidates = seller_candidates.join(model, ["fold", "category"])
        return seller_candidates.unionByName(
            rows.join(model, "fold"), allowMissingColumns=True
        )

    scored = materialize(_with_score_lower_bound(products, join_categories(products)))
    return join_categories(scored).filter(
        _log_posterior() >= col("to_beat") - _SCORE_TOLERANCE
    )


def _score_pruned_categories(
    products: DataFrame, classes: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Prune categories, using each product's best candidate score as a lower bound.

    ``classes`` is joined last to avoid shuffling its wide rows along with the candidates.
    """
    candidates = _generate_candidates(products).join(products, "product_id")
    candidates = _lookup_by_composite_key(
        candidates, ranges, ["fold", "category", "seller_id"], "left"
    )
    candidates = _lookup_by_composite_key(candidates, classes, ["fold", "category"])
    return _prune_categories(
        _with_score_lower_bound(products, candidates), classes, ranges
    )


def _prune_categories(
    products: DataFrame, classes: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Pair each product with every category that could reach its lower bound ``to_beat``.

    Each product is matched against its seller's categories (``ranges``) and, using a null seller,
    the whole market. The market prior underestimates only the seller's categories, so the higher
    of the two scores is correct. The grid is refined from coarse to fine, and each cell inherits
    the categories remaining in its parent cell.
    """

    def cell_key(cell_size: float) -> Column:
        corner = array(*(floor(col(feature) / cell_size) for feature in FEATURES))
        return struct("fold", "seller_id", corner.alias("corner"))

    seller_ids = array_distinct(array("seller_id", lit(None)))
    queries = materialize(products.withColumn("seller_id", explode(seller_ids)))
    seller_classes = _lookup_by_composite_key(ranges, classes, ["fold", "category"])
    parent_key = struct("fold", "seller_id")
    candidates = seller_classes.unionByName(classes, allowMissingColumns=True)
    candidates = candidates.withColumn("cell", parent_key).drop("fold", "seller_id")

    bounds = [F.min(feature).alias(f"{feature}_low") for feature in FEATURES]
    bounds += [F.max(feature).alias(f"{feature}_high") for feature in FEATURES]
    for cell_size in _SEARCH_CELL_SIZES:
        cells = queries.groupBy(
            parent_key.alias("wider"), cell_key(cell_size).alias("cell")
        )
        cells = cells.agg(F.min("to_beat").alias("to_beat"), *bounds)
        candidates = (
            lookup_join(
                cells, candidates.withColumnRenamed("cell", "wider"), "wider", "inner"
            )
            .withColumns(
                {feature: _most_likely_value_in_cell(feature) for feature in FEATURES}
            )
            .filter(_log_posterior() >= col("to_beat") - _SCORE_TOLERANCE)
            .select(candidates.columns)
        )
        parent_key = cell_key(cell_size)
    return lookup_join(
        queries.withColumn("cell", parent_key), candidates, "cell", "inner"
    )


def _most_likely_value_in_cell(feature: str) -> Column:
    """Clamp the class mean to the cell's bounds.

    Within a cell, the feature is null either for all products or for none.
    """
    low, high, mean = (col(f"{feature}_{suffix}") for suffix in ("low", "high", "mean"))
    return when(mean > high, high).when(mean > low, mean).otherwise(low)


def _generate_candidates(products: DataFrame) -> DataFrame:
    """Generate candidate categories for each product from its blocking keys.

    One key is shared by all products, so the most frequent categories are always included.
    """
    blocking_keys = [[], [col("seller_id")]]
    blocking_keys += [[floor(col(feature) / _SINGLE_CELL)] for feature in FEATURES]
    blocking_keys += [
        [floor(col(measure) / cell_size) for measure in PRODUCT_MEASURES]
        for cell_size in _JOINT_CELLS
    ]
    key_hashes = array(
        *(xxhash64(lit(i), *parts) for i, parts in enumerate(blocking_keys))
    )
    product_keys = products.select(
        "product_id", "fold", "known_category", explode(key_hashes).alias("cue")
    )
    labeled = product_keys.filter("known_category IS NOT NULL").withColumnRenamed(
        "known_category", "category"
    )
    rank_window = Window.partitionBy("fold", "cue").orderBy(
        desc("products"), "category"
    )
    top_categories = (
        _aggregate_out_of_fold(labeled, ["cue", "category"], products=F.count("*"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= CANDIDATES_PER_BLOCKING_KEY)
    )
    join_key = xxhash64("fold", "cue").alias("key")
    queries = product_keys.select("product_id", join_key)
    candidates = top_categories.select(join_key, "category")
    return lookup_join(queries, candidates, "key", "inner").drop("key").distinct()


def _product_features(market: Marketplace) -> DataFrame:
    """Build log-transformed measurement and price features; non-positive values become null."""
    category = col("product_category_name")
    label = when(
        (trim(category) != "") & (category != DEFAULT_CATEGORY), category
    ).alias("known_category")
    products = market.products(
        label, *(log(measure).alias(measure) for measure in PRODUCT_MEASURES)
    )
    log_price = when(is_finite("price"), log("price")).alias("price")
    seller_sales = (
        market.lines("product_id", "seller_id", log_price)
        .groupBy("product_id", "seller_id")
        .agg(F.count("price").alias("sales"), F.sum("price").alias("price_sum"))
    )
    product_sales = seller_sales.groupBy("product_id").agg(
        try_divide(F.sum("price_sum"), F.sum("sales")).alias("price"),
        max_by("seller_id", struct("sales", "seller_id")).alias("seller_id"),
    )
    return products.join(product_sales, "product_id", "left")


def _assign_folds(products: DataFrame) -> DataFrame:
    """Assign each product to a fold by hashing its id.

    One labeled product gets its own fold, so every fold has training data even if only two
    products are labeled.
    """
    min_labeled_id = (
        products.filter("known_category IS NOT NULL")
        .agg(F.min("product_id"))
        .first()[0]
    )
    hash_fold = pmod(xxhash64("product_id"), lit(NUM_FOLDS)).cast("int")
    fold = when(col("product_id") == min_labeled_id, NUM_FOLDS).otherwise(hash_fold)
    return products.withColumn("fold", fold)


def _aggregate_out_of_fold(
    labeled: DataFrame, keys: list[str], **sums: Column
) -> DataFrame:
    """For each fold, compute the additive aggregates ``sums`` by ``keys`` over all other folds."""
    fold_totals = labeled.groupBy("fold", *keys).agg(
        *(expr.alias(name) for name, expr in sums.items())
    )
    other_folds = array_remove(lit(list(range(NUM_FOLDS + 1))), col("fold"))
    grouped = fold_totals.withColumn("fold", explode(other_folds)).groupBy(
        "fold", *keys
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in sums))


def _fit_class_statistics(labeled: DataFrame) -> DataFrame:
    sums = {"products": F.count("*")}
    param_columns = []
    for feature in FEATURES:
        value = col(feature)
        names = [f"{feature}_{suffix}" for suffix in ("count", "sum", "squares")]
        sums.update(zip(names, (F.count(value), F.sum(value), F.sum(value * value))))
        count, total, sum_squares = map(col, names)
        mean = try_divide(total, count)
        squared_deviations = (
            sum_squares - total * mean + _PRIOR_PRODUCTS * _PRIOR_VARIANCE
        )
        variance = squared_deviations / (count + _PRIOR_PRODUCTS)
        gaussian_params = {
            "mean": mean,
            "variance": variance,
            "peak": -log(variance) / 2,
        }
        param_columns += [
            column.alias(f"{feature}_{name}")
            for name, column in gaussian_params.items()
        ]
    classes = materialize(_aggregate_out_of_fold(labeled, ["known_category"], **sums))
    market_totals = classes.groupBy("fold").agg(F.sum("products").alias("market"))
    share = (col("products") / col("market")).alias("share")
    category = col("known_category").alias("category")
    return lookup_join(classes, market_totals, "fold").select(
        "fold", category, share, *param_columns
    )


def _count_seller_categories(labeled: DataFrame) -> DataFrame:
    """Return out-of-fold product counts per fold, seller and category."""
    products = labeled.filter("seller_id IS NOT NULL").withColumnRenamed(
        "known_category", "category"
    )
    return _aggregate_out_of_fold(
        products, ["seller_id", "category"], seller_products=F.count("*")
    )


def _log_posterior() -> Column:
    prior = zeroifnull("seller_products") + _MARKET_PRIOR_WEIGHT * col("share")
    return sum(map(_log_likelihood, FEATURES), log(prior))


def _log_likelihood(feature: str) -> Column:
    """Return the Gaussian log-likelihood of ``feature``, up to a constant.

    Uses 0 if the product lacks the feature, and a three-sigma penalty if only the class lacks it.
    """
    value, mean, variance = (
        col(feature + suffix) for suffix in ("", "_mean", "_variance")
    )
    log_density = col(f"{feature}_peak") - (value - mean) * (value - mean) / (
        2 * variance
    )
    return when(value.isNull(), 0.0).otherwise(coalesce(log_density, lit(-4.5)))
