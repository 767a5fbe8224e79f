"""Revenue by order, product, category and month."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    lag,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
    year,
)

from parcelake.functions.dates import truncate_to_month
from parcelake.functions.delivery import DELAY, delivery_delay
from parcelake.functions.money import cents_to_decimal
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import (
    BUYER_KEY,
    Marketplace,
    freight_cents,
    price_cents,
    state,
)
from parcelake.operators.calendars import fill_calendar
from parcelake.operators.joins import lookup_join
from parcelake.operators.ordered import scan_in_order
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PURCHASED,
    SELLERS,
)

# Cumulative revenue share thresholds. A product is assigned to the first class whose threshold
# exceeds the combined share of all higher-ranked products.
ABC_LIMITS = {"A": Fraction(80, 100), "B": Fraction(95, 100), "C": Fraction(1)}


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, freight and the freight-to-revenue ratio per category.

    Lines with unknown products use the default category, so the rows sum to total revenue.
    """
    market = Marketplace(spark, data_dir)
    lines = market.with_category(
        market.lines("product_id", price_cents(), freight_cents())
    )
    revenue = F.sum("price_cents")
    freight = F.sum("freight_cents")
    return lines.groupBy("category_name").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
        cents_to_decimal(revenue).alias("revenue"),
        cents_to_decimal(freight).alias("freight"),
        try_divide(freight, revenue).alias("freight_ratio"),
    )


def star_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized ``order_lines_wide`` gold table for reporting tools that cannot join.

    One row per order line, with its order, customer, category and seller attributes. Columns from
    unmatched lookups are null.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines("product_id", "seller_id", "price", "freight_value")
    customer_cols = [BUYER_KEY, "customer_city", "customer_state"]
    seller_cols = ["seller_city", "seller_state", "seller_lat", "seller_lng"]
    purchase_date = to_date(PURCHASED).alias("purchase_date")
    orders = market.orders(
        "order_status", purchase_date, delivery_delay(), customer=customer_cols
    )
    sellers = star.seller_dimension(
        market.tables.read(SELLERS).distinct(), market.tables.read(GEOLOCATION)
    )
    # Join the narrowest tables first to avoid shuffling the widest rows.
    wide = lookup_join(
        lookup_join(market.with_category(lines), sellers, "seller_id"),
        orders,
        "order_id",
    )
    order_cols = ["order_status", "purchase_date", DELAY, *customer_cols]
    gold = Lakehouse(spark).gold
    gold.replace(
        "order_lines_wide",
        wide.select(*lines.columns, *order_cols, "category_name", *seller_cols),
    )
    return gold.read("order_lines_wide")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size and value for each known order; orders without lines get zeros."""
    market = Marketplace(spark, data_dir)
    lines = market.lines("product_id", "seller_id", price_cents(), freight_cents())
    goods = F.sum("price_cents")
    freight = F.sum("freight_cents")
    baskets = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("seller_id").alias("seller_count"),
        cents_to_decimal(goods).alias("goods_value"),
        cents_to_decimal(freight).alias("freight"),
        cents_to_decimal(goods + freight).alias("total_value"),
    )
    # Both sides are grouped by the join key, so the join needs no extra shuffle.
    purchase_date = F.min(to_date(PURCHASED)).alias("purchase_date")
    orders = market.tables.read(ORDERS).groupBy("order_id").agg(purchase_date)
    return orders.join(baskets, "order_id", "left").fillna(0)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, customer state and category for dashboards.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (month = 4, state = 2, category = 1)
    that distinguishes subtotals from null values. An order has one month and one state, so order
    counts are additive across both; only the category rollup needs a per-order subtotal.
    """
    market = Marketplace(spark, data_dir)
    lines = market.with_category(
        market.lines("product_id", price_cents(), freight_cents())
    )
    amount_sums = [F.sum(name).alias(name) for name in ("price_cents", "freight_cents")]
    group_keys = ["order_id", "category_name"]
    per_order = lines.groupingSets([group_keys, ["order_id"]], *group_keys).agg(
        count("*").alias("lines"), *amount_sums
    )
    orders = market.orders(
        truncate_to_month(PURCHASED).alias("purchase_month"), customer=[state()]
    )
    dimensions = ["purchase_month", "state", "category_name"]
    cells = (
        lookup_join(per_order, orders, "order_id")
        .groupBy(*dimensions)
        .agg(count("*").alias("orders"), F.sum("lines").alias("lines"), *amount_sums)
    )
    grouping_sets = (["purchase_month", "state"], ["purchase_month"], ["state"], [])
    cube = cells.groupingSets(
        [[*cols, "category_name"] for cols in grouping_sets], *dimensions
    ).agg(
        grouping_id().alias("summed_over"),
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        cents_to_decimal(F.sum("price_cents")).alias("revenue"),
        cents_to_decimal(F.sum("freight_cents")).alias("freight"),
    )
    rollup_level = col("summed_over").cast("int") + isnull("category_name").cast("int")
    return cube.select(rollup_level.alias("rollup_level"), "*").drop("summed_over")


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue, and MoM and YoY growth per category.

    Every category has a row for every month, with 0 for months without sales. Growth is null when
    the comparison month has zero revenue or precedes the first month.
    """
    market = Marketplace(spark, data_dir)
    lines = market.with_category(market.lines("product_id", price_cents()))
    orders = market.orders(
        truncate_to_month(PURCHASED).alias("purchase_month")
    ).dropna()
    monthly = materialize(
        lookup_join(lines, orders, "order_id", "inner")
        .groupBy("category_name", "purchase_month")
        .agg(F.sum("price_cents").alias("cents"))
    )
    month_window = Window.partitionBy("category_name").orderBy("purchase_month")
    ytd_window = month_window.partitionBy("category_name", year("purchase_month"))

    def growth_rate(lag_months: int) -> Column:
        prior_cents = lag("cents", lag_months).over(month_window)
        return try_divide(col("cents") - prior_cents, prior_cents)

    return fill_calendar(
        monthly, "category_name", "purchase_month", "1 month", monthly
    ).select(
        "category_name",
        "purchase_month",
        cents_to_decimal("cents").alias("revenue"),
        cents_to_decimal(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
    )


def _aggregate_product_sales(market: Marketplace) -> DataFrame:
    lines = market.lines("product_id", price_cents()).filter("product_id IS NOT NULL")
    return lines.groupBy("product_id").agg(
        F.sum("price_cents").alias("cents"), count("*").alias("line_count")
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each category's ``top`` products by revenue, with their share of category revenue.

    Ties are broken by ascending product id, so positions are unique.
    """
    market = Marketplace(spark, data_dir)
    products = materialize(market.with_category(_aggregate_product_sales(market)))
    category_totals = products.groupBy("category_name").agg(
        F.sum("cents").alias("category_cents")
    )
    # With row_number as the only window function, each task applies the limit before the shuffle.
    rank_window = Window.partitionBy("category_name").orderBy(
        desc("cents"), "product_id"
    )
    ranked = products.withColumn("position", row_number().over(rank_window))
    return (
        ranked.filter(col("position") <= top)
        .join(category_totals, "category_name")
        .select(
            "category_name",
            "position",
            "product_id",
            cents_to_decimal("cents").alias("revenue"),
            "line_count",
            try_divide("cents", "category_cents").alias("category_share"),
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC (Pareto) classes by cumulative revenue share.

    One row per product with positive revenue, ranked by descending revenue and then by id, and
    classified using ``ABC_LIMITS``.
    """
    products = _aggregate_product_sales(Marketplace(spark, data_dir)).filter(
        "cents > 0"
    )
    products = products.withColumns({"descending": -col("cents"), "products": lit(1)})
    ranked = scan_in_order(
        products, [], ["descending", "product_id"], sums=["cents", "products"]
    )
    preceding_cents = col("running_cents") - col("cents")
    total_cents = col("total_cents")
    class_cases = (
        when(preceding_cents * limit.denominator < total_cents * limit.numerator, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        cents_to_decimal("cents").alias("revenue"),
        col("running_products").alias("position"),
        (col("running_cents") / total_cents).alias("cumulative_share"),
        coalesce(*class_cases).alias("abc_class"),
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: Fraction = Fraction(5, 10_000)
) -> DataFrame:
    """Find the sellers and products that account for at least ``min_share`` of order line rows.

    The estimates are exact counts: partial aggregation mitigates skew from hot keys and, unlike a
    frequency sketch, does not require merging all summaries in a single task.
    """
    lines = Marketplace(spark, data_dir).tables.read(ORDER_ITEMS)
    min_count = math.ceil(lines.count() * min_share)
    ids = lines.select("seller_id", "product_id").toDF("seller", "product")
    return (
        ids.unpivot([], ids.columns, "kind", "entity_id")
        .filter("entity_id IS NOT NULL")
        .groupBy("kind", "entity_id")
        .agg(count("*").alias("line_estimate"))
        .filter(col("line_estimate") >= min_count)
    )
