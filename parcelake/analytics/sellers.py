"""Seller and shipping lane performance metrics.

Lines are pre-aggregated per order, so each order counts once regardless of its line count. This
also limits skew: a large seller's lines stay distributed across tasks until they are reduced to
small partial aggregates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    to_date,
    unix_date,
)

from parcelake.functions.dates import hours_between
from parcelake.functions.delivery import DELAY, delivery_delay, is_late, late_share
from parcelake.functions.money import cents_to_decimal
from parcelake.marketplace import Marketplace, freight_cents, price_cents
from parcelake.operators.joins import lookup_join
from parcelake.sources.datasets import DELIVERED, HANDED_OVER, ORDER_ITEMS, PURCHASED

# The quantile sketch's rank error is at most 1 / QUANTILE_ACCURACY of a lane's order count.
QUANTILE_ACCURACY = 2000


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and reliability metrics per seller for eligibility reviews.

    One row per known seller, with zeros for sellers without sales. A late order counts against each
    of its sellers. Lines handed to the carrier after their shipping deadline are also counted.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines("seller_id", "shipping_limit_date", price_cents())
    shipments = (
        lookup_join(lines, market.orders(HANDED_OVER, delivery_delay()), "order_id")
        .groupBy("seller_id", "order_id", DELAY)
        .agg(
            count("*").alias("lines"),
            F.sum("price_cents").alias("price_cents"),
            count_if(col(HANDED_OVER) > col("shipping_limit_date")).alias("missed"),
        )
    )
    metrics = shipments.groupBy("seller_id").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("order_count"),
        cents_to_decimal(F.sum("price_cents")).alias("revenue"),
        count(DELAY).alias("measured_orders"),
        count_if(is_late()).alias("late_orders"),
        late_share(),
        F.sum("missed").alias("missed_limit_lines"),
    )
    zero_fill_cols = [column for column in metrics.columns if column != "late_share"]
    return market.sellers().join(metrics, "seller_id", "left").fillna(0, zero_fill_cols)


def seller_rolling_late_rate(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each seller's rolling late rate, which shows declines earlier than the overall rate.

    One row per seller and delivery date with a known delay. The window covers ``days`` calendar
    days, up to and including that date.
    """
    market = Marketplace(spark, data_dir)
    shipments = (
        market.tables.read(ORDER_ITEMS)
        .select("order_id", "seller_id")
        .dropna()
        .distinct()
    )
    orders = market.orders(to_date(DELIVERED).alias("delivery_date"), delivery_delay())
    # Pre-aggregate so the window processes one row per day, regardless of a seller's order volume.
    daily_counts = (
        lookup_join(shipments, orders.filter(isnotnull(DELAY)), "order_id", "inner")
        .groupBy("seller_id", "delivery_date")
        .agg(count("*").alias("day_orders"), count_if(is_late()).alias("day_late"))
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling_counts = daily_counts.select(
        "seller_id",
        "delivery_date",
        "day_orders",
        F.sum("day_orders").over(rolling_window).alias("window_orders"),
        F.sum("day_late").over(rolling_window).alias("window_late"),
    )
    return rolling_counts.withColumn(
        "late_share", col("window_late") / col("window_orders")
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller concentration per category, among sellers with positive revenue in it.

    ``concentration`` is the Herfindahl index, the sum of squared shares: 1 for a single seller.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines("product_id", "seller_id", price_cents()).filter(
        "seller_id IS NOT NULL"
    )
    revenue = F.sum("price_cents").alias("price_cents")
    sales = market.with_category(lines.groupBy("product_id", "seller_id").agg(revenue))
    sellers = (
        sales.groupBy("category_name", "seller_id")
        .agg(revenue)
        .filter("price_cents > 0")
    )
    seller_cents = col("price_cents").cast("double")
    return sellers.groupBy("category_name").agg(
        count("*").alias("seller_count"),
        cents_to_decimal(F.sum("price_cents")).alias("revenue"),
        (F.max(seller_cents) / F.sum(seller_cents)).alias("top_seller_share"),
        (F.sum(seller_cents * seller_cents) / F.sum(seller_cents) ** 2).alias(
            "concentration"
        ),
    )


def shipping_lane_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, freight and delivery delays per lane (seller state to customer state).

    Unknown states are null, so every line is assigned to a lane.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines("seller_id", freight_cents())
    shipments = (
        lookup_join(lines, market.sellers("seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(count("*").alias("lines"), F.sum("freight_cents").alias("freight_cents"))
    )
    orders = market.orders(delivery_delay(), customer=["customer_state"])
    return (
        lookup_join(shipments, orders, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("lines").alias("line_count"),
            cents_to_decimal(F.sum("freight_cents")).alias("freight"),
            count("*").alias("order_count"),
            count_if(is_late()).alias("late_orders"),
            avg(DELAY).alias("mean_delay_days"),
        )
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery times, in hours, for each shipping lane.

    The quantiles come from mergeable sketches and are always durations observed in the lane.
    ``order_count`` is exact.
    """
    market = Marketplace(spark, data_dir)
    lines = lookup_join(
        market.tables.read(ORDER_ITEMS), market.sellers("seller_state"), "seller_id"
    )
    shipments = lines.select("order_id", "seller_state").distinct()
    hours = hours_between(PURCHASED, DELIVERED).alias("hours")
    orders = market.orders(hours, customer=["customer_state"]).filter("hours >= 0")
    probabilities = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    quantiles = percentile_approx(
        "hours", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(shipments, orders, "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
