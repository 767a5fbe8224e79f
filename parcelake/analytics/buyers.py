"""Buyer activity, segmentation and retention. One buyer can map to multiple customer ids."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from parcelake.functions.dates import month_number, truncate_to_month
from parcelake.functions.delivery import DELAY, delivery_delay, is_late
from parcelake.functions.money import cents_to_decimal
from parcelake.marketplace import (
    BUYER_KEY,
    Marketplace,
    freight_cents,
    price_cents,
    state,
)
from parcelake.operators.quantiles import cumulative_counts
from parcelake.scratch import materialize
from parcelake.sources.datasets import PURCHASED

RFM_SCORES = 5

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def buyer_activity(market: Marketplace, line_cents: Column) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``cents`` per buyer.

    Recency is relative to the latest purchase date across all buyers.
    """
    buyers = materialize(
        market.with_order_value(market.buyer_orders(), line_cents)
        .groupBy(BUYER_KEY)
        .agg(
            F.max(unix_date(to_date(PURCHASED))).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("value_cents").alias("cents"),
        )
    )
    reference_day = lit(buyers.agg(F.max("last_day")).first()[0]).cast("int")
    recency = (reference_day - col("last_day")).alias("recency_days")
    return buyers.select(BUYER_KEY, recency, "order_count", "cents")


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for buyer targeting.

    Spend includes freight. A score increases by one for each 20% of buyers who rank strictly
    lower. The twelve quintile thresholds are computed exactly and then applied as literals, so
    scoring needs no join.
    """
    buyers = buyer_activity(
        Marketplace(spark, data_dir), price_cents() + freight_cents()
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("cents"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    rows_below = col("running_rows") - col("rows")
    total_rows = col("total_rows")
    threshold_exprs = (
        F.min(when(rows_below * RFM_SCORES >= total_rows * quintile, col("merit")))
        for quintile in range(1, RFM_SCORES)
    )
    per_score = cumulative_counts(metric_values, ["score"], "merit").groupBy("score")
    thresholds = dict(per_score.agg(array_compact(array(*threshold_exprs))).collect())

    def compute_score(name: str) -> Column:
        threshold_flags = (
            (metrics[name] >= threshold).cast("int")
            for threshold in thresholds.get(name, ())
        )
        return sum(threshold_flags, lit(1)).alias(name)

    spend = cents_to_decimal("cents").alias("spend")
    return buyers.select(
        BUYER_KEY, "recency_days", "order_count", spend, *map(compute_score, metrics)
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention by first-order month and number of months since.

    Months in which a cohort placed no orders are omitted.
    """
    orders = Marketplace(spark, data_dir).buyer_orders()
    # collect_set is bounded to one entry per calendar month, regardless of a buyer's order count.
    buyer_months = orders.groupBy(BUYER_KEY).agg(
        collect_set(truncate_to_month(PURCHASED)).alias("months")
    )
    activity = buyer_months.select(
        array_min("months").alias("cohort_month"), explode("months")
    )
    months_since = (month_number("col") - month_number("cohort_month")).alias(
        "months_since"
    )
    active_counts = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_buyers")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohorts = active_counts.withColumn(
        "cohort_size", first("active_buyers").over(cohort_window)
    )
    return cohorts.withColumn("retention", col("active_buyers") / col("cohort_size"))


def late_delivery_repurchase(
    spark: SparkSession, data_dir: str, within_days: int = 180
) -> DataFrame:
    """Compare repurchase rates after late and on-time first deliveries.

    Buyers are grouped by first-order month and delivery outcome: 'late', 'on_time' or 'unknown'.
    A buyer counts as returned if they ordered again on a later date within ``within_days`` days.
    """
    orders = Marketplace(spark, data_dir).buyer_orders(delivery_delay())
    # Pre-aggregate to one row per buyer and day to bound the window partition size.
    purchase_days = orders.groupBy(BUYER_KEY, to_date(PURCHASED).alias("day")).agg(
        min_by(DELAY, struct(PURCHASED, "order_id")).alias(DELAY)
    )
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("day")
    first_purchases = purchase_days.select(
        "*",
        row_number().over(buyer_window).alias("day_no"),
        datediff(lead("day").over(buyer_window), "day").alias("days_to_next"),
    ).filter("day_no = 1")
    first_delivery = (
        when(is_late(), "late").when(~is_late(), "on_time").otherwise("unknown")
    )
    returned_count = count_if(col("days_to_next") <= within_days)
    return first_purchases.groupBy(
        truncate_to_month("day").alias("cohort_month"),
        first_delivery.alias("first_delivery"),
    ).agg(
        count("*").alias("buyer_count"),
        returned_count.alias("returned_count"),
        (returned_count / count("*")).alias("returned_share"),
    )


def approx_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by state, month, both and overall in one HyperLogLog pass.

    ``grain`` identifies each row's grouping dimensions. Subtotals merge the state-month sketches,
    so a buyer who appears in several groups is counted once.
    """
    orders = Marketplace(spark, data_dir).buyer_orders(customer=[state()])
    # Hash the ids first: the sketch skips empty strings, which are valid buyer ids.
    sketches = orders.groupBy(
        "state", truncate_to_month(PURCHASED).alias("purchase_month")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg(xxhash64(BUYER_KEY), SKETCH_LG_CONFIG_K).alias("buyers"),
    )
    grain = lit(["state_month", "state", "month", "all"])[grouping_id().cast("int")]
    cube = sketches.cube("state", "purchase_month").agg(
        grain.alias("grain"),
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )
    return cube.select(
        "grain", "state", "purchase_month", "order_count", "buyer_estimate"
    )
