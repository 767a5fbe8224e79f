"""Reports on delivery delays, fulfillment stage durations and open orders."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from parcelake.functions.dates import hours_between, truncate_to_month
from parcelake.functions.delivery import (
    DELAY,
    delay_counts,
    delivery_delay,
    is_late,
    late_share,
    status_not_in,
)
from parcelake.functions.money import cents_to_decimal
from parcelake.marketplace import Marketplace, price_cents, state
from parcelake.operators.calendars import fill_calendar
from parcelake.operators.joins import lookup_join
from parcelake.operators.quantiles import MEDIAN, summarize
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    ABANDONED_STATUSES,
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    MILESTONES,
    ORDER_ITEMS,
    ORDERS,
    PROMISED,
    PURCHASED,
)

STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
    "total": (PURCHASED, DELIVERED),
}


def delivery_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return a deterministic preview of the delay calculation for the smallest order ids.

    A per-partition top-N avoids shuffling the orders. The scan is repeated only if duplicate rows
    leave too few distinct ids.
    """
    raw_orders = Marketplace(spark, data_dir).tables.read(ORDERS)
    orders = raw_orders.select("order_id", DELIVERED, PROMISED)
    order_id, ids = col("order_id"), []
    while len(ids) < num_rows:
        remaining = orders.filter(order_id > ids[-1]) if ids else orders
        batch = remaining.select(order_id).orderBy(order_id).take(20 * num_rows)
        if not batch:
            break
        ids += dict.fromkeys(row.order_id for row in batch)
    preview = orders.filter(order_id.isin(ids[:num_rows])).distinct()
    return preview.orderBy(order_id).limit(num_rows).select("*", delivery_delay())


def monthly_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery delays by purchase month.

    ``measured_count`` counts orders with a known delay. Early deliveries lower the mean, and
    orders without a purchase timestamp are grouped under a null month.
    """
    month = truncate_to_month(PURCHASED).alias("purchase_month")
    orders = Marketplace(spark, data_dir).orders(month, delivery_delay())
    return orders.groupBy("purchase_month").agg(
        *delay_counts(), avg(DELAY).alias("mean_delay_days")
    )


def delay_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery delays by customer state.

    State values are not normalized, and unknown customers are grouped under a null state. The late
    share, mean and maximum cover only orders with a known delay.
    """
    orders = Marketplace(spark, data_dir).orders(delivery_delay(), customer=[state()])
    return orders.groupBy("state").agg(
        *delay_counts(),
        late_share(),
        avg(DELAY).alias("mean_delay_days"),
        F.max(DELAY).alias("max_delay_days"),
    )


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a delivery delay histogram per state, for sizing the buffer on promised dates.

    ``cumulative_share`` is the fraction of the state's measured orders with a delay less than or
    equal to that row's delay.
    """
    orders = Marketplace(spark, data_dir).orders(delivery_delay(), customer=[state()])
    # Pre-aggregate to one row per state and delay value to bound the window partition size.
    measured_orders = orders.filter(isnotnull(DELAY))
    histogram = measured_orders.groupBy("state", DELAY).agg(
        count("*").alias("order_count")
    )
    cumulative_window = Window.partitionBy("state").orderBy(DELAY)
    state_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_total = F.sum("order_count").over(state_window)
    return histogram.select(
        "*",
        (col("order_count") / state_total).alias("share"),
        (F.sum("order_count").over(cumulative_window) / state_total).alias(
            "cumulative_share"
        ),
    )


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, seller handling, transit and total durations by state.

    Returns one row per state and stage in ``STAGES``, excluding null and negative durations.
    Percentiles are exact and discrete (not interpolated).
    """
    duration_cols = (
        hours_between(*bounds).alias(stage) for stage, bounds in STAGES.items()
    )
    orders = (
        Marketplace(spark, data_dir)
        .orders(*duration_cols, customer=[state()])
        .drop("order_id")
    )
    durations = materialize(orders).unpivot("state", list(STAGES), "stage", "hours")
    quantiles = {"median_hours": MEDIAN, "p90_hours": Fraction(9, 10)}
    summary = summarize(
        durations.filter("hours >= 0"), ["state", "stage"], "hours", quantiles
    )
    return summary.withColumnsRenamed({"count": "order_count", "mean": "mean_hours"})


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late orders and total days late by purchase month and cause.

    The cause is 'seller' if the handover missed the order's earliest shipping deadline by at least
    the delivery delay, 'carrier' if it happened on or before the deadline date, 'both' if it fell
    in between, and 'unknown' otherwise.
    """
    market = Marketplace(spark, data_dir)
    month = truncate_to_month(PURCHASED).alias("purchase_month")
    late_orders = market.orders(month, HANDED_OVER, delivery_delay()).filter(is_late())
    lines = market.tables.read(ORDER_ITEMS)
    shipping_deadlines = lines.groupBy("order_id").agg(
        F.min("shipping_limit_date").alias("limit")
    )
    handover_delay = datediff(HANDED_OVER, "limit")
    cause = (
        when(handover_delay >= col(DELAY), "seller")
        .when(handover_delay > 0, "both")
        .when(handover_delay <= 0, "carrier")
        .otherwise("unknown")
    )
    return (
        late_orders.join(shipping_deadlines, "order_id", "left")
        .groupBy("purchase_month", cause.alias("cause"))
        .agg(count("*").alias("late_orders"), F.sum(DELAY).alias("days_late"))
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reached each milestone by purchase month, to show funnel drop-off.

    A later milestone implies all earlier ones, even if their timestamps are null.
    """
    stage_milestones = {
        "approved": MILESTONES[1:],
        "shipped": MILESTONES[2:],
        "delivered": MILESTONES[3:],
    }
    orders = Marketplace(spark, data_dir).orders(
        truncate_to_month(PURCHASED).alias("purchase_month"),
        *(
            coalesce(*milestones).isNotNull().alias(stage)
            for stage, milestones in stage_milestones.items()
        ),
        col("order_status").isin(*ABANDONED_STATUSES).alias("abandoned"),
    )
    counts = (
        count_if(stage).alias(f"{stage}_count")
        for stage in (*stage_milestones, "abandoned")
    )
    return orders.groupBy("purchase_month").agg(
        count("*").alias("order_count"), *counts
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders per state at the end of each day, including days with no activity.

    Excludes abandoned orders and orders delivered before their purchase date. The backlog is the
    running sum of orders opened minus orders closed each day.
    """
    orders = Marketplace(spark, data_dir).orders(
        to_date(PURCHASED).alias("opened"),
        to_date(DELIVERED).alias("closed"),
        status_not_in(ABANDONED_STATUSES).alias("is_live"),
        customer=[state()],
    )
    valid_orders = orders.filter("is_live AND opened <= coalesce(closed, opened)")
    events = ["opened", "closed"]
    daily_counts = materialize(
        valid_orders.unpivot("state", events, "event", "calendar_date")
        .groupBy("state", "calendar_date")
        .agg(*(count_if(col("event") == event).alias(event) for event in events))
    )
    filled_counts = fill_calendar(
        daily_counts,
        "state",
        "calendar_date",
        "1 day",
        daily_counts.filter("opened > 0"),
    )
    cumulative_window = Window.partitionBy("state").orderBy("calendar_date")
    return filled_counts.withColumn(
        "open_orders", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def overdue_orders(
    spark: SparkSession, data_dir: str, reporting_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Return undelivered orders with a promised date before ``reporting_date``.

    Their delay is still null, so the delay reports miss them. Abandoned orders are excluded, and
    ``goods_value`` is the sum of each order's line prices.
    """
    market = Marketplace(spark, data_dir)
    days_overdue = datediff(lit(reporting_date), PROMISED).alias("days_overdue")
    overdue = market.orders(
        "customer_id", "order_status", DELIVERED, days_overdue
    ).filter(
        isnull(DELIVERED)
        & (col("days_overdue") > 0)
        & status_not_in(ABANDONED_STATUSES)
    )
    overdue_with_value = market.with_order_value(overdue, price_cents(), few=True)
    goods_value = cents_to_decimal("value_cents").alias("goods_value")
    return lookup_join(
        overdue_with_value, market.customers(state()), "customer_id"
    ).select("order_id", "order_status", "days_overdue", "state", goods_value)
