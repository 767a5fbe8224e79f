"""Top-down forecast of weekly demand per category.

A single category's weekly sales are too noisy to show a trend, so trend and seasonality are fitted
on the market total, which is then allocated by each category's share of recent sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    zeroifnull,
)

from parcelake.marketplace import Marketplace
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import PURCHASED

WEEKS_PER_YEAR = 52
TREND_HALF_LIFE_WEEKS = 2 * WEEKS_PER_YEAR
SHARE_HALF_LIFE_WEEKS = 26

# Lower bound on the exponential decay weight of older sales.
_MIN_WEIGHT = 1 / 16

# Last year's peak or dip is seasonal if it exceeds this many median absolute deviations from trend.
_SEASON_THRESHOLD = 6


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 2), weeks: int = 8
) -> DataFrame:
    """Forecast units per category over the next ``weeks``, for inventory and carrier planning.

    The forecast uses only sales before ``cutoff``. ``actual_units`` holds the observed sales.
    """
    market = Marketplace(spark, data_dir)
    week = floor(datediff(PURCHASED, lit(cutoff)) / 7).cast("int").alias("week")
    orders = market.orders(week).filter(col("week") < weeks)
    lines = lookup_join(
        market.with_category(market.lines("product_id")), orders, "order_id", "inner"
    )
    sales = materialize(
        lines.groupBy("category_name", "week").agg(count("*").alias("units"))
    )

    decay = greatest(2 ** (col("week") / SHARE_HALF_LIFE_WEEKS), lit(_MIN_WEIGHT))
    history = sales.filter("week < 0").withColumn("weight", col("units") * decay)
    weekly_totals = history.groupBy("week").sum("units", "weight").collect()
    market_forecast = forecast_market(
        {week: units for week, units, _ in weekly_totals}, weeks
    )
    total_weight = sum(sorted(weight for *_, weight in weekly_totals))
    shares = history.groupBy("category_name").agg(
        (F.sum("weight") / total_weight).alias("share")
    )
    return (
        shares.select(
            "*", posexplode(lit(market_forecast)).alias("week", "market_units")
        )
        .join(sales, ["category_name", "week"], "left")
        .select(
            "category_name",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            F.round(col("share") * col("market_units"), 3).alias("forecast_units"),
            zeroifnull("units").alias("actual_units"),
        )
    )


def forecast_market(units_by_week: dict[int, int], weeks: int) -> list[float]:
    """Forecast total units for weeks 0, 1, ... from the history in weeks -1, -2, ...

    The trend is fitted to all weeks with sales by Theil's method: each week of the older half is
    paired with one of the newer half, and the weighted median slope is taken. This is robust to
    outliers such as sales spikes and erroneous dates.
    """
    if not units_by_week:
        return [0.0] * weeks
    past_weeks, units = np.array(sorted(units_by_week.items())).T
    weights = np.maximum(2 ** (past_weeks / TREND_HALF_LIFE_WEEKS), _MIN_WEIGHT)
    slope = 0.0
    if half := len(past_weeks) // 2:
        slopes = (units[half:] - units[:-half]) / (
            past_weeks[half:] - past_weeks[:-half]
        )
        slope = _weighted_median(slopes, weights[half:])
    level = _weighted_median(units - slope * past_weeks, weights)

    ratios = units / np.maximum(level + slope * past_weeks, 1)
    is_seasonal = abs(ratios - 1) > _SEASON_THRESHOLD * np.median(abs(ratios - 1))
    # The first week on record may be incomplete, so exclude it from the seasonal factors.
    is_seasonal[0] = False
    seasonal_factors = dict(
        zip(past_weeks[is_seasonal] + WEEKS_PER_YEAR, ratios[is_seasonal])
    )
    return [
        float(max(level + slope * week, 0) * seasonal_factors.get(week, 1))
        for week in range(weeks)
    ]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
