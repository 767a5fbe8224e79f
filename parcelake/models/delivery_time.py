"""Predict an order's delivery time and its probability of arriving late.

Log delivery days are modeled as a regression on distance plus additive effects for seller, state
and week of the year. Promised days and late probabilities come from the residual distribution.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    dayofyear,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    percentile,
    to_date,
    zeroifnull,
)

from parcelake.functions.delivery import DELAY, delivery_delay, is_late
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import Marketplace, state, party_zip
from parcelake.models import CUTOFF_DATE
from parcelake.models.regression import LinearFit, from_log, to_log
from parcelake.models.routes import with_distance
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import DELIVERED, ORDER_ITEMS, PROMISED, PURCHASED
from parcelake.sources.zones import ParquetZone

FACTORS = ("seller_id", "state", "week")
TARGET_ON_TIME_RATE = 0.9

# Pseudo-count of average orders that shrinks each seller, state and week effect towards 0.
_PRIOR_ORDERS = 10

# Residuals are rounded to steps of 0.1%, so their exact quantiles need only a bounded histogram.
_ERROR_DIGITS = 3
_MIN_SPREAD = 0.05


def order_features(market: Marketplace) -> DataFrame:
    """Build each order's purchase-time features, plus ``actual_days`` and the delay if delivered.

    Each order is attributed to the seller of its first line item.
    """
    first_sellers = (
        market.tables.read(ORDER_ITEMS)
        .filter("seller_id IS NOT NULL")
        .groupBy("order_id")
        .agg(min_by("seller_id", "order_item_id").alias("seller_id"))
    )
    orders = market.orders(
        to_date(PURCHASED).alias("purchase_date"),
        datediff(PROMISED, PURCHASED).alias("promised_days"),
        datediff(DELIVERED, PURCHASED).alias("actual_days"),
        delivery_delay(),
        customer=[state(), party_zip("customer")],
    )
    features = with_distance(market, orders.join(first_sellers, "order_id", "left"))
    return features.withColumn(
        "week", floor(dayofyear("purchase_date") / 7).cast("string")
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """A fitted distance regression with per-factor effects and residual quantiles.

    ``effects`` stays a DataFrame because it grows with the number of sellers.
    """

    curve: LinearFit
    effects: DataFrame
    median_error: float
    promise_error: float

    @classmethod
    def train(
        cls, orders: DataFrame, zone: ParquetZone, name: str
    ) -> "DeliveryTimeModel":
        """Fit the model on ``order_features`` of delivered orders and save it under ``name``."""
        log_days = to_log("actual_days")
        curve = LinearFit.learn(orders, _distance_terms(), log_days)
        residuals = orders.select(
            *FACTORS, (log_days - curve.predict(_distance_terms())).alias("e")
        )
        zone.replace(
            f"{name}/effects",
            residuals.unpivot("e", list(FACTORS), "factor", "level")
            .groupBy("factor", "level")
            .agg(F.sum("e").alias("error_sum"), count("*").alias("orders")),
        )
        # Use leave-one-out effects so that the residuals reflect out-of-sample error.
        loo_df = _with_effects(
            residuals, zone.read(f"{name}/effects"), own_error=col("e")
        )
        loo_residual = F.round(col("e") - col("effects"), _ERROR_DIGITS)
        quantiles = coalesce(
            percentile(loo_residual, [0.5, TARGET_ON_TIME_RATE]), lit([0.0, 0.0])
        )
        zone.replace(
            f"{name}/curve", loo_df.agg(*curve.as_columns(), quantiles.alias("errors"))
        )
        return cls.load(zone, name)

    @classmethod
    def load(cls, zone: ParquetZone, name: str) -> "DeliveryTimeModel":
        intercept, weights, quantiles = zone.read(f"{name}/curve").first()
        return cls(
            LinearFit(intercept, weights), zone.read(f"{name}/effects"), *quantiles
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``, ``promise_days`` and ``late_probability`` to order features."""
        expected_log_days = self.curve.predict(_distance_terms()) + col("effects")
        median_log_days = col("expected") + self.median_error
        # Assume logistic residuals, with the scale derived from the two stored quantiles.
        spread = max(self.promise_error - self.median_error, _MIN_SPREAD)
        scale = spread / math.log(TARGET_ON_TIME_RATE / (1 - TARGET_ON_TIME_RATE))
        margin = coalesce(
            to_log(col("promised_days") + 0.5) - median_log_days, lit(spread)
        )
        predicted_days = F.round(from_log(median_log_days), 2)
        # Delivery times are whole days, so flooring the quantile does not lower the on-time rate.
        promise_days = floor(from_log(col("expected") + self.promise_error))
        return (
            _with_effects(orders, self.effects)
            .withColumn("expected", expected_log_days)
            .select(
                *orders.columns,
                predicted_days.alias("predicted_days"),
                greatest(promise_days, ceil(predicted_days))
                .cast("int")
                .alias("promise_days"),
                F.round(1 / (1 + exp(margin / scale)), 6).alias("late_probability"),
            )
        )


def _distance_terms() -> list[Column]:
    log_distance = log1p(col("distance_km") / 500)
    return [log_distance, log_distance * log_distance]


def _with_effects(
    orders: DataFrame, effects: DataFrame, own_error: Column | None = None
) -> DataFrame:
    """Add the sum of each order's ``effects``, computed leave-one-out if ``own_error`` is given."""
    excluded_sum, excluded_count = (0, 0) if own_error is None else (own_error, 1)
    total_effect = lit(0.0)
    for factor in FACTORS:
        levels = effects.filter(col("factor") == factor).drop("factor")
        orders = lookup_join(
            orders, levels.toDF(factor, f"{factor}_sum", f"{factor}_orders"), factor
        )
        smoothed_count = col(f"{factor}_orders") - excluded_count + _PRIOR_ORDERS
        total_effect += zeroifnull(
            (col(f"{factor}_sum") - excluded_sum) / smoothed_count
        )
    return orders.withColumn("effects", total_effect)


def _train_and_score(
    spark: SparkSession, data_dir: str, name: str, cutoff: date, train_filter: Column
) -> DataFrame:
    orders = materialize(order_features(Marketplace(spark, data_dir)))
    is_before_cutoff = col("purchase_date") < cutoff
    model = DeliveryTimeModel.train(
        orders.filter(is_before_cutoff & train_filter), Lakehouse(spark).models, name
    )
    return model.score(orders.filter(~is_before_cutoff))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability, as of checkout, that an order will miss its promised date.

    Trains on the orders before ``cutoff``, saves the model, and scores orders on or after it.
    ``was_late`` is the actual outcome, if known.
    """
    scored = _train_and_score(
        spark, data_dir, "late_delivery_risk", cutoff, isnotnull(DELAY)
    )
    return scored.select("order_id", "late_probability", is_late().alias("was_late"))


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each order's median delivery days and the days to promise for a 90% on-time rate.

    Trains on the orders before ``cutoff``, saves the model, and scores orders on or after it.
    ``actual_days`` is the actual outcome, if known.
    """
    scored = _train_and_score(
        spark, data_dir, "delivery_days", cutoff, col("actual_days") >= 0
    )
    return scored.select("order_id", "predicted_days", "promise_days", "actual_days")
