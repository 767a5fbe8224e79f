"""Log-linear regression for targets that vary multiplicatively, such as durations and prices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
)

# Minimal L2 penalty to keep the normal equations solvable with constant or collinear features.
_RIDGE = 1e-5

# Cap on log-scale predictions, so that extreme inputs still give an amount that fits in 32 bits.
_LOG_CEILING = 20.0


def to_log(amount: Column | str) -> Column:
    """Return ln(1 + amount), clamping negative amounts to 0 and preserving nulls."""
    return when(isnotnull(amount), log1p(greatest(amount, lit(0.0))))


def from_log(log_amount: Column) -> Column:
    """Invert ``to_log``. The result is always finite and non-negative."""
    return expm1(least(greatest(log_amount, lit(0.0)), lit(_LOG_CEILING)))


@dataclass(frozen=True)
class LinearFit:
    """Single-pass least squares. Null features are imputed as 0 with a missing-value indicator."""

    intercept: float
    weights: list[float]

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[Column], label: Column
    ) -> "LinearFit":
        """Fit the model. Empty input gives a model that always predicts 0."""
        terms = _impute_with_indicators(features)
        if df.isEmpty():
            return cls(0.0, [0.0] * len(terms))
        train_df = df.select(array_to_vector(array(*terms)), label).toDF(
            "features", "label"
        )
        model = LinearRegression(solver="normal", regParam=_RIDGE).fit(train_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def predict(self, features: Sequence[Column]) -> Column:
        weighted = (
            term * weight
            for term, weight in zip(_impute_with_indicators(features), self.weights)
        )
        return sum(weighted, lit(self.intercept))

    def as_columns(self) -> list[Column]:
        return [
            lit(self.intercept).alias("intercept"),
            lit(self.weights).alias("weights"),
        ]


def _impute_with_indicators(features: Sequence[Column]) -> list[Column]:
    imputed = [coalesce(feature, lit(0.0)) for feature in features]
    return imputed + [feature.isNull().cast("double") for feature in features]
