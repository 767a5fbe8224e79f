"""Test recommendation shuffle volume and consistency across join strategies."""

import random

import pytest

from parcelake.models import recommendations
from tests.support import assert_same_rows, sorted_rows, measure_shuffle

BUYERS = 1000


@pytest.fixture
def owned(spark):
    rng = random.Random(1)
    baskets = enumerate(rng.sample(range(200), 3) for _ in range(BUYERS))
    rows = [(buyer, f"p{n}", f"c{n % 8}") for buyer, basket in baskets for n in basket]
    return spark.createDataFrame(
        rows, ["customer_unique_id", "product_id", "category_name"]
    )


def test_candidates_for_typical_buyers_are_not_shuffled(spark, owned):
    shuffle_metrics = measure_shuffle(
        spark, lambda: recommendations.recommend(owned, 10)
    )
    assert shuffle_metrics["rows"] < 25 * BUYERS


@pytest.mark.parametrize("bound", ["FEW_PURCHASES", "_BROADCAST_PLACES"])
def test_join_and_broadcast_strategies_return_same_rows(
    spark, owned, monkeypatch, bound
):
    expected = sorted_rows(recommendations.recommend(owned, 10))
    monkeypatch.setattr(recommendations, bound, 0)
    assert_same_rows(recommendations.recommend(owned, 10), expected)
