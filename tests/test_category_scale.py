"""Tests for category imputation: shuffle volume and parity of the small- and large-model paths."""

import random

from parcelake.models import categories
from tests.support import assert_same_rows, sorted_rows, measure_shuffle, write_exports


def test_products_are_not_shuffled_per_candidate_category(spark, tmp_path):
    rng = random.Random(1)
    products = [
        (f"p{i}", f"c{i % 40}", *rng.choices(range(1, 999), k=7)) for i in range(2000)
    ]
    data_dir = write_exports(tmp_path, products=products)
    shuffle_metrics = measure_shuffle(
        spark, lambda: categories.category_imputation(spark, data_dir)
    )
    assert shuffle_metrics["rows"] < 15 * len(products)


def test_model_search_matches_exhaustive_scoring(
    spark, medium_dir, monkeypatch, scalable_plans
):
    expected = sorted_rows(categories.category_imputation(spark, medium_dir))
    monkeypatch.setattr(categories, "BROADCAST_CATEGORIES", 0)
    assert_same_rows(categories.category_imputation(spark, medium_dir), expected)
