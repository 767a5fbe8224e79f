"""Test that surrogate key lookups drop natural keys early to reduce shuffle size."""

from parcelake.plans.surrogate_keys import star_surrogate_keys
from tests.support import measure_shuffle, write_exports


def test_resolved_natural_keys_are_dropped_before_later_shuffles(spark, tmp_path):
    id_bytes = 1000
    customer, product, seller = (letter * id_bytes for letter in "cps")
    items = [("o1", item_id, product, seller) for item_id in range(500)]
    dimensions = {
        "customers": [(customer,)],
        "products": [(product,)],
        "sellers": [(seller,)],
    }
    data_dir = write_exports(
        tmp_path, orders=[("o1", customer)], order_items=items, **dimensions
    )
    for name in dimensions:
        (tmp_path / f"prior_{name}.parquet").symlink_to(
            tmp_path / f"raw_{name}.parquet"
        )
    shuffle_metrics = measure_shuffle(
        spark, lambda: star_surrogate_keys(spark, data_dir)
    )
    assert shuffle_metrics["bytes"] < 4 * id_bytes * len(items)
