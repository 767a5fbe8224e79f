"""Test reconciliation and surrogate key jobs across successive exports."""

import pytest

from parcelake.lakehouse import Lakehouse
from parcelake.plans import reconciliation, surrogate_keys
from parcelake.plans.refresh import refresh
from parcelake.sources.datasets import EXPORTS, PRODUCTS
from parcelake.sources.deliveries import ParquetDelivery, PriorDelivery
from tests.support import assert_same_rows, write_exports, write_rows

NAN = float("nan")
UNCHANGED_PRODUCTS = [(f"p{i}", "toys") for i in range(2, 10)]
PRIOR = {
    "orders": [("o1", "c2", "created")],
    "order_items": [
        ("o1", 1, "p0", "s1", None, NAN, 1.0),
        ("o1", 2, "p1", None, None, 2.0, 1.0),
    ],
    "customers": [("c2", "b", 1, "")],
    "products": [("p0", "toys"), ("p1", None), *UNCHANGED_PRODUCTS],
    "sellers": [("s1", 1), ("s2", 1)],
}
CURRENT = {
    "orders": [("o1", "c1", "shipped")],
    "order_items": [
        *PRIOR["order_items"],
        PRIOR["order_items"][1],
        ("o9", 1, "a", "s9"),
    ],
    "customers": [("c1", "b"), ("c2", "b", 1, None)],
    "products": [("a", "toys"), ("B", "toys"), ("p1", "outros"), *UNCHANGED_PRODUCTS],
    "sellers": [("s1", 2), ("s2", 3)],
    "geolocation": [(1, 5.0, 5.0), (2, 5.0000009, 5.0), (3, 5.0, 5.000002)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("successive")
    for dataset in EXPORTS:
        if dataset.name in PRIOR:
            write_rows(
                folder / f"prior_{dataset.name}.parquet", dataset, PRIOR[dataset.name]
            )
    return write_exports(folder, **CURRENT)


def test_reconcile_reports_missing_rows_before_refresh_and_no_findings_after(
    spark, awkward_dir
):
    lake = Lakehouse(spark)
    exports = ParquetDelivery(spark, awkward_dir)
    assert {
        row.finding for row in reconciliation.reconcile(lake, exports).collect()
    } == {"missing"}
    refresh(lake, exports)
    assert reconciliation.reconcile(lake, exports).collect() == []


def test_order_items_resolve_to_stable_surrogate_keys(spark, data_dir):
    assert_same_rows(
        surrogate_keys.star_surrogate_keys(spark, data_dir),
        [
            ("o1", 1, 2, 1, 1, NAN, 1.0),
            ("o1", 2, 2, 2, 0, 2.0, 1.0),
            ("o9", 1, 0, 12, 0, None, None),
        ],
    )


def test_dimension_reload_preserves_keys_and_keeps_latest_attributes(
    spark, data_dir, tmp_path
):
    dimension = surrogate_keys.KeyedDimension(spark, str(tmp_path), PRODUCTS)
    for delivery_cls in (PriorDelivery, ParquetDelivery, ParquetDelivery):
        dimension.load(delivery_cls(spark, data_dir))
    members = [(None, None), ("p0", "toys"), ("p1", "outros"), *UNCHANGED_PRODUCTS]
    members += [("B", "toys"), ("a", "toys")]
    result_df = dimension.table.read().select(*dimension.table.columns[:3])
    assert_same_rows(result_df, [(key, *member) for key, member in enumerate(members)])
