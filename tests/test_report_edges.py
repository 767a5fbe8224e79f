"""Test reports on hand-computed edge cases and extreme data distributions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from parcelake.analytics import baskets, delivery, history, sales
from parcelake.plans import extracts
from tests.support import assert_same_rows, final_plan, settings, write_exports

START = datetime(2024, 1, 1)


def test_large_identical_orders_form_one_product_family(spark, tmp_path):
    items = [(f"o{order}", i, f"p{i:05d}") for order in range(3) for i in range(50_000)]
    data_dir = write_exports(
        tmp_path, order_items=[*items, ("o3", 1, "p00007"), ("o3", 2, "x")]
    )
    families_df = baskets.product_families(spark, data_dir).drop("product_id")
    counts_df = families_df.groupBy(*families_df.columns).count()
    assert_same_rows(counts_df, [("p00000", 50_000, 49_999, 50_000), ("x", 1, 0, 1)])


def test_delivery_preview_deduplicates_and_pushes_down_order_filter(spark, tmp_path):
    orders = [("o0",)] * 500 + [(f"o{i}",) for i in range(9)]
    preview_df = delivery.delivery_preview(
        spark, write_exports(tmp_path, orders=orders)
    )
    assert [row.order_id for row in preview_df.collect()] == [
        "o0",
        "o1",
        "o2",
        "o3",
        "o4",
    ]
    assert "PushedFilters: [In(order_id" in final_plan(preview_df)


def test_stage_percentiles_use_exact_ranks_within_one_bucket(spark, tmp_path):
    seconds = [-1, 0, *(3_600_000 + i for i in range(8)), 9_000_000]
    orders = [
        (f"o{s}", None, None, START, START + timedelta(seconds=s)) for s in seconds
    ]
    durations_df = delivery.delivery_stage_times(
        spark, write_exports(tmp_path, orders=orders * 2)
    )
    expected_hours = (sum(seconds[1:]) / 36_000, 3_600_003 / 3600, 3_600_007 / 3600)
    assert_same_rows(durations_df, [(None, "approval", 10, *expected_hours)])


def test_order_totals_ignore_out_of_range_price_on_orphan_item(spark, tmp_path):
    items = [
        ("o1", 1, "p", "s", None, 0.1, 0.2),
        ("unknown", 1, "p", "s", None, 1e17, 0.0),
    ]
    df = sales.order_totals(
        spark, write_exports(tmp_path, orders=[("o1",)], order_items=items)
    )
    assert {Decimal("0.10"), Decimal("0.20")} <= set(df.first())


def test_as_of_date_before_export_is_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="oldest state"):
        history.fact_orders_as_of(spark, small_dir, date(2023, 6, 30))


@pytest.mark.parametrize("hot_zip", [7, None])
def test_customer_centroids_use_skew_join_for_hot_or_null_key(
    spark, spread, tmp_path, hot_zip
):
    data_dir = write_exports(tmp_path, geolocation=[(i, 1.0, 1.0) for i in range(3000)])
    spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS customer_id",
        f"int(if(id % 3 = 0, {hot_zip or 'NULL'}, id % 3000)) AS customer_zip_code_prefix",
    ).write.parquet(f"{data_dir}/raw_customers.parquet", "overwrite")
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        plan = final_plan(extracts.customer_centroids(spark, data_dir))
    assert "skew=true" in plan and "PushedFilters: [IsNotNull(geolocation_zip" in plan
