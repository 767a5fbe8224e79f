"""Test the refresh from CSV files: results, reruns, failures and restarts."""

import pytest
from parcelake.lakehouse import Lakehouse
from parcelake.plans import adhoc, steps
from parcelake.plans.refresh import RefreshError, refresh
from parcelake.sources.datasets import ORDERS
from parcelake.sources.deliveries import CsvDelivery
from tests.support import CSV_EXPORTS, assert_same_rows, write_csv_exports


@pytest.fixture
def folder(tmp_path):
    return write_csv_exports(tmp_path / "input")


@pytest.fixture
def delivery(spark, folder):
    return CsvDelivery(spark, folder)


@pytest.mark.parametrize(
    "step, sound, malformed, column",
    [
        # Synthetic cases that each corrupt a single field.
        (steps.FACT_ITEMS, "10.5", '"10,5"', "price"),
        (
            steps.SILVER_ORDERS,
            "2024-07-24 23:59:59",
            "junk",
            "order_purchase_timestamp",
        ),
    ],
)
def test_malformed_value_fails_in_strict_mode_and_is_null_otherwise(
    spark, folder, delivery, lake_root, step, sound, malformed, column
):
    lake = Lakehouse(spark)
    steps.land(lake, delivery, step.needs)
    step.run(lake)
    expected = lake.silver.read(step.silver).drop(column).toArrow()

    name = step.needs[0].name
    (folder / f"{name}.csv").write_text(CSV_EXPORTS[name].replace(sound, malformed))
    steps.land(lake, delivery, step.needs)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        step.run(lake)
    step.run(Lakehouse(spark, {"strict": "false"}))
    assert lake.silver.read(step.silver).dropna(subset=column).isEmpty()
    assert_same_rows(lake.silver.read(step.silver).drop(column), expected)


def test_orders_without_purchase_column_pass_through_unchanged(spark, folder, delivery):
    (folder / "orders.csv").write_text("channel,order_id\napp,o1\n")
    lake = Lakehouse(spark)
    steps.land(lake, delivery, [ORDERS])
    steps.SILVER_ORDERS.run(lake)
    assert lake.silver.read("orders").first().asDict() == {
        "channel": "app",
        "order_id": "o1",
    }


def test_ingests_only_top_level_csv_files(spark, folder, delivery):
    (folder / "old").mkdir()
    for name in (
        "orders_2.csv",
        "orders.txt",
        "orders_3.CSV",
        "orders.csv.bak",
        "old/orders.csv",
    ):
        (folder / name).write_text(CSV_EXPORTS["orders"])
    assert steps.land(Lakehouse(spark), delivery, [ORDERS]) == [("raw", "orders", 4)]


def test_mismatched_csv_headers_fail_ingestion(spark, folder, delivery):
    swapped_csv = CSV_EXPORTS["orders"].replace(
        "order_id,customer_id", "customer_id,order_id"
    )
    (folder / "orders_2.csv").write_text(swapped_csv)
    with pytest.raises(RefreshError, match="raw_ingest"):
        refresh(Lakehouse(spark), delivery)


@pytest.mark.parametrize(
    "step, line",
    [
        # Synthetic malformed CSV records.
        (steps.FACT_ITEMS, "o1,2,p1,s1,,12,90,2.5"),
        (steps.FACT_ITEMS, "o1,2,p1"),
        (steps.FACT_ITEMS, "o1,2,p1,s1,,10d,3f"),
        (steps.DIM_CUSTOMERS, 'c2,b2,1,"vila\nnova",AA'),
        (steps.SILVER_ORDERS, "o3,c1,2024,,"),
    ],
)
def test_malformed_row_fails_strict_load_and_preserves_table(
    spark, folder, delivery, step, line
):
    lake, name = Lakehouse(spark), step.needs[0].name

    def load():
        steps.land(lake, delivery, step.needs)
        step.run(lake)
        return lake.silver.read(step.silver).toArrow()

    expected = load()
    (folder / f"{name}.csv").write_text(f"{CSV_EXPORTS[name]}{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load()
    assert_same_rows(lake.silver.read(step.silver), expected)


def test_adhoc_query_does_not_write_to_lakehouse(spark, small_dir, lake_root):
    assert (
        adhoc.star_sql_adhoc(spark, small_dir, "SELECT * FROM dim_sellers").count() > 0
    )
    assert not lake_root.exists()
