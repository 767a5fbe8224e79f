"""Tests for merging the change feed into persisted fact tables."""

from datetime import date, datetime

from parcelake import catalog
from parcelake.plans import incremental
from parcelake.sources.datasets import ORDER_UPDATES, ORDERS
from parcelake.sources.deliveries import ParquetDelivery
from tests.support import (
    query_duckdb,
    assert_same_rows,
    assert_same_table,
    write_exports,
)


def merged_fact(data_dir):
    query = catalog.equivalent_sql(incremental.fact_orders_upsert)
    return query_duckdb(data_dir, query).drop_columns("outcome")


def test_batch_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    source = ParquetDelivery(spark, awkward_dir)
    fact = incremental.VersionedOrderFact(spark, str(tmp_path))
    fact.initialize(source.read(ORDERS))
    for batch_id in (2, 0, 2, 1, 0):
        fact.merge(source.read(ORDER_UPDATES).filter(f"update_id % 3 = {batch_id}"))
    fact.initialize(source.read(ORDERS))
    assert_same_table(
        fact.table.read().select(*incremental.FACT_COLUMNS), merged_fact(awkward_dir)
    )


def test_incremental_jobs_are_idempotent(spark, awkward_dir, lake_root):
    for job in [
        incremental.fact_orders_upsert,
        incremental.fact_orders_month_rewrite,
    ] * 2:
        expected = query_duckdb(awkward_dir, catalog.equivalent_sql(job))
        assert_same_table(job(spark, awkward_dir), expected)
    monthly_fact_df = spark.read.parquet(
        str(lake_root / "gold" / "fact_orders_by_month")
    )
    assert_same_table(monthly_fact_df.drop("purchase_month"), merged_fact(awkward_dir))


def test_new_export_replaces_existing_fact_table(
    spark, small_dir, medium_dir, lake_root
):
    incremental.fact_orders_upsert(spark, small_dir)
    expected = query_duckdb(
        medium_dir, catalog.equivalent_sql(incremental.fact_orders_upsert)
    )
    assert_same_table(incremental.fact_orders_upsert(spark, medium_dir), expected)


def test_rewrites_only_changed_partitions_and_removes_stale_rows(spark, tmp_path):
    def make_order(order_id, month, hour=0):
        return (
            order_id,
            "c",
            "created",
            month and datetime(2024, month, 5, hour),
            *[None] * 4,
        )

    now = datetime(2025, 1, 1)
    before = [
        make_order("same day", 1),
        make_order("moves", 2),
        make_order("gets a date", None),
        make_order("idle", 4),
    ]
    after = [
        make_order("same day", 1, hour=9),
        make_order("moves", 3),
        make_order("gets a date", 3),
    ]
    updates = [(update_id, *row, now, now) for update_id, row in enumerate(after)]
    source = ParquetDelivery(
        spark, write_exports(tmp_path, orders=before, order_updates=updates)
    )
    fact = incremental.MonthlyOrderFact(spark, str(tmp_path / "fact"))
    fact.replace(source.read(ORDERS))

    def get_file_mtimes(pattern):
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "fact").glob(pattern)
        }

    unchanged_mtimes = get_file_mtimes("purchase_month=2024-0[14]-01/*.parquet")
    report_df = fact.correct(source.read(ORDER_UPDATES))
    rewritten_df = report_df.filter("rewritten").select("purchase_month")
    assert_same_rows(rewritten_df, [(None,), (date(2024, 2, 1),), (date(2024, 3, 1),)])
    assert (
        len(unchanged_mtimes) == 2
        and unchanged_mtimes.items() <= get_file_mtimes("*/*.parquet").items()
    )
    assert_same_rows(
        fact.read().selectExpr("order_id", "month(purchase_month)"),
        [("same day", 1), ("moves", 3), ("gets a date", 3), ("idle", 4)],
    )

    mtimes_before_rerun = get_file_mtimes("*/*.parquet")
    assert fact.correct(source.read(ORDER_UPDATES)).filter("rewritten").isEmpty()
    assert get_file_mtimes("*/*.parquet") == mtimes_before_rerun
