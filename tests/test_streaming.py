"""Test that streaming jobs produce correct tables regardless of batching, restarts and crashes."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from parcelake import catalog
from parcelake.sources.datasets import GEOLOCATION, ORDER_ITEMS, ORDER_UPDATES, ORDERS
from parcelake.sources.deliveries import ParquetDelivery
from parcelake.sources.keyed_table import KeyedTable
from parcelake.streaming import lines, orders, sellers
from tests import awkward
from tests.support import DATASETS, query_duckdb, assert_same_table, write_rows

STREAMED = {
    lines.stream_fact_items: [ORDER_ITEMS],
    lines.stream_category_revenue: [ORDER_ITEMS],
    lines.stream_missed_shipping_limits: [ORDER_ITEMS, ORDERS],
    orders.stream_fact_orders_upsert: [ORDER_UPDATES],
    orders.stream_hourly_status_counts: [ORDER_UPDATES],
    orders.stream_state_delay: [ORDER_UPDATES],
    orders.stream_stalled_orders: [ORDER_UPDATES],
    sellers.stream_dim_sellers: [GEOLOCATION],
}
PARTS = 3


class Feed:
    """Test source that writes the ``streamed`` datasets in batches, with rows in random order."""

    def __init__(self, folder, streamed):
        self.folder = str(folder)
        self.streamed = streamed
        self.rows = awkward.tables(seed=2)
        for dataset in DATASETS:
            if dataset not in streamed:
                write_rows(
                    f"{folder}/{dataset.table}.parquet",
                    dataset,
                    self.rows[dataset.name],
                )

    def deliver(self, part, name=None):
        for dataset in self.streamed:
            rows = self.rows[dataset.name]
            part_rows = rows[
                part * len(rows) // PARTS : (part + 1) * len(rows) // PARTS
            ]
            path = f"{self.folder}/{dataset.table}.parquet/{name or part}.parquet"
            write_rows(path, dataset, part_rows)
            # Give later parts older modification times to simulate files restored from an archive.
            os.utime(path, (0, time.time() - part * 30 * 24 * 3600))

    def expected(self, job):
        return query_duckdb(self.folder, catalog.equivalent_sql(job))


@pytest.mark.parametrize("job", STREAMED)
def test_tables_are_current_after_each_restart(spark, tmp_path, lake_root, job):
    feed = Feed(tmp_path / "feed", STREAMED[job])
    for part in range(PARTS):
        feed.deliver(part)
        feed.deliver(0, name=f"again_{part}")
        assert_same_table(job(spark, feed.folder), feed.expected(job))


@pytest.mark.parametrize(
    "job", [job for job in STREAMED if job is not lines.stream_fact_items]
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, lake_root, monkeypatch, job
):
    feed = Feed(tmp_path / "feed", STREAMED[job])
    feed.deliver(0)
    job(spark, feed.folder)
    original_commit = KeyedTable.commit

    def commit_and_crash(table, version, *args, **kwargs):
        original_commit(table, version, *args, **kwargs)
        if version > 0:
            raise OSError("made-up crash")

    feed.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "commit", commit_and_crash)
        job(spark, feed.folder)
    feed.deliver(2)
    assert_same_table(job(spark, feed.folder), feed.expected(job))


def test_stalled_order_alerts_advance_with_in_order_updates(spark, tmp_path):
    feed = Feed(tmp_path / "feed", [ORDER_UPDATES])
    feed.rows[ORDER_UPDATES.name].sort(key=lambda row: row[-2])
    for part in range(PARTS):
        feed.deliver(part)
        updates_df = ParquetDelivery(spark, feed.folder).stream(ORDER_UPDATES)
        alerts_df = orders.StalledOrders(
            spark, str(tmp_path / "job"), updates_df
        ).catch_up()
        assert_same_table(alerts_df, feed.expected(orders.stream_stalled_orders))


def test_running_job_ingests_new_files_and_quarantines_late_updates_once(
    spark, tmp_path
):
    feed = Feed(tmp_path / "feed", [ORDER_UPDATES])
    feed.deliver(0)
    updates_df = ParquetDelivery(spark, feed.folder).stream(
        ORDER_UPDATES, files_per_batch=1
    )
    job = orders.HourlyStatusCounts(spark, str(tmp_path / "job"), updates_df)
    original_conf = spark.conf.getAll
    query = job.start(every="100 milliseconds")
    try:
        for part in range(1, PARTS):
            feed.deliver(part)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
    assert_same_table(job.read(), feed.expected(orders.stream_hourly_status_counts))
    late_sql = "SELECT DISTINCT * FROM order_updates WHERE exported_at > updated_at + INTERVAL 1 DAY"
    assert_same_table(job.overdue.read(), query_duckdb(feed.folder, late_sql))


def test_changed_static_input_is_rejected(spark, small_dir, medium_dir, lake_root):
    sellers.stream_dim_sellers(spark, small_dir)
    with pytest.raises(ValueError, match="sellers have changed"):
        sellers.stream_dim_sellers(spark, medium_dir)
