"""Streaming jobs that maintain tables from the order change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    make_dt_interval,
    try_divide,
    when,
    zeroifnull,
)

from parcelake.functions.dates import truncate_to_hour, hours_between
from parcelake.functions.delivery import DELAY, delivery_delay, is_late, status_not_in
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import state
from parcelake.operators.dedupe import deduplicate_stream
from parcelake.operators.ordered import scan_in_order
from parcelake.plans.incremental import (
    VERSION_SCHEMA,
    VersionedOrderFact,
    filter_newer_versions,
)
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    CUSTOMERS,
    FINAL_STATUSES,
    ORDER_UPDATES,
    ORDERS,
    VERSION,
)
from parcelake.sources.deliveries import ParquetDelivery
from parcelake.sources.keyed_table import KeyedTable
from parcelake.streaming.job import AppendLog, MergingJob, StoredLookup, add_to_totals

OVERDUE_AFTER_HOURS = 24
STALLED_AFTER_HOURS = 168


class OrderFact(MergingJob):
    """Loads the fact table from static ``orders``, then upserts each order's latest version."""

    def __init__(
        self, spark: SparkSession, folder: str, updates: DataFrame, orders: DataFrame
    ):
        super().__init__(spark, folder)
        self._updates = updates
        self._orders = orders
        self._fact = VersionedOrderFact(spark, f"{folder}/fact")

    def read(self) -> DataFrame:
        return self._fact.table.read().drop("updated_at")

    def _first_load(self) -> None:
        self._require_unchanged("orders", self._orders)
        self._fact.initialize(self._orders)

    def _changes(self) -> DataFrame:
        return self._updates

    def _merge(self, batch: DataFrame, commit: int) -> None:
        self._fact.merge(batch)


def stream_fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order updates and return the order fact table with each row's ``update_id``."""
    source = ParquetDelivery(spark, data_dir)
    folder = Lakehouse(spark).gold.path("live_fact_orders")
    return OrderFact(
        spark, folder, source.stream(ORDER_UPDATES), source.read(ORDERS)
    ).catch_up()


class HourlyStatusCounts(MergingJob):
    """Counts updates by hour and status. Updates exported late are also logged to ``overdue``."""

    def __init__(self, spark: SparkSession, folder: str, updates: DataFrame):
        super().__init__(spark, folder)
        self._updates = updates
        self.overdue = AppendLog(
            spark, f"{folder}/overdue", ORDER_UPDATES.schema.toDDL()
        )
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "hour_start timestamp_ntz, order_status string, "
            "timely_updates bigint, overdue_updates bigint",
            keys=["hour_start", "order_status"],
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def _changes(self) -> DataFrame:
        return deduplicate_stream(self._updates, ORDER_UPDATES.key)

    def _merge(self, batch: DataFrame, commit: int) -> None:
        updates = materialize(batch, self.spark)
        is_overdue = hours_between("updated_at", "exported_at") > OVERDUE_AFTER_HOURS
        self.overdue.append(commit, updates.filter(is_overdue))
        deltas = updates.select(
            truncate_to_hour("updated_at").alias("hour_start"),
            "order_status",
            (~is_overdue).cast("int").alias("timely_updates"),
            is_overdue.cast("int").alias("overdue_updates"),
        )
        add_to_totals(self._counts, commit, deltas)


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order updates and return timely and overdue counts by hour and status."""
    updates = ParquetDelivery(spark, data_dir).stream(ORDER_UPDATES)
    folder = Lakehouse(spark).gold.path("live_hourly_status_counts")
    return HourlyStatusCounts(spark, folder, updates).catch_up()


class StateDelay(MergingJob):
    """Aggregates delivery delay metrics by customer state. ``customers`` is static.

    Each order's contribution is stored so that it can be retracted when a newer version arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, updates: DataFrame, customers: DataFrame
    ):
        super().__init__(spark, folder)
        self._updates = updates
        customer_states = customers.select("customer_id", state())
        self._customers = StoredLookup(f"{folder}/customers", customer_states)
        schema = f"order_id string, state string, {DELAY} int, {VERSION_SCHEMA}"
        self._counted = KeyedTable(
            spark, f"{folder}/counted_orders", schema, keys=["order_id"]
        )
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "state string, order_count bigint, measured_count bigint, late_count bigint, "
            "delay_days bigint",
            keys=["state"],
        )

    def read(self) -> DataFrame:
        totals = self._totals.read().filter("order_count > 0")
        mean_delay = try_divide("delay_days", "measured_count")
        return totals.withColumn("mean_delay_days", mean_delay).drop("delay_days")

    def _first_load(self) -> None:
        self._require_unchanged("customers", self._customers.rows)
        self._customers.store()

    def _changes(self) -> DataFrame:
        return self._updates.select(
            "order_id", "customer_id", delivery_delay(), *VERSION
        )

    def _merge(self, batch: DataFrame, commit: int) -> None:
        newer_versions = materialize(
            filter_newer_versions(batch, self._counted, before=commit)
        )
        changes = materialize(self._customers.enrich(newer_versions))
        additions = changes.select("state", DELAY, lit(1).alias("sign"))
        retractions = changes.filter("held IS NOT NULL").select(
            "held.state", f"held.{DELAY}"
        )
        sign = col("sign")
        deltas = additions.union(retractions.withColumn("sign", lit(-1))).select(
            "state",
            sign.alias("order_count"),
            when(isnotnull(DELAY), sign).otherwise(0).alias("measured_count"),
            when(is_late(), sign).otherwise(0).alias("late_count"),
            (sign * zeroifnull(DELAY)).alias("delay_days"),
        )
        add_to_totals(self._totals, commit, deltas)
        self._counted.commit(commit, changes)


def stream_state_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order updates and return delays by state, using each order's latest version."""
    source = ParquetDelivery(spark, data_dir)
    folder = Lakehouse(spark).gold.path("live_state_delay")
    inputs = source.stream(ORDER_UPDATES), source.read(CUSTOMERS)
    return StateDelay(spark, folder, *inputs).catch_up()


class StalledOrders(MergingJob):
    """Alerts on open order versions with no further update within the inactivity timeout.

    Current event time is the latest ``updated_at`` in the feed. Each batch recomputes the orders
    it updates and those with an open version that timed out as event time advanced, so late data
    can correct or retract an alert. Event time and pending deadlines come from a table of the last
    week's versions; the full history and the alerts are read only for the affected orders.
    """

    def __init__(self, spark: SparkSession, folder: str, updates: DataFrame):
        super().__init__(spark, folder)
        self._updates = updates.select("order_id", "order_status", *VERSION)
        schema = f"order_id string, order_status string, {VERSION_SCHEMA}"
        self._history = KeyedTable(
            spark, f"{folder}/history", schema, ["order_id", "update_id"]
        )
        self._recent = KeyedTable(spark, f"{folder}/recent", schema, ["update_id"])
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "update_id bigint, order_id string, order_status string, "
            "silent_since timestamp_ntz, resumed_at timestamp_ntz",
            keys=["order_id", "update_id"],
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _changes(self) -> DataFrame:
        return deduplicate_stream(self._updates, ORDER_UPDATES.key)

    def _merge(self, batch: DataFrame, commit: int) -> None:
        recent = self._recent.read(before=commit)
        updates = materialize(batch, self.spark)
        previous_max_ts = _max_updated_at(recent)
        max_ts = greatest(previous_max_ts, _max_updated_at(updates))
        deadline = col("updated_at") + make_dt_interval(hours=lit(STALLED_AFTER_HOURS))
        is_open = status_not_in(FINAL_STATUSES)
        timed_out = recent.filter(is_open & deadline.between(previous_max_ts, max_ts))
        affected_orders = materialize(
            updates.union(timed_out).select("order_id").distinct()
        )

        history = self._history.read(before=commit, only=affected_orders).union(updates)
        alerts = materialize(
            scan_in_order(history, ["order_id"], VERSION, leads=["updated_at"])
            .filter(is_open & (coalesce("next_updated_at", max_ts) > deadline))
            .withColumnsRenamed(
                {"updated_at": "silent_since", "next_updated_at": "resumed_at"}
            )
        )
        existing = self._alerts.read(before=commit, only=affected_orders)
        self._alerts.commit(
            commit, alerts, deletes=existing.join(alerts, "update_id", "left_anti")
        )
        self._history.commit(commit, updates)
        self._recent.commit(
            commit, updates.filter(deadline >= max_ts), recent.filter(deadline < max_ts)
        )


def _max_updated_at(versions: DataFrame) -> Column:
    """Return the max ``updated_at`` as a literal, collected as text to avoid time zone shifts."""
    latest = versions.agg(F.max("updated_at").cast("string")).first()[0]
    return lit(latest).cast("timestamp_ntz")


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order updates and return open versions followed by over a week of inactivity."""
    updates = ParquetDelivery(spark, data_dir).stream(ORDER_UPDATES)
    folder = Lakehouse(spark).gold.path("live_stalled_orders")
    return StalledOrders(spark, folder, updates).catch_up()
