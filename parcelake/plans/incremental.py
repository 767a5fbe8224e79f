"""Incremental loads that apply the order change feed to the order fact without a full rebuild."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from parcelake.functions.dates import truncate_to_month
from parcelake.functions.delivery import DELAY
from parcelake.lakehouse import Lakehouse
from parcelake.operators.dedupe import get_latest_records
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    ORDER_UPDATES,
    ORDERS,
    PROMISED,
    PURCHASED,
    VERSION,
)
from parcelake.sources.deliveries import ParquetDelivery
from parcelake.sources.keyed_table import KeyedTable

FACT_COLUMNS = (*ORDERS.columns, DELAY)
FACT_SCHEMA = f"""
    order_id string, customer_id string, order_status string, {PURCHASED} date,
    {APPROVED} timestamp_ntz, {HANDED_OVER} timestamp_ntz, {DELIVERED} timestamp_ntz,
    {PROMISED} timestamp_ntz, {DELAY} int"""
VERSION_SCHEMA = "updated_at timestamp_ntz, update_id bigint"

MONTH = "purchase_month"

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def filter_newer_versions(
    versions: DataFrame, table: KeyedTable, before: int | None = None
) -> DataFrame:
    """Return each order's latest version, unless ``table`` already has the same or a newer one.

    The ``held`` column contains the row being replaced, unless that row is unversioned. Filtering
    out unversioned rows lets the scan skip all data loaded from an export.
    """
    candidates = materialize(get_latest_records(versions, ["order_id"], VERSION))
    versioned = table.read(before, only=candidates).filter("update_id IS NOT NULL")
    existing = versioned.select("order_id", struct("*").alias("held"))
    # Nulls sort first in struct comparisons, so any version is newer than an unversioned row.
    is_newer = struct(*VERSION) > struct(*(f"held.{column}" for column in VERSION))
    return candidates.join(existing, "order_id", "left").filter(is_newer)


class VersionedOrderFact:
    """Order fact table that tracks the source version of each row.

    This makes merges idempotent and allows change feed batches to be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, f"{FACT_SCHEMA}, {VERSION_SCHEMA}", ["order_id"]
        )

    def initialize(self, orders: DataFrame) -> None:
        """Run the initial load from the export. Does nothing if the table is already loaded."""
        self.table.commit(0, self._exported(orders))

    def reload(self, orders: DataFrame) -> int:
        """Overwrite the table from an export and return the commit number."""
        return self.table.replace(self._exported(orders))

    @staticmethod
    def _exported(orders: DataFrame) -> DataFrame:
        return star.order_fact(orders.distinct()).withColumns(
            dict.fromkeys(VERSION, lit(None))
        )

    def merge(self, updates: DataFrame) -> None:
        changes = filter_newer_versions(
            updates.select(*ORDERS.columns, *VERSION), self.table
        )
        self.table.commit(self.table.next_commit(), star.order_fact(changes))


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact from the export, then upsert only the orders changed by the feed.

    Returns the full fact table. The ``outcome`` column compares each order with the export:
    'inserted', 'updated' or 'unchanged'.
    """
    source = ParquetDelivery(spark, data_dir)
    fact = VersionedOrderFact(spark, Lakehouse(spark).gold.path("fact_orders_merged"))
    base_commit = fact.reload(source.read(ORDERS))
    fact.merge(source.read(ORDER_UPDATES))

    merged = fact.table.read()
    row = struct(*FACT_COLUMNS)
    upserted = merged.filter("update_id IS NOT NULL")
    baseline = fact.table.read(before=base_commit + 1, only=upserted).select(
        "order_id", row.alias("first")
    )
    outcome = when(isnull("first"), "inserted").when(row != col("first"), "updated")
    compared = upserted.join(baseline, "order_id", "left").withColumn(
        "outcome", outcome
    )
    return (
        compared.unionByName(
            merged.filter("update_id IS NULL"), allowMissingColumns=True
        )
        .select(*FACT_COLUMNS, "outcome")
        .fillna({"outcome": "unchanged"})
    )


class MonthlyOrderFact:
    """Order fact table stored as plain Parquet, readable by any tool, partitioned by purchase month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{FACT_SCHEMA}, {MONTH} date").parquet(
            self.folder
        )

    def replace(self, orders: DataFrame) -> None:
        self._write(_order_fact_with_month(orders.distinct()), "static")

    def correct(self, updates: DataFrame) -> DataFrame:
        """Upsert each order's latest version and return change counts per month.

        Only changed partitions are rewritten. Rows are unversioned, so ``updates`` must not be
        older than those already applied. Use ``VersionedOrderFact`` for out-of-order updates.
        """
        corrections = materialize(
            _order_fact_with_month(get_latest_records(updates, ["order_id"], VERSION))
        )
        report = materialize(self._changes_per_month(corrections))
        changed_months = dict(
            report.filter("rewritten").select(MONTH, "rows_after").collect()
        )
        if changed_months:
            unchanged = self.read().join(corrections, "order_id", "left_anti")
            self._write(
                unchanged.unionByName(corrections).filter(
                    _in_months(list(changed_months))
                ),
                "dynamic",
            )
        # Dynamic partition overwrite skips partitions with no output rows, so clear them explicitly.
        for month in (
            month for month, row_count in changed_months.items() if row_count == 0
        ):
            empty_writer = corrections.drop(MONTH).limit(0).write.mode("overwrite")
            empty_writer.parquet(f"{self.folder}/{MONTH}={month or _NULL_PARTITION}")
        return report

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.hint("rebalance", MONTH).write.partitionBy(MONTH).mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.folder)

    def _changes_per_month(self, corrections: DataFrame) -> DataFrame:
        def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
            return df.select("order_id", struct(*FACT_COLUMNS, MONTH).alias(name))

        def build_event(condition: Column, side: str, kind: str) -> Column:
            return when(condition, struct(f"{side}.{MONTH}", lit(kind).alias("kind")))

        existing = pack_as_struct(
            self.read().join(corrections, "order_id", "left_semi"), "old"
        )
        is_matched = isnotnull("old")
        is_same_month = is_matched & equal_null(f"old.{MONTH}", f"new.{MONTH}")
        events = array(
            build_event(~is_same_month, "new", "added"),
            build_event(is_matched & ~is_same_month, "old", "removed"),
            build_event(is_same_month & (col("old") != col("new")), "new", "changed"),
        )
        joined = pack_as_struct(corrections, "new").join(existing, "order_id", "left")
        stored = self.read().select(MONTH, lit("before").alias("kind"))
        before, added, removed, changed = (
            count_if(col("kind") == kind)
            for kind in ("before", "added", "removed", "changed")
        )
        return (
            stored.union(joined.select(inline(array_compact(events))))
            .groupBy(MONTH)
            .agg(
                before.alias("rows_before"),
                (before + added - removed).alias("rows_after"),
                added.alias("rows_added"),
                removed.alias("rows_removed"),
                changed.alias("rows_changed"),
                (added + removed + changed > 0).alias("rewritten"),
            )
        )


def _order_fact_with_month(orders: DataFrame) -> DataFrame:
    return star.order_fact(orders.select(*ORDERS.columns)).withColumn(
        MONTH, truncate_to_month(PURCHASED)
    )


def _in_months(months: list[date | None]) -> Column:
    condition = col(MONTH).isin([month for month in months if month])
    return condition | isnull(MONTH) if None in months else condition


def fact_orders_month_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a month-partitioned order fact, rewriting only changed partitions.

    Returns one row per month with the row counts before and after, the rows added, removed and
    changed, and whether it was ``rewritten``. Orders with no purchase date go to the null partition.
    """
    source = ParquetDelivery(spark, data_dir)
    fact = MonthlyOrderFact(spark, Lakehouse(spark).gold.path("fact_orders_by_month"))
    fact.replace(source.read(ORDERS))
    return fact.correct(source.read(ORDER_UPDATES))
