"""Streaming jobs that maintain tables from incoming order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from parcelake.functions.dates import hours_between
from parcelake.functions.money import cents_to_decimal
from parcelake.functions.text import category_name
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import freight_cents, price_cents
from parcelake.operators.dedupe import deduplicate_stream
from parcelake.operators.joins import lookup_join
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    HANDED_OVER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED,
)
from parcelake.sources.deliveries import ParquetDelivery
from parcelake.sources.keyed_table import KeyedTable
from parcelake.streaming.job import (
    AppendLog,
    MergingJob,
    StoredLookup,
    StreamJob,
    add_to_totals,
)


class ItemFact(StreamJob):
    """Appends each order line to the fact table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, lines: DataFrame):
        super().__init__(spark, folder)
        self._fact = deduplicate_stream(star.item_fact(lines), ORDER_ITEMS.key)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._fact.schema).parquet(f"{self.folder}/fact")

    def _writer(self) -> DataStreamWriter:
        return self._fact.writeStream.format("parquet").option(
            "path", f"{self.folder}/fact"
        )


def stream_fact_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order line files and return the deduplicated fact table."""
    lines = ParquetDelivery(spark, data_dir).stream(ORDER_ITEMS)
    return ItemFact(
        spark, Lakehouse(spark).gold.path("live_fact_items"), lines
    ).catch_up()


class CategoryRevenue(MergingJob):
    """Aggregates revenue by purchase date and category. ``orders`` and ``products`` are static."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lines: DataFrame,
        orders: DataFrame,
        products: DataFrame,
    ):
        super().__init__(spark, folder)
        self._lines = lines.select(
            *ORDER_ITEMS.key, "product_id", price_cents(), freight_cents()
        )
        dates = orders.select("order_id", to_date(PURCHASED).alias("purchase_date"))
        categories = products.select("product_id", "product_category_name")
        self._orders = StoredLookup(f"{folder}/orders", dates)
        self._products = StoredLookup(f"{folder}/products", categories)
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "purchase_date date, category_name string, "
            "line_count bigint, price_cents bigint, freight_cents bigint",
            keys=["purchase_date", "category_name"],
        )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            *self._totals.keys,
            "line_count",
            cents_to_decimal("price_cents").alias("revenue"),
            cents_to_decimal("freight_cents").alias("freight"),
        )

    def _first_load(self) -> None:
        for name, lookup in (("orders", self._orders), ("products", self._products)):
            self._require_unchanged(name, lookup.rows)
            lookup.store()

    def _changes(self) -> DataFrame:
        return deduplicate_stream(self._lines, ORDER_ITEMS.key)

    def _merge(self, batch: DataFrame, commit: int) -> None:
        lines_with_dates = materialize(
            self._orders.enrich(materialize(batch, self.spark))
        )
        enriched_lines = self._products.enrich(lines_with_dates)
        deltas = enriched_lines.select("*", category_name(), lit(1).alias("line_count"))
        add_to_totals(self._totals, commit, deltas)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new order lines and return the totals by purchase date and category."""
    source = ParquetDelivery(spark, data_dir)
    folder = Lakehouse(spark).gold.path("live_category_revenue")
    inputs = source.stream(ORDER_ITEMS), source.read(ORDERS), source.read(PRODUCTS)
    return CategoryRevenue(spark, folder, *inputs).catch_up()


class MissedShippingLimits(MergingJob):
    """Alerts on lines handed to the carrier late, whether the line or its order arrives first.

    A stream-stream join would retain every line indefinitely and send all lines of an order to one
    task. Instead, the state stores one handover time per order and emits it whenever the order or
    one of its lines arrives. Only lines whose order has not arrived yet are buffered in a table.
    """

    _LINE = "order_id string, order_item_id int, seller_id string, shipping_limit_date timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, lines: DataFrame
    ):
        super().__init__(spark, folder)
        self._waiting = KeyedTable(
            spark, f"{folder}/waiting_lines", self._LINE, ORDER_ITEMS.key
        )
        alert_schema = f"{self._LINE}, {HANDED_OVER} timestamp_ntz, hours_over double"
        self._alerts = AppendLog(spark, f"{folder}/alerts", alert_schema)
        self._orders = orders.select(
            "order_id", HANDED_OVER, lit(True).alias("is_known")
        )
        self._lines = lines.select(*self._waiting.columns).filter(
            "shipping_limit_date IS NOT NULL"
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _changes(self) -> DataFrame:
        handovers = (
            self._orders.unionByName(
                self._lines.select("order_id"), allowMissingColumns=True
            )
            .groupBy("order_id")
            .agg(
                F.max(HANDED_OVER).alias(HANDED_OVER),
                bool_or("is_known").alias("is_known"),
            )
        )
        new_lines = deduplicate_stream(self._lines, ORDER_ITEMS.key)
        return new_lines.unionByName(handovers, allowMissingColumns=True)

    def _merge(self, batch: DataFrame, commit: int) -> None:
        batch = materialize(batch, self.spark)
        handovers = batch.filter("is_known").select("order_id", HANDED_OVER)
        new_lines = batch.filter("order_item_id IS NOT NULL").select(
            *self._waiting.columns
        )
        resolved = lookup_join(
            self._waiting.read(before=commit), handovers, "order_id", "inner"
        )
        matched = lookup_join(new_lines, handovers, "order_id", "inner").union(resolved)
        delays = matched.withColumn(
            "hours_over", hours_between("shipping_limit_date", HANDED_OVER)
        )
        self._alerts.append(commit, delays.filter("hours_over > 0"))
        self._waiting.commit(
            commit, lookup_join(new_lines, handovers, "order_id", "left_anti"), resolved
        )


def stream_missed_shipping_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new orders and lines, and return the lines that missed their shipping deadline."""
    source = ParquetDelivery(spark, data_dir)
    folder = Lakehouse(spark).gold.path("live_missed_shipping_limits")
    inputs = source.stream(ORDERS), source.stream(ORDER_ITEMS)
    return MissedShippingLimits(spark, folder, *inputs).catch_up()
