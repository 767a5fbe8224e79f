"""Deduplicated, column-pruned views of the marketplace exports for use in analyses."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from parcelake.functions.geo import is_valid_coordinate
from parcelake.functions.money import cents_or_zero
from parcelake.functions.text import category_name
from parcelake.operators.joins import lookup_join
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED,
    SELLERS,
    Dataset,
)
from parcelake.sources.deliveries import ParquetDelivery

Columns = Sequence[Column | str]

BUYER_KEY = "customer_unique_id"


def state() -> Column:
    """Return the customer's shipping state, without normalization."""
    return col("customer_state").alias("state")


def party_zip(party: str) -> Column:
    """Return the zip code prefix of a 'customer' or a 'seller', aliased as ``<party>_zip``."""
    return col(f"{party}_zip_code_prefix").alias(f"{party}_zip")


def price_cents() -> Column:
    return cents_or_zero("price").alias("price_cents")


def freight_cents() -> Column:
    return cents_or_zero("freight_value").alias("freight_cents")


class Marketplace:
    """Reader for the marketplace datasets.

    Columns are projected before deduplication to reduce shuffle size. Lookups never drop or
    duplicate rows: the joined columns are null where there is no match.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = ParquetDelivery(spark, data_dir)

    def once(self, dataset: Dataset, *columns: Column | str) -> DataFrame:
        """Read the dataset's key and ``columns``, dropping duplicate rows."""
        return self.tables.read(dataset).select(*dataset.key, *columns).distinct()

    def customers(self, *columns: Column | str) -> DataFrame:
        return self.once(CUSTOMERS, *columns)

    def products(self, *columns: Column | str) -> DataFrame:
        return self.once(PRODUCTS, *columns)

    def sellers(self, *columns: Column | str) -> DataFrame:
        return self.once(SELLERS, *columns)

    def lines(self, *columns: Column | str) -> DataFrame:
        return self.once(ORDER_ITEMS, *columns)

    def orders(self, *columns: Column | str, customer: Columns = ()) -> DataFrame:
        """Return orders, joined to the requested ``customer`` columns."""
        if not customer:
            return self.once(ORDERS, *columns)
        orders = self.once(ORDERS, "customer_id", *columns)
        return lookup_join(orders, self.customers(*customer), "customer_id").drop(
            "customer_id"
        )

    def buyer_orders(self, *columns: Column | str, customer: Columns = ()) -> DataFrame:
        """Return orders with their buyer key and purchase time, where both are non-null."""
        orders = self.orders(PURCHASED, *columns, customer=[BUYER_KEY, *customer])
        return orders.filter(isnotnull(BUYER_KEY) & isnotnull(PURCHASED))

    def with_order_value(
        self, orders: DataFrame, line_cents: Column, few: bool = False
    ) -> DataFrame:
        """Add ``value_cents`` to distinct orders: the sum of ``line_cents``, or 0 without lines.

        Set ``few`` when ``orders`` is a small subset, to prefilter the lines with a semi join.
        """
        lines = self.tables.read(ORDER_ITEMS).select(
            *ORDER_ITEMS.key, line_cents.alias("cents")
        )
        if few:
            lines = lookup_join(lines, orders, "order_id", "left_semi")
        totals = (
            lines.distinct()
            .groupBy("order_id")
            .agg(F.sum("cents").alias("value_cents"))
        )
        return orders.join(totals, "order_id", "left").fillna({"value_cents": 0})

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add ``category_name`` by ``product_id``, falling back to the default category."""
        joined = lookup_join(df, self.products("product_category_name"), "product_id")
        return joined.select(*df.columns, category_name())

    def points(self) -> DataFrame:
        """Return points with non-null ``zip_code``, ``lat`` and ``lng``, including duplicates."""
        columns = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        points = (
            self.tables.read(GEOLOCATION)
            .select(*columns)
            .toDF("zip_code", "lat", "lng")
        )
        return points.filter(
            "zip_code IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL"
        )

    def zip_centroids(self) -> DataFrame:
        return star.zip_centroids(self.tables.read(GEOLOCATION))

    @cached_property
    def zip_locations(self) -> DataFrame:
        """Zip centroids with valid coordinates, materialized so every use sees the same values."""
        return materialize(
            self.zip_centroids().filter(isnotnull("zip_code") & is_valid_coordinate())
        )

    def with_location(self, df: DataFrame, party: str) -> DataFrame:
        """Add ``<party>_lat`` and ``<party>_lng``, the centroid of ``<party>_zip``."""
        locations = self.zip_locations.toDF(
            f"{party}_zip", f"{party}_lat", f"{party}_lng"
        )
        return lookup_join(df, locations, f"{party}_zip")
