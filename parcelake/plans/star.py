"""Transformations that build the star schema. Each table preserves the row count of its input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from parcelake.functions.delivery import DELAY, delivery_delay
from parcelake.functions.parsing import cast_column, named
from parcelake.functions.text import category_name
from parcelake.operators.joins import lookup_join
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

COUNTRY = "Brazil"

GOLD_KEYS = {
    "fact_orders": ORDERS.key,
    "fact_items": ORDER_ITEMS.key,
    "dim_customers": CUSTOMERS.key,
    "dim_products": PRODUCTS.key,
    "dim_sellers": SELLERS.key,
}
GOLD_TABLES = tuple(GOLD_KEYS)


def with_purchase_date(orders: DataFrame, strict: bool = True) -> DataFrame:
    """Cast the purchase timestamp column to a date. Does nothing if the column is missing."""
    if PURCHASED not in orders.columns:
        return orders
    return orders.withColumn(PURCHASED, cast_column(PURCHASED, "date", strict))


def with_delivery_delay(orders: DataFrame) -> DataFrame:
    return orders.withColumn(DELAY, delivery_delay())


def with_country(df: DataFrame) -> DataFrame:
    return df.withColumn("country", lit(COUNTRY))


def order_fact(orders: DataFrame) -> DataFrame:
    """Transform orders or order versions to the gold fact schema."""
    return with_delivery_delay(with_purchase_date(orders))


def item_fact(items: DataFrame, strict: bool = True) -> DataFrame:
    """Build the item fact. Malformed numbers raise an error if ``strict``, or else become null."""
    item_id = cast_column("order_item_id", "int", strict)
    amounts = (
        cast_column(amount, "double", strict) for amount in ("price", "freight_value")
    )
    return items.select("order_id", item_id, "product_id", "seller_id", *amounts)


def customer_dimension(customers: DataFrame) -> DataFrame:
    renames = {
        "customer_zip_code_prefix": "zip_code",
        "customer_city": "city",
        "customer_state": "state",
    }
    return customers.select(
        "customer_id", "customer_unique_id", *renames
    ).withColumnsRenamed(renames)


def product_dimension(products: DataFrame) -> DataFrame:
    return products.select("product_id", category_name())


def centroids(points: DataFrame, **keys: str) -> DataFrame:
    """Return the mean ``lat`` and ``lng`` per group. ``keys`` maps aliases to grouping columns.

    Duplicate points and outliers are included, and nulls are ignored separately for each coordinate.
    """
    grouped = points.groupBy(
        *(col(column).alias(name) for name, column in keys.items())
    )
    return grouped.agg(
        *(avg(f"geolocation_{axis}").alias(axis) for axis in ("lat", "lng"))
    )


def zip_centroids(points: DataFrame) -> DataFrame:
    return centroids(points, zip_code="geolocation_zip_code_prefix")


def seller_dimension(sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Enrich sellers with their zip prefix centroid, which is null if the prefix has no points."""
    zip_lookup = zip_centroids(points).toDF(
        "seller_zip_code_prefix", "seller_lat", "seller_lng"
    )
    enriched = with_country(lookup_join(sellers, zip_lookup, "seller_zip_code_prefix"))
    return enriched.select(
        "seller_id",
        "seller_city",
        "seller_state",
        "seller_lat",
        "seller_lng",
        "country",
    )


def gold_tables(
    exports: ParquetDelivery, deduplicate: bool = False
) -> dict[str, DataFrame]:
    """Build the five gold tables from typed exports as a refresh would, without writing them."""

    def read(dataset: Dataset) -> DataFrame:
        df = exports.as_delivered(dataset)
        # Convert empty strings to null: a refresh goes through CSV, which does not distinguish them.
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        df = df.withColumns(
            {name: when(named(name) != "", named(name)) for name in string_cols}
        )
        return df.distinct() if deduplicate and dataset.key else df

    return {
        "fact_orders": order_fact(read(ORDERS)),
        "fact_items": item_fact(read(ORDER_ITEMS)),
        "dim_customers": customer_dimension(read(CUSTOMERS)),
        "dim_products": product_dimension(read(PRODUCTS)),
        "dim_sellers": seller_dimension(read(SELLERS), read(GEOLOCATION)),
    }
