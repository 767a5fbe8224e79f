"""Extracts of data not covered by the star schema, and standalone loads of individual exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, lit

from parcelake.functions.delivery import delivery_delay
from parcelake.functions.parsing import cast_column
from parcelake.functions.text import category_name
from parcelake.lakehouse import Lakehouse
from parcelake.operators.joins import lookup_join
from parcelake.plans import star, steps
from parcelake.sources.datasets import (
    CUSTOMERS,
    DELIVERED,
    EXPORTS,
    GEOLOCATION,
    MILESTONES,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCT_MEASURES,
    PRODUCTS,
    PROMISED,
    PURCHASED,
)
from parcelake.sources.deliveries import ParquetDelivery


def items_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order items as CSV, read them with schema inference, and build the item fact."""
    lake = Lakehouse(spark)
    steps.land(lake, ParquetDelivery(spark, data_dir), [ORDER_ITEMS])
    return star.item_fact(
        lake.raw.read(ORDER_ITEMS.name, infer_types=True), lake.strict
    )


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geocoded points into silver via the raw zone. A refresh stores only centroids."""
    lake = Lakehouse(spark)
    steps.land(lake, ParquetDelivery(spark, data_dir), [GEOLOCATION])
    lake.silver.replace(GEOLOCATION.name, lake.raw.read_typed(GEOLOCATION, lake.strict))
    return lake.silver.read(GEOLOCATION.name)


def silver_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver copy of the order change feed, dropping exact duplicates."""
    silver = Lakehouse(spark).silver
    updates = ParquetDelivery(spark, data_dir).read(ORDER_UPDATES)
    silver.replace(ORDER_UPDATES.name, updates.distinct())
    return silver.read(ORDER_UPDATES.name)


def export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's row count, for reconciliation with the source system before a load."""
    source = ParquetDelivery(spark, data_dir)
    counts = (
        source.read(dataset).agg(lit(dataset.table), count("*")) for dataset in EXPORTS
    )
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def shipping_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's carrier handover deadline for each item, which the item fact omits."""
    items = ParquetDelivery(spark, data_dir).read(ORDER_ITEMS)
    return items.select("seller_id", *ORDER_ITEMS.key, "shipping_limit_date")


def geocoded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoded points with columns renamed to match the customer dimension."""
    points = ParquetDelivery(spark, data_dir).read(GEOLOCATION)
    return points.toDF("zip_code", "lat", "lng", "city", "state")


def order_versions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed with the purchase timestamp cast to a date, as in silver orders."""
    return star.with_purchase_date(
        ParquetDelivery(spark, data_dir).as_delivered(ORDER_UPDATES)
    )


def order_versions_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the delivery delay to every version in the change feed, to audit delay corrections."""
    return star.with_delivery_delay(
        ParquetDelivery(spark, data_dir).read(ORDER_UPDATES)
    )


def milestone_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's milestones as dates, for joining to a date dimension."""
    dates = (cast_column(milestone, "date") for milestone in (*MILESTONES, PROMISED))
    return ParquetDelivery(spark, data_dir).read(ORDERS).select("order_id", *dates)


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's promised and actual lead time and delivery delay, in calendar days."""
    orders = ParquetDelivery(spark, data_dir).read(ORDERS)
    return orders.select(
        "order_id",
        datediff(PROMISED, PURCHASED).alias("promised_days"),
        datediff(DELIVERED, PURCHASED).alias("actual_days"),
        delivery_delay(),
    )


def product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's measures cast to double, for numerical tools."""
    measures = (cast_column(measure, "double") for measure in PRODUCT_MEASURES)
    return (
        ParquetDelivery(spark, data_dir).read(PRODUCTS).select("product_id", *measures)
    )


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with all columns, filling missing categories with the default."""
    products = ParquetDelivery(spark, data_dir).read(PRODUCTS)
    return products.withColumn("product_category_name", category_name())


def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with the country, which map tools need to geocode a city."""
    customers = ParquetDelivery(spark, data_dir).read(CUSTOMERS)
    return star.with_country(star.customer_dimension(customers))


def customer_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with unweighted zip code centroids, computed as for sellers."""
    source = ParquetDelivery(spark, data_dir)
    customers = star.customer_dimension(source.read(CUSTOMERS))
    return lookup_join(
        customers, star.zip_centroids(source.read(GEOLOCATION)), "zip_code"
    )
