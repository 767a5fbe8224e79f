"""Silver-layer cleansing: deduplication, latest versions, order validation, city normalization."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from parcelake.functions.delivery import status_not_in
from parcelake.functions.text import normalize_text
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import Marketplace
from parcelake.operators.dedupe import count_duplicates, get_latest_records
from parcelake.operators.joins import lookup_join
from parcelake.session import run_concurrently
from parcelake.sources.datasets import (
    DELIVERED,
    EXPORTS,
    MILESTONES,
    ORDER_UPDATES,
    ORDERS,
    PROMISED,
    PURCHASED,
    STATUSES,
    VERSION,
    Dataset,
)
from parcelake.sources.deliveries import ParquetDelivery


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of each export to silver and return row counts per table.

    Rows are duplicates only if all columns match exactly. ``repeated_rows`` is the number of
    distinct rows that occur more than once.
    """
    source = ParquetDelivery(spark, data_dir)
    silver = Lakehouse(spark).silver

    def deduplicate(dataset: Dataset) -> dict[str, object]:
        observation = Observation()
        rows_in = zeroifnull(F.sum("copies"))
        deduplicated = count_duplicates(source.read(dataset)).observe(
            observation,
            rows_in.alias("rows_in"),
            count("*").alias("rows_out"),
            (rows_in - count("*")).alias("rows_removed"),
            count_if(col("copies") > 1).alias("repeated_rows"),
        )
        silver.replace(dataset.table, deduplicated.drop("copies"))
        return {"table_name": dataset.table, **observation.get}

    return spark.createDataFrame(
        pa.Table.from_pylist(run_concurrently(spark, deduplicate, EXPORTS))
    )


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the change feed, with its ``versions`` count.

    Versions are ordered by update time, then update id, regardless of arrival time. Values from
    different versions are never combined.
    """
    updates = Marketplace(spark, data_dir).once(
        ORDER_UPDATES, *ORDERS.columns, "updated_at"
    )
    latest = get_latest_records(
        updates, ["order_id"], VERSION, count("*").alias("versions")
    )
    return latest.select(*ORDERS.columns, "update_id", "updated_at", "versions")


def violated_rules() -> Column:
    """Return an array column with the names of the validation rules that an order violates."""
    milestone_times = array_compact(array(*MILESTONES))
    rules = {
        "missing_customer": isnull("customer_id"),
        "missing_purchase": isnull(PURCHASED),
        "missing_estimate": isnull(PROMISED),
        "unknown_status": status_not_in(STATUSES),
        "delivered_without_date": (col("order_status") == "delivered")
        & isnull(DELIVERED),
        "out_of_order": milestone_times != sort_array(milestone_times),
    }
    return array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders and separate the invalid ones from those usable for delivery metrics.

    Each order goes to either quarantine table ``invalid_orders`` or silver table ``valid_orders``.
    Returns one row per order and violated rule.
    """
    lake = Lakehouse(spark)
    orders = (
        ParquetDelivery(spark, data_dir)
        .read(ORDERS)
        .withColumn("rules", violated_rules())
    )
    lake.quarantine.replace(
        "invalid_orders", orders.filter("size(rules) > 0").distinct()
    )
    lake.silver.replace(
        "valid_orders", orders.filter("size(rules) = 0").drop("rules").distinct()
    )
    quarantined = lake.quarantine.read("invalid_orders")
    return quarantined.select("order_id", explode("rules").alias("rule"))


def city_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's city name to its most frequent spelling.

    Spellings that differ only in case, accents, whitespace or Unicode form share a ``city_key``.
    Returns one row per customer. Ties go to the lexicographically smallest spelling.
    """
    customers = Marketplace(spark, data_dir).customers(
        col("customer_city").alias("spelling")
    )
    spellings = customers.groupBy("spelling").count()
    spellings = spellings.withColumn("city_key", normalize_text("spelling"))
    canonical = spellings.groupBy("city_key").agg(
        min_by("spelling", struct(-col("count"), "spelling")).alias("city"),
        count("*").alias("spellings"),
    )
    cleaned = lookup_join(
        customers, lookup_join(spellings, canonical, "city_key"), "spelling"
    )
    return cleaned.select("customer_id", "city_key", "city", "spellings")
