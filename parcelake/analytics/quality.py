"""Data quality checks on the exports: column profiling, referential integrity and outliers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from parcelake.functions.geo import great_circle_km, is_valid_coordinate
from parcelake.functions.money import cents, cents_to_decimal
from parcelake.marketplace import Marketplace
from parcelake.operators.dedupe import count_duplicates
from parcelake.operators.joins import lookup_join
from parcelake.operators.quantiles import MEDIAN, cumulative_counts, quantile
from parcelake.scratch import materialize
from parcelake.sources.datasets import (
    CUSTOMERS,
    DOUBLE,
    EXPORTS,
    GEOLOCATION,
    INT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TEXT,
    TIME,
    Dataset,
)
from parcelake.sources.deliveries import ParquetDelivery

# Use one value column per data type so that profiled values keep their types and compare exactly.
_VALUE_COLUMN_TYPES = {"text": TEXT, "whole": INT, "number": DOUBLE, "time": TIME}

# One entry per join key: its column in each table, and the (child, parent) relations that use it.
_FOREIGN_KEY_GROUPS = (
    (
        {"items": (ORDER_ITEMS, "order_id"), "orders": (ORDERS, "order_id")},
        [("items", "orders"), ("orders", "items")],
    ),
    (
        {"items": (ORDER_ITEMS, "product_id"), "products": (PRODUCTS, "product_id")},
        [("items", "products")],
    ),
    (
        {"items": (ORDER_ITEMS, "seller_id"), "sellers": (SELLERS, "seller_id")},
        [("items", "sellers")],
    ),
    (
        {"orders": (ORDERS, "customer_id"), "customers": (CUSTOMERS, "customer_id")},
        [("orders", "customers")],
    ),
    (
        {
            "sellers": (SELLERS, "seller_zip_code_prefix"),
            "customers": (CUSTOMERS, "customer_zip_code_prefix"),
            "geolocation": (GEOLOCATION, "geolocation_zip_code_prefix"),
        },
        [("sellers", "geolocation"), ("customers", "geolocation")],
    ),
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the exports to catch anomalies before loading.

    Counts are exact and include duplicate rows. ``top_count``, the row count of the most frequent
    value, reveals hot keys, and ``max_length`` reveals oversized strings.
    """
    tables = ParquetDelivery(spark, data_dir)
    unpivoted = reduce(
        DataFrame.union,
        (_unpivot_values(tables.read(dataset), dataset) for dataset in EXPORTS),
    )
    value_counts = unpivoted.groupBy(
        "table_name", "column_name", *_VALUE_COLUMN_TYPES
    ).agg(F.sum("rows").alias("rows"))
    is_null = reduce(Column.__and__, map(isnull, _VALUE_COLUMN_TYPES))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(is_null, 0).otherwise(col("rows"))).alias("top_count"),
        F.max(length("text")).alias("max_length"),
    )


def _unpivot_values(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Unpivot to one row per value. A zero-count placeholder keeps empty tables in the profile."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(lit(0).alias("rows"))
    weighted_rows = df.withColumn("rows", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    typed_nulls = {
        value_col: lit(None).cast(dtype).alias(value_col)
        for value_col, dtype in _VALUE_COLUMN_TYPES.items()
    }
    value_structs = (
        struct(
            lit(field.name).alias("column_name"),
            *(
                (
                    col(field.name).alias(value_col)
                    if dtype == field.dataType
                    else typed_nulls[value_col]
                )
                for value_col, dtype in _VALUE_COLUMN_TYPES.items()
            ),
        )
        for field in dataset.schema
    )
    table_name = lit(dataset.table).alias("table_name")
    return weighted_rows.select(table_name, inline(array(*value_structs)), "rows")


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's referential integrity by counting rows an inner join would drop.

    Returns one row per relation, named ``<child>_<parent>``, with counts of the child rows whose
    key is null or missing from the parent.
    """
    tables = ParquetDelivery(spark, data_dir)
    return reduce(
        DataFrame.union,
        (_count_orphans(tables, *key_group) for key_group in _FOREIGN_KEY_GROUPS),
    )


def _count_orphans(
    tables: ParquetDelivery,
    key_columns: dict[str, tuple[Dataset, str]],
    relations: list[tuple[str, str]],
) -> DataFrame:
    """Count orphans for all relations on a key from one per-key aggregation, avoiding joins."""
    key_dfs = (
        tables.read(dataset).select(col(column).alias("key"), lit(name).alias("table"))
        for name, (dataset, column) in key_columns.items()
    )
    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key")
        .agg(*(count_if(col("table") == name).alias(name) for name in key_columns))
    )

    def summarize_relation(child: str, parent: str) -> Column:
        child_rows = col(child)
        is_orphan = isnotnull("key") & (child_rows > 0) & (col(parent) == 0)
        return struct(
            lit(f"{child}_{parent}").alias("relation"),
            zeroifnull(F.sum(child_rows)).alias("child_rows"),
            zeroifnull(F.sum(when(isnull("key"), child_rows))).alias("null_keys"),
            zeroifnull(F.sum(when(is_orphan, child_rows))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    summaries = array(*(summarize_relation(*relation) for relation in relations))
    return key_counts.agg(summaries.alias("summaries")).select(inline("summaries"))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Return order lines whose price is a likely data entry error.

    ``reason`` is 'not_positive', or 'high' or 'low' if the price differs by more than a factor of
    ``factor`` from ``usual_price``, the lower median of the product's positive prices.
    """
    price = col("cents")
    median_price = col("usual_cents")
    lines = Marketplace(spark, data_dir).lines(
        "product_id", cents("price").alias("cents")
    )
    lines = materialize(lines)
    valid_lines = lines.filter((price > 0) & isnotnull("product_id"))
    medians = (
        cumulative_counts(valid_lines, ["product_id"], "cents")
        .groupBy("product_id")
        .agg(quantile("cents", MEDIAN).alias("usual_cents"))
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > median_price * factor, "high")
        .when(price * factor < median_price, "low")
    )
    classified_lines = lookup_join(lines, medians, "product_id").select(
        *ORDER_ITEMS.key,
        "product_id",
        cents_to_decimal(price).alias("price"),
        when(median_price.isNotNull(), cents_to_decimal(median_price)).alias(
            "usual_price"
        ),
        reason.alias("reason"),
    )
    return classified_lines.filter("reason IS NOT NULL")


def geolocation_outliers(
    spark: SparkSession, data_dir: str, limit_km: float = 100
) -> DataFrame:
    """Find geocoding errors that distort zip centroids.

    Returns one row per distinct point flagged as 'out_of_range' (invalid coordinates) or 'far'
    (more than ``limit_km`` from the median latitude and longitude of its zip's valid points).
    """
    points = Marketplace(spark, data_dir).points()
    coordinates = points.filter(is_valid_coordinate()).unpivot(
        "zip_code", ["lat", "lng"], "axis", "degrees"
    )
    medians = (
        cumulative_counts(coordinates, ["zip_code", "axis"], "degrees")
        .groupBy("zip_code")
        .pivot("axis", ["lat", "lng"])
        .agg(quantile("degrees", MEDIAN))
    )
    zip_centers = materialize(medians.toDF("zip_code", "centre_lat", "centre_lng"))
    distance = when(
        is_valid_coordinate(), great_circle_km("lat", "lng", "centre_lat", "centre_lng")
    )
    classified_points = lookup_join(points, zip_centers, "zip_code").select(
        *points.columns,
        when(~is_valid_coordinate(), "out_of_range")
        .when(distance > limit_km, "far")
        .alias("reason"),
        distance.alias("distance_km"),
    )
    return count_duplicates(classified_points.filter("reason IS NOT NULL"))
