"""Dimension surrogate keys that are stable across loads, and the order item fact that uses them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, struct, when

from parcelake.lakehouse import Lakehouse
from parcelake.operators.joins import lookup_join
from parcelake.operators.ordered import scan_in_order
from parcelake.scratch import materialize, scratch_scope
from parcelake.session import run_concurrently
from parcelake.sources.datasets import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Dataset,
)
from parcelake.sources.deliveries import ParquetDelivery, PriorDelivery
from parcelake.sources.keyed_table import KeyedTable

UNKNOWN_MEMBER = 0


class KeyedDimension:
    """An SCD Type 1 dimension that retains a surrogate key for every natural key ever loaded.

    The unknown member has surrogate key 0 and a null natural key. Each load is a single commit, so
    a failed load leaves the keys unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        self.dataset = dataset
        (self.id,) = dataset.key
        self.key = f"{self.id.removesuffix('_id')}_key"
        schema = f"{self.key} bigint, {dataset.schema.toDDL()}"
        self.table = KeyedTable(spark, folder, schema, [self.id])

    def load(self, delivery: ParquetDelivery) -> None:
        """Upsert new and changed members. New ones get the next surrogate keys, in id order."""
        source_df = delivery.read(self.dataset).filter(isnotnull(self.id))
        attributes = struct(*self.dataset.columns)
        target_df = self.table.read()
        max_key = target_df.agg(F.max(self.key)).first()[0]
        with scratch_scope(self.table.spark):
            if max_key is None:
                new_df = source_df.distinct()
                unknown_df = self.table.spark.range(
                    UNKNOWN_MEMBER, UNKNOWN_MEMBER + 1, 1, 1
                )
                keyed_df = unknown_df.toDF(self.key)
            else:
                existing_df = target_df.select(
                    self.id, self.key, attributes.alias("before")
                )
                joined_df = lookup_join(source_df, existing_df, self.id)
                changed_df = joined_df.filter(~equal_null(attributes, "before"))
                upserts_df = materialize(changed_df.drop("before").distinct())
                new_df, keyed_df = upserts_df.filter(
                    isnull(self.key)
                ), upserts_df.dropna(subset=self.key)
            inserts_df = self._numbered(new_df, max_key or UNKNOWN_MEMBER)
            self.table.commit(
                self.table.next_commit(), inserts_df.unionByName(keyed_df, True)
            )

    def _numbered(self, new_df: DataFrame, max_key: int) -> DataFrame:
        counted_df = new_df.select(*self.dataset.columns, lit(1).alias("members"))
        numbered_df = scan_in_order(counted_df, [], [self.id], sums=["members"])
        return numbered_df.withColumn(self.key, col("running_members") + max_key)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add each row's surrogate key, defaulting to the unknown member."""
        keys_df = self.table.read().select(self.id, self.key)
        return lookup_join(df, keys_df, self.id).fillna({self.key: UNKNOWN_MEMBER})


def _deduplicate_with_surrogate_keys(
    df: DataFrame, *dimensions: KeyedDimension
) -> DataFrame:
    """Deduplicate ``df`` and replace each dimension's natural key with its surrogate key.

    Natural keys are nulled out once resolved, so each shuffle is narrower than the last.
    Unmatched natural keys share one surrogate key, so they are retained until after deduplication.
    """
    for dimension in dimensions:
        unmatched_id = when(col(dimension.key) == UNKNOWN_MEMBER, col(dimension.id))
        df = dimension.resolve(df).withColumn(dimension.id, unmatched_id)
    return df.distinct().drop(*(dimension.id for dimension in dimensions))


def star_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions from the prior then the current exports, and write the keyed fact table.

    The grain is one row per order item. Null or unmatched foreign keys map to surrogate key 0.
    """
    gold = Lakehouse.apart(spark).gold

    def load_dimension(dataset: Dataset) -> KeyedDimension:
        dimension = KeyedDimension(spark, gold.path(f"keyed_{dataset.name}"), dataset)
        dimension.load(PriorDelivery(spark, data_dir))
        dimension.load(ParquetDelivery(spark, data_dir))
        return dimension

    customers, products, sellers = run_concurrently(
        spark, load_dimension, (CUSTOMERS, PRODUCTS, SELLERS)
    )
    delivery = ParquetDelivery(spark, data_dir)
    measures = ("price", "freight_value")
    orders_df = _deduplicate_with_surrogate_keys(
        delivery.read(ORDERS).select(*ORDERS.key, "customer_id"), customers
    )
    items_df = delivery.read(ORDER_ITEMS).select(
        *ORDER_ITEMS.key, "product_id", "seller_id", *measures
    )
    items_df = lookup_join(
        _deduplicate_with_surrogate_keys(items_df, sellers, products),
        orders_df,
        "order_id",
    )
    items_df = items_df.fillna({customers.key: UNKNOWN_MEMBER})
    surrogate_keys = (customers.key, products.key, sellers.key)
    gold.replace(
        "keyed_fact_items",
        items_df.select(*ORDER_ITEMS.key, *surrogate_keys, *measures),
    )
    return gold.read("keyed_fact_items")
