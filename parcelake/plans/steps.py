"""Pipeline steps. Each reads one lakehouse layer and overwrites tables in the next."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha1, substring, when

from parcelake.lakehouse import Lakehouse
from parcelake.operators.joins import lookup_join
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.session import run_concurrently
from parcelake.sources import inbox
from parcelake.sources.datasets import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Dataset,
)
from parcelake.sources.deliveries import Delivery

log = logging.getLogger(__name__)

LANDING_PREFIX = "inbox"


class StoredTable(NamedTuple):
    layer: str
    table_name: str
    row_count: int


def land(
    lake: Lakehouse, delivery: Delivery, datasets: Sequence[Dataset]
) -> list[StoredTable]:
    """Write the delivered datasets to the raw zone as CSV with a header row."""

    def land_dataset(dataset: Dataset) -> StoredTable:
        row_count = lake.raw.replace(
            dataset.name, delivery.as_delivered(dataset, lake.strict)
        )
        log.info("Landed %d rows of %s", row_count, dataset.name)
        return StoredTable("raw", dataset.name, row_count)

    return run_concurrently(lake.spark, land_dataset, datasets)


def land_files(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Write unparsed CSV lines to the raw zone, partitioned by file, and read them back.

    A redelivered file overwrites its partition; other files from earlier deliveries are retained.
    The partition value is the file name. Names that are too long or contain special characters
    are sanitized, truncated and suffixed with a hash.
    """
    location = lake.raw.path(LANDING_PREFIX)
    file_path = col("file_path")
    safe_name = substring(regexp_replace(file_path, "[^A-Za-z0-9_.-]", "_"), 1, 100)
    partition = when(safe_name == file_path, file_path).otherwise(
        concat_ws("-", safe_name, sha1(file_path))
    )
    csv_df = inbox.csv_files(lines).withColumn("file", partition)
    writer = (
        csv_df.hint("rebalance", "file").write.partitionBy("file").mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(location)
    landed_df = lake.spark.read.schema(csv_df.schema).parquet(location)
    partitions_df = materialize(
        csv_df.select("file_path").distinct().select(partition.alias("file"))
    )
    return lookup_join(landed_df, partitions_df, "file", "left_semi").drop("file")


@dataclass(frozen=True)
class Step:
    """Builds a table from the raw datasets in ``needs``, or from the ``from_silver`` table if set.

    The result is written to ``silver``, ``gold`` or both. If both are set, gold is loaded from
    silver, so the CSV is parsed once and both layers contain the same rows.
    """

    name: str
    needs: tuple[Dataset, ...]
    build: Callable[..., DataFrame]
    silver: str | None = None
    gold: str | None = None
    from_silver: str | None = None

    def run(self, lake: Lakehouse) -> list[StoredTable]:
        df, outputs = self.build(*self._inputs(lake)), []
        if self.silver:
            row_count = lake.silver.replace(self.silver, df)
            outputs.append(StoredTable("silver", self.silver, row_count))
        if self.gold:
            gold_df = lake.silver.read(self.silver) if self.silver else df
            outputs.append(
                StoredTable(
                    "gold", self.gold, lake.warehouse.replace(self.gold, gold_df)
                )
            )
        source = (
            f"silver {self.from_silver}"
            if self.from_silver
            else f"raw {self.needs[0].name}"
        )
        log.info(
            "Step %s read %d rows from %s", self.name, outputs[-1].row_count, source
        )
        return outputs

    def _inputs(self, lake: Lakehouse) -> list[DataFrame]:
        if self.from_silver:
            return [lake.silver.read(self.from_silver)]
        return [_read_raw(lake, dataset) for dataset in self.needs]


def _read_raw(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    df = lake.raw.read_typed(dataset, lake.strict)
    return df.distinct() if lake.deduplicate and dataset.key else df


SILVER_ORDERS = Step(
    "silver_orders", (ORDERS,), star.with_purchase_date, silver="orders"
)
FACT_ORDERS = Step(
    "fact_orders",
    (ORDERS,),
    star.with_delivery_delay,
    gold="fact_orders",
    from_silver="orders",
)
DIM_CUSTOMERS = Step(
    "dim_customers", (CUSTOMERS,), star.customer_dimension, "customers", "dim_customers"
)
DIM_PRODUCTS = Step(
    "dim_products", (PRODUCTS,), star.product_dimension, "products", "dim_products"
)
FACT_ITEMS = Step("fact_items", (ORDER_ITEMS,), star.item_fact, "items", "fact_items")
DIM_SELLERS = Step(
    "dim_sellers",
    (SELLERS, GEOLOCATION),
    star.seller_dimension,
    "sellers",
    "dim_sellers",
)

TABLE_STEPS = (
    SILVER_ORDERS,
    FACT_ORDERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ITEMS,
    DIM_SELLERS,
)
