"""Point-in-time order snapshots and change history for order statuses and buyer addresses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from parcelake.marketplace import BUYER_KEY, Marketplace, party_zip
from parcelake.operators.dedupe import get_latest_records
from parcelake.operators.ordered import runs
from parcelake.plans import star
from parcelake.sources.datasets import ORDER_UPDATES, ORDERS, PURCHASED, VERSION
from parcelake.sources.deliveries import ParquetDelivery


def fact_orders_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = date(2025, 1, 31),
    export_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Rebuild the order fact table as of the end of ``as_of_date``, to reproduce a closing report.

    ``as_of_date`` must not precede ``export_date``, the date the orders were exported.
    """
    if as_of_date < export_date:
        raise ValueError(
            f"The oldest state on record is that of {export_date}, not {as_of_date}."
        )
    tables = ParquetDelivery(spark, data_dir)
    updates = tables.read(ORDER_UPDATES).filter(to_date("updated_at") <= as_of_date)
    # Exported rows have a null version, so they sort before every update.
    versions = tables.read(ORDERS).unionByName(updates, allowMissingColumns=True)
    return star.order_fact(
        get_latest_records(versions, ["order_id"], VERSION).select(*ORDERS.columns)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history as numbered, contiguous validity periods.

    Consecutive versions with the same status form one period, which ends when the next begins. The
    current period has a null ``valid_to``.
    """
    market = Marketplace(spark, data_dir)
    updates = market.once(ORDER_UPDATES, "order_id", "order_status", "updated_at")
    periods = runs(updates, ["order_id"], VERSION, "order_status")
    return periods.withColumnsRenamed({"run_no": "period_no", "row_count": "versions"})


def buyer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's shipping zip history as a slowly changing dimension (SCD Type 2).

    A new version starts whenever an order's zip differs from the previous order's. Orders without
    a buyer, purchase timestamp or zip are excluded.
    """
    orders = Marketplace(spark, data_dir).buyer_orders(customer=[party_zip("customer")])
    orders_with_zip = orders.filter("customer_zip IS NOT NULL")
    return runs(
        orders_with_zip, [BUYER_KEY], [PURCHASED, "order_id"], "customer_zip"
    ).withColumnsRenamed(
        {"run_no": "version_no", "customer_zip": "zip_code", "row_count": "order_count"}
    )
