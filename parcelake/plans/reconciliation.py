"""Reconciliation of the stored star schema against the source exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, lit, struct, when

from parcelake.functions.parsing import named
from parcelake.lakehouse import Lakehouse
from parcelake.plans.star import GOLD_KEYS, gold_tables
from parcelake.session import run_concurrently
from parcelake.sources.deliveries import ParquetDelivery, PriorDelivery

# Mean coordinates vary slightly with floating-point summation order.
TOLERANCES = {"seller_lat": 1e-6, "seller_lng": 1e-6}


def reconcile(lake: Lakehouse, exports: ParquetDelivery) -> DataFrame:
    """Return one row per gold table key whose stored rows differ from those built from the exports.

    ``finding`` is the first that applies of 'missing', 'surplus', 'changed' (with
    ``changed_columns``) and 'copies' (only the row count differs). Comparisons are null-safe, and a
    missing table is treated as empty. No data is written.
    """
    findings = []
    for table, expected in gold_tables(exports, lake.deduplicate).items():
        stored = (
            lake.warehouse.read(table)
            if lake.warehouse.exists(table)
            else expected.limit(0)
        )
        findings.append(_compare(table, stored, expected))
    return reduce(DataFrame.union, findings)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from the prior exports and reconcile it against the current exports."""
    lake = Lakehouse.apart(spark)
    prior = gold_tables(PriorDelivery(spark, data_dir), lake.deduplicate)
    run_concurrently(
        spark, lambda table: lake.warehouse.replace(table, prior[table]), prior
    )
    return reconcile(lake, ParquetDelivery(spark, data_dir))


def _compare(table: str, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare both sides in one aggregation, so duplicates of a hot key are combined map-side.

    Per key, each side is represented by its min and max row, which differ only if its duplicates do.
    """
    keys = GOLD_KEYS[table]
    combined = expected.withColumn("_side", lit("expected")).unionByName(
        stored.withColumn("_side", lit("stored")), allowMissingColumns=True
    )
    columns = combined.drop("_side", *keys).columns
    aggregates = []
    for side in ("stored", "expected"):
        row = when(col("_side") == side, struct(*map(named, columns)))
        aggregates.append(count(row).alias(f"{side}_rows"))
        aggregates.append(array(F.min(row), F.max(row)).alias(side))

    def matches(name: str, bound_index: int) -> Column:
        stored_value, expected_value = (
            col(side)[bound_index][name] for side in ("stored", "expected")
        )
        is_close = (
            F.abs(stored_value - expected_value) <= TOLERANCES[name]
            if name in TOLERANCES
            else lit(False)
        )
        return stored_value.eqNullSafe(expected_value) | is_close.eqNullSafe(True)

    changed_columns = concat_ws(
        ",", *(when(~(matches(c, 0) & matches(c, 1)), c) for c in columns)
    )
    finding = (
        when(col("stored_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "surplus")
        .when(changed_columns != "", "changed")
        .when(col("stored_rows") != col("expected_rows"), "copies")
    )
    compared = combined.groupBy(*keys).agg(*aggregates).withColumn("finding", finding)
    return compared.filter("finding IS NOT NULL").select(
        lit(table).alias("table_name"),
        col(keys[0]).alias("record_id"),
        (col(keys[1]) if keys[1:] else lit(None).cast("int")).alias("order_item_id"),
        "finding",
        "stored_rows",
        "expected_rows",
        when(col("finding") == "changed", changed_columns).alias("changed_columns"),
    )
