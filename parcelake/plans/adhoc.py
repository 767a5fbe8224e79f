"""Ad hoc SQL queries over the star schema, for analysis not covered by the reports."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from parcelake.lakehouse import Lakehouse
from parcelake.plans.star import GOLD_TABLES, gold_tables
from parcelake.sources.deliveries import ParquetDelivery

EXAMPLE_QUERY = (
    files(__package__) / "sql" / "sales_by_category_and_reach.sql"
).read_text()


def run_query(lake: Lakehouse, query: str, **parameters: object) -> DataFrame:
    """Run Spark SQL against the five gold tables, binding ``:name`` markers to ``parameters``."""
    for table in GOLD_TABLES:
        lake.warehouse.read(table).createOrReplaceTempView(table)
    return lake.spark.sql(query, args=parameters)


def star_sql_adhoc(
    spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY
) -> DataFrame:
    """Run an ad hoc SQL query against the fact and dimension tables without writing any data.

    Uses the configured warehouse if it has been loaded, and falls back to views over the exports.
    """
    lake = Lakehouse(spark)
    if all(map(lake.warehouse.exists, GOLD_TABLES)):
        return run_query(lake, query)
    for table, df in gold_tables(
        ParquetDelivery(spark, data_dir), lake.deduplicate
    ).items():
        df.createOrReplaceTempView(table)
    return spark.sql(query)
