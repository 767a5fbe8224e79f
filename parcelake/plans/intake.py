"""Raw CSV ingestion: landing, schema inference, permissive parsing and quarantine.

Functions with a ``lines`` parameter accept any DataFrame of lines, such as the one that
``inbox.read_lines`` returns for a directory. The jobs read the ``inbox_lines`` table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    min_by,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from parcelake.functions.delivery import DELAY
from parcelake.functions.parsing import (
    INFERRED_TYPES,
    inferred_type,
    named,
    parse,
    unquote,
)
from parcelake.lakehouse import Lakehouse
from parcelake.plans import star, steps
from parcelake.plans.refresh import refresh, table_sizes
from parcelake.sources import inbox
from parcelake.sources.datasets import (
    INBOX_LINES,
    INBOX_NEXT_LINES,
    ORDER_ITEMS,
    ORDERS,
    PURCHASED,
    Dataset,
)
from parcelake.sources.deliveries import InboxDelivery, ParquetDelivery

# Output columns for values whose type is not known in advance, and the SQL types each accepts.
VALUE_COLUMNS = {
    "whole_value": ("bigint", "int"),
    "double_value": ("double",),
    "time_value": ("timestamp_ntz",),
    "text_value": ("string",),
}

# Field validation rules: (rejection reason, required SQL type, column name pattern).
FIELD_RULES = (
    ("bad_time", "timestamp_ntz", r"_(timestamp|at|date)\z"),
    ("bad_number", "double", r"\A(price|freight_value)\z|_(lat|lng)\z"),
    ("bad_integer", "int", r"\Aorder_item_id\z|_(prefix|length|qty|g|cm)\z"),
)


def _inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetDelivery(spark, data_dir).read(INBOX_LINES)


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land an unmodified copy of the inbox CSV files so that any load can be replayed.

    Returns one row per file in this delivery, with its header, data line count and size in UTF-8
    bytes, excluding line terminators.
    """
    landed = steps.land_files(Lakehouse(spark), _inbox_lines(spark, data_dir))
    return landed.groupBy("file_path").agg(
        min_by("line_text", "line_no").alias("header"),
        (count("*") - 1).alias("data_lines"),
        F.sum(octet_length("line_text")).alias("text_bytes"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the non-null count and the first type that fits all values, per CSV file and column."""
    lines = inbox.csv_files(lines)
    headers = inbox.read_headers(lines)
    fields = inbox.read_records(lines, headers).select(
        "file_path", posexplode("fields")
    )
    values = fields.select("file_path", "pos", unquote(col("col")).alias("value"))
    column_stats = values.groupBy("file_path", "pos").agg(
        count("value").alias("filled"), inferred_type(col("value")).alias("type")
    )
    columns = headers.select(
        "file_path", posexplode("columns").alias("pos", "column_name")
    )
    return columns.join(column_stats, ["file_path", "pos"], "left").select(
        "file_path",
        (col("pos") + 1).alias("position"),
        "column_name",
        zeroifnull("filled").alias("filled_values"),
        coalesce("type", lit("string")).alias("inferred_type"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column types that schema inference would assign to each file.

    Returns one row per file and header field. A single malformed value widens a column's type,
    possibly to string, which distinguishes a bad file from others in the same dataset.
    """
    return infer_types(_inbox_lines(spark, data_dir))


def read_leniently(
    lines: DataFrame, dataset: Dataset, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse ``<dataset>_*.csv`` into typed records, preceded by ``file_path`` and ``columns``.

    Malformed fields become null without dropping the row or affecting its other fields.
    """
    lines = inbox.csv_files(lines).filter(
        col("file_path").startswith(f"{dataset.name}_")
    )
    schema = dataset.schema_for([*dataset.columns, *extra_columns])
    records = inbox.read_records(lines, inbox.read_headers(lines))
    raw_fields = records.select("file_path", "columns", *map(inbox.field, schema.names))
    return raw_fields.withColumns(
        {
            field.name: parse(col(field.name), field.dataType.simpleString())
            for field in schema
        }
    )


def csv_items_lenient_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order items from dirty CSV files, setting malformed numeric fields to null.

    Returns one row per data line, including duplicates, with ``file_path`` and the item fact columns.
    """
    items = read_leniently(_inbox_lines(spark, data_dir), ORDER_ITEMS)
    return items.drop("columns", "shipping_limit_date")


def csv_orders_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files with different schemas into silver table ``inbox_orders``.

    Columns missing from a file are null. ``has_purchase_column`` distinguishes a missing purchase
    date column from an empty or malformed value.
    """
    orders = read_leniently(_inbox_lines(spark, data_dir), ORDERS, ["channel"])
    has_purchase = (array_position("columns", PURCHASED) > 0).alias(
        "has_purchase_column"
    )
    inbox_orders = orders.select("file_path", has_purchase, *ORDERS.columns, "channel")
    silver = Lakehouse(spark).silver
    silver.replace("inbox_orders", star.with_purchase_date(inbox_orders, strict=False))
    return silver.read("inbox_orders")


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return data lines with ``faults``: empty, a field count mismatch, or the first invalid field."""

    def build_check(name: Column, index: Column) -> Column:
        reasons = (
            when(name.rlike(pattern), reason) for reason, _, pattern in FIELD_RULES
        )
        return _error_struct(coalesce(*reasons), name, index)

    def fails_check(check: Column) -> Column:
        value = unquote(get("fields", check["index"]))
        parse_failures = (
            when(check["reason"] == reason, parse(value, sql_type).isNull())
            for reason, sql_type, _ in FIELD_RULES
        )
        return coalesce(*parse_failures) & value.isNotNull()

    checks = F.filter(
        transform("columns", build_check), lambda check: check["reason"].isNotNull()
    )
    count_error = _error_struct(lit("field_count"), lit(None), lit(None))
    errors = when(size("fields") != size("columns"), array(count_error)).otherwise(
        F.slice(F.filter("checks", fails_check), 1, 1)
    )
    records = inbox.read_records(lines, headers.withColumn("checks", checks))
    return records.select(*INBOX_LINES.columns, errors.alias("faults"))


def _error_struct(reason: Column, column_name: Column, index: Column) -> Column:
    return struct(
        reason.alias("reason"), column_name.alias("column_name"), index.alias("index")
    )


def quarantine_lines(
    lake: Lakehouse, lines: DataFrame
) -> tuple[DataFrame, InboxDelivery]:
    """Validate CSV data lines and return the rejected lines and a delivery of the accepted ones.

    Writes them to quarantine table ``rejected_lines`` and silver table ``accepted_lines``, the
    latter partitioned by dataset.
    """
    lines = inbox.csv_files(lines)
    headers = inbox.read_headers(lines)
    checked = validate_lines(lines, headers)
    rejected = checked.select(
        "file_path", "line_no", inline("faults"), "line_text"
    ).drop("index")
    valid_lines = checked.filter("size(faults) = 0")
    accepted = valid_lines.select(*INBOX_LINES.columns, inbox.dataset_of_file())
    lake.quarantine.replace("rejected_lines", rejected)
    lake.silver.replace("accepted_lines", accepted, partition_by=["dataset"])
    delivery = InboxDelivery(lake.silver.read("accepted_lines"), headers)
    return lake.quarantine.read("rejected_lines"), delivery


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return an error report for the data provider.

    Returns one row per rejected line. ``reason`` is 'field_count' or the ``FIELD_RULES`` reason for
    the first invalid field. Empty fields always pass validation.
    """
    rejected, _ = quarantine_lines(Lakehouse(spark), _inbox_lines(spark, data_dir))
    return rejected


def inbox_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse from the valid lines of dirty CSV files and return the table sizes.

    CSV files that match no known export are listed in quarantine table ``unknown_files``.
    """
    lake = Lakehouse(spark)
    _, accepted = quarantine_lines(lake, _inbox_lines(spark, data_dir))
    unknown_files = accepted.headers.filter(inbox.dataset_of_file() == inbox.NO_DATASET)
    lake.quarantine.replace(
        "unknown_files", unknown_files.select("file_path", "columns")
    )
    return table_sizes(spark, refresh(lake, accepted))


def undeclared_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next delivery's orders, preserving undeclared columns, and unpivot those columns.

    Each undeclared column gets the narrowest type that fits its values in all valid lines. Returns
    one row per gold fact row and undeclared column, with the value in the ``VALUE_COLUMNS`` column
    that matches its type.
    """
    lake = Lakehouse(spark)
    lines = inbox.filter_dataset_lines(
        ParquetDelivery(spark, data_dir).read(INBOX_NEXT_LINES), ORDERS
    )
    steps.land(lake, quarantine_lines(lake, lines)[1], [ORDERS])
    steps.SILVER_ORDERS.run(lake)
    steps.FACT_ORDERS.run(lake)

    def to_struct(name: str, sql_type: str, value: Column) -> Column:
        type_name = {dtype: label for label, dtype in INFERRED_TYPES.items()}.get(
            sql_type, sql_type
        )
        values = (
            (value if sql_type in types else lit(None)).cast(types[0]).alias(column)
            for column, types in VALUE_COLUMNS.items()
        )
        metadata = lit(name).alias("column_name"), lit(type_name).alias("column_type")
        return struct(*metadata, *values)

    fact, declared = lake.warehouse.read("fact_orders"), {*ORDERS.columns, DELAY}
    structs = [
        to_struct(name, dtype, named(name))
        for name, dtype in fact.dtypes
        if name not in declared
    ]
    if not structs:
        fact, structs = fact.limit(0), [to_struct("", "string", lit(None))]
    return fact.select("order_id", inline(array(*structs)))
