"""Test helpers for writing small exports, querying them with DuckDB and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from parcelake.sources.datasets import EXPORTS, INBOX_LINES, ORDER_UPDATES

DATASETS = (*EXPORTS, ORDER_UPDATES, INBOX_LINES)

# Synthetic CSV data for the six exports.
CSV_EXPORTS = {
    "orders": (
        "order_id,customer_id,order_purchase_timestamp,"
        "order_delivered_customer_date,order_estimated_delivery_date\n"
        "o1,c1,2024-07-24 23:59:59,2024-08-02 00:00:01,2024-08-01 00:00:00\n"
        "o2,c1,,,2024-08-01 00:00:00\n"
    ),
    "order_items": (
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\r\n"
        + "o1,1,p1,s1,2024-07-30 00:00:00,10.5,2\r\n" * 2
    ),
    "customers": (
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        '"c1","b1","01037","vila ""nova"", sul",AA\n'
    ),
    "products": 'product_id,product_category_name\np1,\np2,""\np3, \n',
    "sellers": (
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
        "s1,01037,porto,AA\ns2,,porto,AA\n"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng\n"
        "01037,-10,-45\n01037,-10,-45\n1037,-40,-45\n01037,,-45\n,1,1\n"
    ),
}


def write_csv_exports(folder, pattern="{dataset}.csv", without=None):
    folder.mkdir(exist_ok=True)
    for name in CSV_EXPORTS.keys() - {without}:
        (folder / pattern.format(dataset=name)).write_text(CSV_EXPORTS[name])
    return folder


def write_rows(path, dataset, rows):
    """Write Parquet atomically via a hidden file, so a running stream never reads a partial file."""
    temp_path = Path(path).with_name(".unfinished")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(dataset.columns, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(dataset.schema)), temp_path
    )
    temp_path.rename(path)


def write_exports(folder, **rows_by_name):
    """Write all datasets, leaving unspecified ones empty and padding short rows with nulls."""
    for dataset in DATASETS:
        rows = rows_by_name.pop(dataset.name, [])
        write_rows(Path(folder, f"{dataset.table}.parquet"), dataset, rows)
    assert not rows_by_name
    return str(folder)


def connect_duckdb(data_dir, query=None):
    """Connect to DuckDB and load the tables in ``data_dir``, or only those named in ``query``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if query is None or path.stem in query:
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{source}'")
    return connection


def query_duckdb(data_dir, query):
    return pa.table(connect_duckdb(data_dir, query).sql(query))


def sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        floats = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, result), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows."""
    actual = actual.toArrow()
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values):
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def assert_scalable(df):
    """Assert the plan has no Cartesian or nested loop join, row-wise Python UDF or unpartitioned window."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    unpartitioned_window = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
    assert not re.search(
        f"Cartesian|NestedLoop|BatchEvalPython|{unpartitioned_window}", plan
    ), plan


def final_plan(df):
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df):
    """Run the query and return the number of rows read by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def measure_shuffle(spark, job):
    """Return the ``rows`` and uncompressed ``bytes`` shuffled by ``job`` and its intermediate writes."""
    totals = Counter()
    original_write = DataFrameWriter.parquet

    def accumulate_metrics(node):
        if node.nodeName() == "Exchange":
            totals["rows"] += node.metrics().apply("shuffleRecordsWritten").value()
            totals["bytes"] += node.metrics().apply("dataSize").value()
        for i in range(node.children().size()):
            accumulate_metrics(node.children().apply(i))

    def measure(df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        accumulate_metrics(plan)

    def measure_and_write(writer, path):
        measure(writer._df)
        original_write(writer, path)

    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides), patch.object(
        DataFrameWriter, "parquet", measure_and_write
    ):
        measure(job())
    return totals


def min_distance_sum(points):
    """Return the minimum sum of distances to the points, using a coarse-to-fine grid search."""
    points = np.array(points, dtype=float)
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 7)] * 2), axis=-1).reshape(
        -1, 2
    )
    best = np.median(points, axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(45):
        candidates = best + offsets * radius
        costs = np.linalg.norm(candidates[:, None] - points, axis=2).sum(axis=1)
        best = candidates[costs.argmin()]
        radius = radius * 0.6
    return costs.min()
