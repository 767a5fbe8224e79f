"""Tests for the lakehouse tables written by the intake and cleansing jobs."""

from datetime import datetime
from parcelake.lakehouse import Lakehouse
from parcelake.plans import cleansing, intake, steps
from parcelake.sources import inbox
from parcelake.sources.datasets import EXPORTS, INBOX_LINES
from tests.support import (
    query_duckdb,
    assert_same_rows,
    assert_same_table,
    settings,
    write_rows,
)

CSV_LINES = "FROM inbox_lines WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'"


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "long a+b%20é.csv": [f"line {n}" * (n % 5) for n in range(3000)],
        "b.txt": ["", " x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "c.csv").write_text("ignored")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines = inbox.read_lines(spark, tmp_path)
    expected = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    assert_same_rows(lines, expected)


def test_landing_preserves_raw_lines_and_overwrites_per_file(
    spark, awkward_dir, lake_root
):
    intake.raw_ingest(spark, awkward_dir)
    intake.raw_ingest(spark, awkward_dir)
    assert (lake_root / "raw" / "inbox" / "file=orders_0000.csv").is_dir()
    replacement_df = spark.createDataFrame(
        [("orders_0000.csv", 1, "new")], INBOX_LINES.schema
    )
    other_files_query = f"{CSV_LINES} AND file_path <> 'orders_0000.csv'"
    expected = query_duckdb(
        awkward_dir, f"{other_files_query} UNION SELECT 'orders_0000.csv', 1, 'new'"
    )
    assert_same_rows(steps.land_files(Lakehouse(spark), replacement_df), replacement_df)
    assert_same_table(
        spark.read.parquet(str(lake_root / "raw" / "inbox")).drop("file"), expected
    )


def test_landing_handles_long_file_names_and_empty_input(spark, empty_dir, lake_root):
    rows = [(f"{'заказы é%' * 30}{suffix}.csv", 1, "id") for suffix in "аб"]
    lines_df = spark.createDataFrame(rows, INBOX_LINES.schema)
    assert_same_rows(steps.land_files(Lakehouse(spark), lines_df), rows)
    assert intake.raw_ingest(spark, empty_dir).isEmpty()


def test_undeclared_columns_propagate_to_gold_with_inferred_types(
    spark, tmp_path, caplog
):
    files = {
        "orders.csv": [
            "order_id,fee,code,seen.on,none",
            "o1,2,007,2024-01-02 03:04:05,",
            "o0,bad",
        ],
        "orders_1.csv": ["code,order_id,fee,big", "x,o2,0.5,3000000000"],
        "ordersets_1.csv": ["order_id,other", "o3,1"],
    }
    rows = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    write_rows(tmp_path / "inbox_next_lines.parquet", INBOX_LINES, rows)
    with caplog.at_level("INFO", "parcelake"):
        undeclared_df = intake.undeclared_order_columns(spark, str(tmp_path))
    nulls = (None,) * 4
    assert_same_rows(
        undeclared_df,
        [
            ("o1", "big", "bigint", *nulls),
            ("o1", "code", "string", None, None, None, "007"),
            ("o1", "fee", "double", None, 2.0, None, None),
            ("o1", "none", "string", *nulls),
            (
                "o1",
                "seen.on",
                "timestamp",
                None,
                None,
                datetime(2024, 1, 2, 3, 4, 5),
                None,
            ),
            ("o2", "big", "bigint", 3_000_000_000, None, None, None),
            ("o2", "code", "string", None, None, None, "x"),
            ("o2", "fee", "double", None, 0.5, None, None),
            ("o2", "none", "string", *nulls),
            ("o2", "seen.on", "timestamp", *nulls),
        ],
    )
    assert "Step fact_orders read 2 rows from silver orders" in caplog.messages


def test_each_data_line_is_either_accepted_or_rejected(spark, awkward_dir, lake_root):
    intake.csv_quarantine(spark, awkward_dir)
    rejected_df = intake.csv_quarantine(spark, awkward_dir).select(INBOX_LINES.columns)
    data_lines_query = f"""{CSV_LINES}
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) AND line_text <> ''"""
    combined_df = (
        Lakehouse(spark)
        .silver.read("accepted_lines")
        .drop("dataset")
        .union(rejected_df)
    )
    assert_same_table(combined_df, query_duckdb(awkward_dir, data_lines_query))


def test_each_order_is_either_valid_or_quarantined(spark, awkward_dir, lake_root):
    cleansing.order_validation(spark, awkward_dir)
    lake = Lakehouse(spark)
    invalid_df = lake.quarantine.read("invalid_orders").drop("rules")
    expected = query_duckdb(awkward_dir, "SELECT DISTINCT * FROM raw_orders")
    assert_same_table(lake.silver.read("valid_orders").union(invalid_df), expected)


def test_silver_tables_contain_deduplicated_exports(spark, awkward_dir, lake_root):
    cleansing.silver_deduplicate(spark, awkward_dir)
    for dataset in EXPORTS:
        expected = query_duckdb(awkward_dir, f"SELECT DISTINCT * FROM {dataset.table}")
        assert_same_table(Lakehouse(spark).silver.read(dataset.table), expected)
