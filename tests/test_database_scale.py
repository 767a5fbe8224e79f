"""Tests that JDBC table reads scale linearly with row count."""

from contextlib import closing

import pytest
from pyspark.sql import DataFrameReader

from parcelake.sources.database import Database
from tests.support import assert_same_rows


def fetch_warnings(spark, url, query):
    """Execute a query and return the first JDBC warning of each row that has one."""
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        result_set = connection.createStatement().executeQuery(query)
        warnings = []
        while result_set.next():
            if (warning := result_set.getWarnings()) is not None:
                warnings.append(warning.getMessage())
        return warnings


def test_partitioned_read_emits_no_truncation_warnings(spark, monkeypatch):
    database = Database.in_memory(spark)
    database.replace("ids", spark.range(100).selectExpr("md5(string(id)) AS id"))
    original_jdbc, queries = DataFrameReader.jdbc, []

    def jdbc_spy(reader, url, table, predicates, properties):
        for predicate in predicates or ["1 = 1"]:
            queries.append((url, f"SELECT * FROM {table} WHERE {predicate}"))
        return original_jdbc(
            reader, url, table, predicates=predicates, properties=properties
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc_spy)
    assert database.read("ids").rdd.getNumPartitions() == 8
    assert len(queries) > 8
    for url, query in queries:
        assert not fetch_warnings(spark, url, query), query


@pytest.mark.parametrize("letter", ["a", "é", "😀", " ", "'"])
def test_prefix_partitioning_reads_ids_of_any_length_once_without_truncation(
    spark, letter
):
    values = [letter * length for length in (0, 1, 2, 3, 3, 40_000)]
    rows = [(value,) for value in (None, *values, *(f"b{value}" for value in values))]
    database = Database.in_memory(spark)
    database.replace("ids", spark.createDataFrame(rows, "id string"))
    assert_same_rows(database.read("ids"), rows)
