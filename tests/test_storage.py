"""Test lakehouse settings, storage zones, the database, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from parcelake.lakehouse import Lakehouse
from parcelake.scratch import new_scratch_folder, materialize, scratch_scope
from parcelake.sources.database import Database
from parcelake.sources.keyed_table import KeyedTable
from parcelake.sources.zones import CsvZone, ParquetZone
from tests.support import assert_same_rows, rows_scanned, settings


def test_zone_paths_use_lakehouse_root_unless_overridden(spark):
    with settings(spark, {"spark.parcelake.root": "s3a://lake/"}):
        lake = Lakehouse(spark, {"raw.root": "s3a://landing"})
    assert lake.raw.path("orders") == "s3a://landing/orders"
    assert lake.silver.path("sellers") == "s3a://lake/silver/sellers"
    assert lake.warehouse is lake.gold


def test_default_root_is_unique_per_lakehouse(spark):
    assert Lakehouse(spark).gold.root != Lakehouse(spark).gold.root


@pytest.mark.parametrize(
    "overrides", [{"strict": "maybe"}, {"jdbc.user": "without a url"}]
)
def test_invalid_settings_are_rejected(spark, overrides):
    with pytest.raises(ValueError):
        Lakehouse(spark, overrides)


def test_cluster_rejects_local_scratch_and_in_memory_database():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "test")
    with pytest.raises(ValueError, match="JDBC"):
        Database.in_memory(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert new_scratch_folder(mock_spark, "test").startswith("hdfs:///shared/")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


@pytest.fixture(params=["parquet", "csv", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        return Database.in_memory(spark)
    return {"parquet": ParquetZone, "csv": CsvZone}[request.param](
        spark, tmp_path.as_uri()
    )


def test_replace_overwrites_data_and_schema(spark, store):
    assert store.replace("things", spark.range(5)) == 5
    rows = [("a", None), (" é ", "long " * 5000)]
    assert (
        store.replace("things", spark.createDataFrame(rows, "x string, y string")) == 2
    )
    assert store.read("things").columns == ["x", "y"]
    assert_same_rows(store.read("things"), rows)


def test_store_raises_on_failed_write_and_missing_table(spark, store):
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace("things", failing_df)
    assert not store.exists("missing")
    with pytest.raises(Exception, match="does not exist"):
        store.read("missing")


def test_partitioned_jdbc_read_returns_each_row_once(spark):
    ids = [(text,) for text in (*"0123456789abcdef", "A", "z", "%", "", None)]
    database = Database.in_memory(spark)
    database.replace("ids", spark.createDataFrame(ids, "id string"))
    assert_same_rows(database.read("ids"), ids)
    assert database.read("ids").select(spark_partition_id()).distinct().count() == 8


def test_jdbc_load_retries_after_duplicate_task_commits(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database.in_memory(spark)
    assert (
        database.replace("things", spark.range(5))
        == database.read("things").count()
        == 5
    )


def test_csv_zone_round_trips_special_characters(spark, tmp_path):
    # Synthetic values that CSV readers often parse incorrectly.
    texts = [
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#c",
        "\ufeffx",
        "\x00",
        ",",
    ]
    zone = CsvZone(spark, str(tmp_path))
    zone.replace(
        "texts", spark.createDataFrame(zip([*texts, ""], [*texts, None]), ["a", "b"])
    )
    assert_same_rows(zone.read("texts"), [*zip(texts, texts), (None, None)])


def test_schema_inference_reads_zip_code_as_integer(spark, tmp_path):
    zone = CsvZone(spark, str(tmp_path))
    zone.replace("zips", spark.createDataFrame([("01037",)], "zip string"))
    assert_same_rows(zone.read("zips"), [("01037",)])
    assert_same_rows(zone.read("zips", infer_types=True), [(1037,)])


@pytest.mark.parametrize("max_patches", [1, 100])
def test_keyed_table_supports_upserts_deletes_and_time_travel(
    spark, tmp_path, max_patches
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_patches
    )
    changes = [
        ({"a": 1, "b": 2, None: 3}, []),
        ({"a": None, "c": 4}, ["b"]),
        ({"b": 5}, [None, "never there"]),
        ({}, []),
        ({None: 6}, ["a"]),
    ]
    snapshots = [{}]
    for version, (upserts, deletes) in enumerate(changes):
        assert table.next_commit() == version
        delete_df = spark.createDataFrame(list(zip(deletes)), "key string")
        table.commit(
            version,
            spark.createDataFrame(list(upserts.items()), table.schema),
            delete_df,
        )
        snapshots.append(
            {k: v for k, v in {**snapshots[-1], **upserts}.items() if k not in deletes}
        )
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=version), snapshot.items())
    assert_same_rows(
        table.read(only=spark.createDataFrame([(None,)], "key string")), [(None, 6)]
    )
    assert len(table.superseded_folders()) == (2 if max_patches == 1 else 0)


def test_failed_or_repeated_commit_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])

    def make_df(value):
        return spark.range(2).withColumn("value", value)

    table.commit(0, make_df(lit(1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.commit(1, make_df(raise_error("made-up failure").cast("int")))
    table.commit(0, make_df(lit(2)))
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    table.commit(1, make_df(lit(3)))
    assert_same_rows(table.read(), [(0, 3), (1, 3)])
    with pytest.raises(AnalysisException):
        table.commit(2, spark.range(2))


def test_key_lookups_and_small_merges_avoid_full_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], max_patches=1
    )
    table.commit(
        0, spark.range(600_000, numPartitions=1).withColumn("value", col("id"))
    )
    table.commit(
        1, spark.range(1, 3).withColumn("value", lit(-1)), deletes=spark.range(1)
    )
    table.commit(2, spark.range(2, 3).withColumn("value", lit(-2)))
    assert (
        len(list(tmp_path.glob("*-full"))) == len(list(tmp_path.glob("*-merged"))) == 1
    )
    assert_same_rows(table.read(only=spark.range(4)), [(1, -1), (2, -2), (3, 3)])
    assert 0 < rows_scanned(table.read(only=spark.range(7, 8))) < 30_000


def test_jdbc_read_partitions_are_balanced_for_non_hex_ids(spark):
    database = Database.in_memory(spark)
    database.replace(
        "ids", spark.range(64).selectExpr("concat('Z', char(75 + id % 16), id) AS id")
    )
    partition_counts_df = database.read("ids").groupBy(spark_partition_id()).count()
    assert [row["count"] for row in partition_counts_df.collect()] == [8] * 8


def test_isolated_lakehouse_ignores_configured_storage_locations(spark):
    conf = {
        "root": "s3a://a",
        "gold.root": "s3a://b",
        "jdbc.url": "jdbc:none",
        "strict": "false",
    }
    with settings(
        spark, {f"spark.parcelake.{name}": value for name, value in conf.items()}
    ):
        lake = Lakehouse.apart(spark)
    assert lake.warehouse is lake.gold and "s3a" not in lake.gold.root + lake.raw.root
    assert not lake.strict
