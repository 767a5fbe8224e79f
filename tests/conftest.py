import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from parcelake.session import build_session
from tests import awkward
from tests.support import assert_scalable, settings, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def spread(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def scalable_plans(spark, monkeypatch):
    """Assert that every DataFrame written to Parquet or collected to Arrow has a scalable plan."""
    dataframe_cls = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_to_arrow = dataframe_cls.toArrow

    def checked_parquet(writer, path):
        assert_scalable(writer._df)
        original_parquet(writer, path)

    def checked_to_arrow(df):
        assert_scalable(df)
        return original_to_arrow(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_parquet)
    monkeypatch.setattr(dataframe_cls, "toArrow", checked_to_arrow)


@pytest.fixture
def lake_root(spark, tmp_path):
    """Set a temporary lakehouse root shared by all jobs in a test."""
    with settings(spark, {"spark.parcelake.root": str(tmp_path / "lake")}):
        yield tmp_path / "lake"


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
