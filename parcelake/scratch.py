"""Intermediate tables in the folder that the cluster shares through ``spark.checkpoint.dir``.

A written table outlives any executor, and gives the optimizer a measured size to check before it
broadcasts. The tables lie in a folder of this application's own, which goes when it ends.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from parcelake.session import is_local_mode
from parcelake.sources.files import hadoop_path

_app_folders: dict[str, str] = {}
_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/parcelake-{purpose}-{uuid4().hex}"


def _get_app_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_folders:
        folder = new_scratch_folder(spark, "scratch")
        file_system, path = hadoop_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _app_folders[app_id] = folder
    return _app_folders[app_id]


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``spark`` if given, to truncate lineage."""
    spark = spark or rows.sparkSession
    location = f"{_get_app_folder(spark)}/{uuid4().hex}"
    if (scope_locations := _scoped_tables.get()) is not None:
        scope_locations.append(location)
    rows.write.parquet(location)
    table = spark.read.schema(rows.schema).parquet(location)
    _locations[table] = location
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _remove(table.sparkSession, _locations.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that retains a table by transferring it to the enclosing scope.
    """
    parent_locations = _scoped_tables.get()
    scope_locations = []

    def retain(table: DataFrame) -> DataFrame:
        scope_locations.remove(_locations[table])
        if parent_locations is not None:
            parent_locations.append(_locations[table])
        return table

    token = _scoped_tables.set(scope_locations)
    try:
        yield retain
    finally:
        _scoped_tables.reset(token)
        for location in scope_locations:
            _remove(spark, location)


def _remove(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.delete(path, True)
