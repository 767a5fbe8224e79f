"""Helpers for reading corpus tables and materializing intermediate results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, struct

from parcelake.scratch import materialize
from parcelake.sources.files import hadoop_path

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_MIN_TASK_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 3 << 20
_BROADCAST_FILE_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small for Spark to split."""
    location = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(location)
    cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores:
        return df
    file_system, path = hadoop_path(spark, location)
    size_bytes = file_system.getContentSummary(path).getLength()
    n_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )


def store(rows: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` under the low-resource Spark config plus any ``settings`` overrides."""
    with frugal(rows.sparkSession, settings):
        return materialize(rows)


@contextmanager
def frugal(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the low-resource Spark config plus any ``settings`` overrides.

    Shuffle files are cleaned up eagerly rather than at a later garbage collection. Arrow batches
    are limited to about 8 MB because several copies of each are held outside the executor heap.
    """
    conf = spark.conf
    overrides = {**_LOW_RESOURCE_CONF, **(settings or {})}
    original_conf = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def broadcast_if_small(df: DataFrame, fallback_hint: str | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files total at most 8 MB.

    Intended for joins to document text, which costs more to shuffle than Spark's own threshold
    assumes. Larger tables are shuffled, using ``fallback_hint`` as the join strategy if given.
    """
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if size_bytes <= _BROADCAST_FILE_BYTES and not broadcast_disabled:
        return broadcast(df)
    return df.hint(fallback_hint) if fallback_hint else df


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing Catalyst from inlining them into later filters."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    df = rows.withColumn("_computed", explode(array(fields)))
    return df.withColumns({name: col("_computed")[name] for name in columns}).drop(
        "_computed"
    )
