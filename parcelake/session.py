"""SparkSession setup and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so a skewed partition can be slow even when it is small.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, resources and credentials are set by the deployment."""
    builder = SparkSession.builder.appName("parcelake")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size by data volume.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise the default parallelism. In
    the latter case a cluster gets at least Spark's shuffle default, as it may still be scaling up.
    """
    if configured := spark.conf.getAll.get(SHUFFLE_PARTITIONS):
        return int(configured)
    min_partitions = (
        1 if is_local_mode(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(spark.sparkContext.defaultParallelism, min_partitions)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool, so small Spark jobs do not leave cores idle.

    Waits for all calls, then returns the results in input order or raises the exception of the
    first item that failed, also in input order.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(func), item) for item in items]
        return [future.result() for future in futures]
