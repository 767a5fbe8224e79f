"""Base classes and helpers for checkpointed streaming jobs with idempotent micro-batches.

The jobs never drop late data, so they use no watermarks and produce the same tables regardless of
batching or arrival order. After a restart, Spark replays the unfinished batch with the same batch
ID. Table commit IDs are derived from that ID, which makes the replay idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope
from parcelake.session import SHUFFLE_PARTITIONS, fixed_partitions
from parcelake.sources import files
from parcelake.sources.keyed_table import KeyedTable

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``, resuming from any checkpoint there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output for all input processed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        state_partitions = {SHUFFLE_PARTITIONS: str(fixed_partitions(self.spark))}
        with _temporary_conf_defaults(
            self.spark, ROCKSDB_STATE_CONFIG | state_partitions
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.read()


class MergingJob(StreamJob):
    """A job that merges each micro-batch of ``_changes`` into its tables, starting at commit 1."""

    def start(self, every: str | None = None) -> StreamingQuery:
        self._first_load()
        return super().start(every)

    def _first_load(self) -> None:
        """Write the initial table contents as commit 0."""

    def _require_unchanged(self, name: str, rows: DataFrame) -> None:
        """Record a static input's fingerprint on the first run, and raise if it later changes."""
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)"))
        fingerprint = "{}-{}-{}".format(name, *rows.agg(count("*"), checksum).first())
        marker_paths = files.glob(self.spark, f"{self.folder}/static/{name}-*")
        if not marker_paths:
            files.create_marker_file(self.spark, f"{self.folder}/static/{fingerprint}")
        elif not marker_paths[0].endswith(f"/{fingerprint}"):
            raise ValueError(
                f"The {name} have changed since {self.folder} began; use another."
            )

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Return the streaming DataFrame of changes to merge."""

    @abstractmethod
    def _merge(self, batch: DataFrame, commit: int) -> None:
        """Merge a micro-batch into the job's tables.

        A batch from a stateful operator must be read exactly once, and its session has adaptive
        join planning disabled, so materialize it first and read it back in the job's own session.
        """

    def _writer(self) -> DataStreamWriter:
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._merge(batch, batch_id + 1)

        return (
            self._changes().writeStream.outputMode("update").foreachBatch(merge_batch)
        )


class StoredLookup:
    """A static lookup table keyed by its first column, written once and pruned for each batch."""

    def __init__(self, folder: str, rows: DataFrame):
        self.rows = rows
        self._key = rows.columns[0]
        self._table = KeyedTable(
            rows.sparkSession, folder, rows.schema.toDDL(), [self._key]
        )

    def store(self) -> None:
        self._table.commit(0, self.rows.distinct())

    def enrich(self, batch: DataFrame) -> DataFrame:
        return lookup_join(batch, self._table.read(only=batch), self._key)


class AppendLog:
    """An append-only Parquet table with one partition per commit, overwritten on replay."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, commit: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the commit's partition and return a DataFrame that reads it back."""
        partition = f"{self.folder}/commit={commit}"
        rows.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            partition
        )
        return self.spark.read.schema(self.schema).parquet(partition)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed commits, or only those with an ID less than ``before``."""
        partitions = files.complete_subfolders(self.spark, self.folder)
        if before is not None:
            partitions = [
                path for path in partitions if int(path.rpartition("=")[2]) < before
            ]
        return self.spark.read.schema(self.schema).parquet(*partitions)


def add_to_totals(totals: KeyedTable, commit: int, deltas: DataFrame) -> None:
    """Add ``deltas``, which must include the table's columns, to the running totals by key."""
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in totals.keys
    ]
    increments = deltas.groupBy(*totals.keys).agg(*sums)
    previous_totals = totals.read(before=commit, only=increments)
    totals.commit(
        commit, previous_totals.unionByName(increments).groupBy(*totals.keys).agg(*sums)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query copies the config at startup."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
