"""Data lake zones. Each is a root path on any file system, with one folder per table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from parcelake.functions.parsing import (
    INFERRED_TYPES,
    inferred_type,
    named,
    parse_raw_column,
)
from parcelake.scratch import materialize, scratch_scope
from parcelake.sources import files
from parcelake.sources.datasets import Dataset, text_schema

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
CSV_RECORDS_PER_FILE = 1_000_000


class Zone(ABC):
    """Base class for zones. Caches the schemas it writes to avoid an inference job on read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return files.is_complete(self.spark, self.path(table))

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite the table and return the row count observed during the write.

        If the table exists, the rows are staged first so that invalid input leaves it unchanged.
        """
        observation = Observation()
        with scratch_scope(self.spark):
            df = materialize(rows) if self.exists(table) else rows
            writer = df.observe(observation, count("*").alias("rows")).write.mode(
                "overwrite"
            )
            writer = writer.partitionBy(*partition_by) if partition_by else writer
            self._save(writer.options(**files.SUCCESS_MARKER_OPTIONS), self.path(table))
        self._schemas[table] = rows.schema
        return observation.get["rows"]

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table. Raises if it does not exist."""

    @abstractmethod
    def _save(self, writer: DataFrameWriter, path: str) -> None:
        """Write in the zone's format."""


class ParquetZone(Zone):
    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            self.path(table), "parquet", self._schemas.get(table)
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)


class CsvZone(Zone):
    """A zone of CSV files with headers. Strings round-trip, except that empty ones become null."""

    def read(self, table: str, infer_types: bool = False) -> DataFrame:
        """Read all columns as strings, or infer their types at the cost of an extra pass."""
        reader = self.spark.read.options(**CSV_DIALECT, inferSchema=infer_types)
        return reader.csv(self.path(table))

    def read_typed(self, dataset: Dataset, strict: bool = True) -> DataFrame:
        """Read the columns in the header and cast them to their declared or inferred types.

        A malformed value fails the job that reads it if ``strict``, and becomes null otherwise.
        Inferring types for undeclared columns requires an extra pass.
        """
        header = (
            self._schemas.get(dataset.name) or self.read(dataset.name).schema
        ).names
        reader = self.spark.read.options(
            **CSV_DIALECT, mode="FAILFAST" if strict else "PERMISSIVE"
        )
        raw_df = reader.csv(
            self.path(dataset.name), text_schema(header), enforceSchema=False
        )
        types = {field.name: field.dataType.simpleString() for field in dataset.schema}
        if extra_cols := [name for name in header if name not in types]:
            inferred = raw_df.agg(
                *(inferred_type(named(name)) for name in extra_cols)
            ).first()
            types |= {
                name: INFERRED_TYPES.get(dtype, dtype)
                for name, dtype in zip(extra_cols, inferred)
            }
        return raw_df.select(
            *(parse_raw_column(name, types[name], strict) for name in header)
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(
            **CSV_DIALECT,
            timestampFormat=CSV_TIME_FORMAT,
            timestampNTZFormat=CSV_TIME_FORMAT,
            maxRecordsPerFile=CSV_RECORDS_PER_FILE,
        ).csv(path)
