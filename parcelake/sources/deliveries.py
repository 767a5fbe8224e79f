"""Readers for exports delivered as typed Parquet tables or CSV files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, when

from parcelake.functions.delivery import DELAY
from parcelake.sources import files, inbox
from parcelake.sources.datasets import EXPORTS, GEOLOCATION, TEXT, Dataset, text_schema

DEFAULT_FILE_PATTERN = "{dataset}*.csv"


class Delivery(Protocol):
    """The input source interface required by a refresh."""

    def has(self, dataset: Dataset) -> bool: ...

    def as_delivered(self, dataset: Dataset, strict: bool = True) -> DataFrame: ...

    def other_lines(self) -> DataFrame | None:
        """Return the lines of any delivered CSV files that match no known export."""
        return None


class ParquetDelivery(Delivery):
    """A folder with one Parquet file, or one folder of Parquet files, per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _location(self, dataset: Dataset) -> str:
        return f"{self.folder}/{dataset.table}.parquet"

    def has(self, dataset: Dataset) -> bool:
        return bool(files.glob(self.spark, self._location(dataset)))

    def as_delivered(self, dataset: Dataset, strict: bool = True) -> DataFrame:
        """Read the table with the schema stored in its files."""
        return self.spark.read.parquet(self._location(dataset))

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the table with its declared schema, without deduplicating."""
        return self.spark.read.schema(dataset.schema).parquet(self._location(dataset))

    def stream(self, dataset: Dataset, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the table's files as they arrive, with any backlog in bounded micro-batches."""
        # By default Spark ignores files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        # The braces make this a glob, which lets the stream read a single file as well as a folder.
        pattern = f"{self.folder}/{{{dataset.table}.parquet}}"
        return (
            self.spark.readStream.schema(dataset.schema)
            .options(**options)
            .parquet(pattern)
        )


class PriorDelivery(ParquetDelivery):
    """The previous exports, ``prior_<dataset>``. Geolocation is shared with the current exports."""

    def _location(self, dataset: Dataset) -> str:
        if dataset == GEOLOCATION:
            return super()._location(dataset)
        return f"{self.folder}/prior_{dataset.name}.parquet"


class CsvDelivery(Delivery):
    """A folder of CSV files with a header row and one record per line. Subfolders are ignored.

    ``pattern`` is the glob for a dataset's files, with ``{dataset}`` as a placeholder for its name.
    The files must have the same header; use ``InboxDelivery`` if they do not.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = DEFAULT_FILE_PATTERN
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.pattern = pattern

    def _location(self, dataset: Dataset) -> str:
        return f"{self.folder}/{self.pattern.replace('{dataset}', dataset.name)}"

    def has(self, dataset: Dataset) -> bool:
        return bool(files.glob(self.spark, self._location(dataset)))

    def as_delivered(self, dataset: Dataset, strict: bool = True) -> DataFrame:
        """Read every column as a string, so that malformed values reach the raw zone.

        If ``strict``, a line with the wrong field count (e.g. from a quoted line break) fails the
        read. Otherwise its numeric and timestamp fields are set to null, as they may have shifted.
        """
        location = self._location(dataset)
        reader = self.spark.read.options(header=True, escape='"', enforceSchema=False)
        if strict:
            return reader.csv(location, mode="FAILFAST")
        header = reader.csv(location).columns
        schema = text_schema([*header, "_broken"])
        df = reader.csv(location, schema, columnNameOfCorruptRecord="_broken")
        typed_cols = [
            field.name for field in dataset.schema_for(header) if field.dataType != TEXT
        ]
        null_if_corrupt = {
            name: when(isnull("_broken"), col(name)) for name in typed_cols
        }
        return df.withColumns(null_if_corrupt).drop("_broken")

    def other_lines(self) -> DataFrame | None:
        paths = set(files.glob(self.spark, f"{self.folder}/[^._]*.csv"))
        paths.difference_update(
            *(files.glob(self.spark, self._location(d)) for d in EXPORTS)
        )
        return (
            inbox.read_lines(self.spark, *map(files.literal, sorted(paths)))
            if paths
            else None
        )


class InboxDelivery(Delivery):
    """CSV ``lines`` tagged with a ``dataset`` column and parsed using per-file ``headers``."""

    def __init__(self, lines: DataFrame, headers: DataFrame):
        self.lines = lines
        self.headers = headers

    def has(self, dataset: Dataset) -> bool:
        return not inbox.filter_dataset_lines(self.headers, dataset).isEmpty()

    def as_delivered(self, dataset: Dataset, strict: bool = True) -> DataFrame:
        """Read the declared columns, followed by any extra columns sorted by name, as strings.

        Columns missing from a file are null. Spark column names are case-insensitive, so if names
        differ only in case, the first is used.
        """
        names_df = (
            inbox.filter_dataset_lines(self.headers, dataset)
            .select(explode("columns"))
            .dropna()
        )
        columns = {}
        for name in [
            *dataset.columns,
            *sorted(name for (name,) in names_df.distinct().collect()),
        ]:
            columns.setdefault(name.lower(), name)
        columns.pop(DELAY, None)
        lines = self.lines.filter(col("dataset") == dataset.name)
        return inbox.read_records(lines, self.headers).select(
            *map(inbox.field, columns.values())
        )
