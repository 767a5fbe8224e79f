"""Read text files into a DataFrame of lines, and parse each CSV file using its own header.

Spark's CSV source applies one header to all files. Joining headers to the lines instead allows
column names and order to vary by file, while large files can still be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    transform,
    url_decode,
    when,
)

from parcelake.functions.parsing import split_fields, unquote
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import EXPORTS, Dataset

NO_DATASET = "other"

# monotonically_increasing_id stores the row number within each partition in the low 33 bits.
_ROWS_PER_TASK = 2**33


def read_lines(spark: SparkSession, *locations: str) -> DataFrame:
    """Read files or folders (non-recursive) as ``file_path``, 1-based ``line_no``, ``line_text``."""
    split = struct("_metadata.file_name", "_metadata.file_block_start").alias("split")
    index = (monotonically_increasing_id() % _ROWS_PER_TASK).alias("index")
    lines = materialize(
        spark.read.text(list(map(str, locations))).select(split, index, "value")
    )
    splits = lines.groupBy("split").agg(
        F.min("index").alias("first"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("split.file_name").orderBy(
        "split.file_block_start"
    )
    offset = F.sum("lines").over(file_window) - col("lines") - col("first") + 1
    return lookup_join(
        lines, materialize(splits.select("split", offset.alias("shift"))), "split"
    ).select(
        url_decode(replace("split.file_name", lit("+"), lit("%2B"))).alias("file_path"),
        (col("index") + col("shift")).alias("line_no"),
        col("value").alias("line_text"),
    )


def csv_files(lines: DataFrame) -> DataFrame:
    """Filter to lines from top-level ``*.csv`` files. The match is case-sensitive."""
    path = col("file_path")
    return lines.filter(path.endswith(".csv") & ~path.contains("/"))


def _belongs_to(dataset: Dataset) -> Column:
    path = col("file_path")
    return path.startswith(f"{dataset.name}_") | (path == f"{dataset.name}.csv")


def filter_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter to lines from files named ``<dataset>.csv`` or ``<dataset>_*.csv``."""
    return csv_files(lines).filter(_belongs_to(dataset))


def dataset_of_file() -> Column:
    """Derive the dataset name from a CSV file's path, defaulting to ``NO_DATASET``."""
    names = (when(_belongs_to(dataset), dataset.name) for dataset in EXPORTS)
    return coalesce(*names, lit(NO_DATASET)).alias("dataset")


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the line number (``header_no``) and parsed ``columns`` of each file's first line.

    The result is materialized so that, if small, it is broadcast and the lines are not shuffled.
    """
    header_no = F.min("line_no").alias("header_no")
    max_header_no = (
        lines.groupBy("file_path").agg(header_no).agg(F.max("header_no")).first()[0]
    )
    # This predicate is pushed down to the scan, which can then skip nearly all of the data.
    candidates_df = lines.filter(col("line_no") <= max_header_no)
    columns = transform(split_fields(min_by("line_text", "line_no")), unquote)
    return materialize(
        candidates_df.groupBy("file_path").agg(header_no, columns.alias("columns"))
    )


def read_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return non-empty data lines, each with its ``fields`` and its file's ``columns``."""
    return (
        lookup_join(lines, headers, "file_path", "inner")
        .filter("line_no > header_no AND line_text <> ''")
        .withColumn("fields", split_fields(col("line_text")))
        .drop("header_no")
    )


def field(name: str) -> Column:
    """Extract the field ``name``, or null if it is empty or missing from the line or file."""
    index = (array_position("columns", name) - 1).cast("int")
    return unquote(get("fields", index)).alias(name)
