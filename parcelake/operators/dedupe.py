"""Deduplication of rows and record versions, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, struct

from parcelake import kernels


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra ``aggregates``."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    latest_df = df.groupBy(*keys).agg(latest, *aggregates)
    aggregate_cols = latest_df.columns[len(keys) + 1 :]
    return latest_df.select("*", "_newest.*").select(*df.columns, *aggregate_cols)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how late the duplicates arrive.

    This keeps every key seen in state. Streaming deduplication has no map-side step, so duplicates
    are reduced before the shuffle to stop a heavily repeated row from skewing its state partition.
    """
    return stream.mapInArrow(kernels.drop_copies, stream.schema).dropDuplicates(
        list(keys)
    )
