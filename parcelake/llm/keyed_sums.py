"""Count keys across a corpus and sum their lookup-table values for each text.

A key is a 63-bit integer, such as a word hash or a few packed bytes. This supports language models
of any size that assign a cost to each key: only a bounded number of the most frequent keys is
broadcast, and the rest are joined. This also avoids skew by keeping hot keys out of the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from parcelake.llm import arrays
from parcelake.llm.tables import store
from parcelake.operators.joins import lookup_join

KeyExtractor = Callable[[pa.Array], arrays.RaggedArray]

BROADCAST_KEYS = 1 << 19
_MAX_PENDING_COUNTS = 3_000_000


@dataclass(frozen=True)
class KeyTable:
    """Lookup table whose ``rows`` hold every corpus ``key``, its ``occurrences`` and ``values`` to sum."""

    keys_of: KeyExtractor
    rows: DataFrame
    values: Sequence[str]


def count_keys(
    documents: DataFrame, is_training: Column, keys_of: KeyExtractor
) -> DataFrame:
    """Count each ``key`` across all rows (``occurrences``) and in training rows (``trained``)."""
    return (
        documents.select("text", coalesce(is_training, lit(False)).alias("training"))
        .mapInArrow(
            partial(_count, keys_of), "key long, occurrences long, trained long"
        )
        .groupBy("key")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
        )
    )


def sum_over_keys(
    documents: DataFrame,
    tables: Sequence[KeyTable],
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sum of every table value column over the text's keys.

    The tables must have been counted on these documents. ``max_broadcast_keys`` does not affect results.
    """
    frequent_sums = [
        _sum_frequent_keys(table, max_broadcast_keys).alias(f"part_{i}")
        for i, table in enumerate(tables)
    ]
    # Materialize the row ids before using them as join keys, so a task retry cannot change them.
    partial_sums = documents.select("doc_id", *frequent_sums)
    indexed = store(partial_sums.withColumn("row", monotonically_increasing_id()))
    joined, totals = indexed, []
    for i, table in enumerate(tables):
        rare_keys = indexed.select("row", explode(f"part_{i}.rest").alias("key"))
        rare_by_row = lookup_join(
            rare_keys, table.rows.select("key", *table.values), "key", "inner"
        ).groupBy("row")
        joined = lookup_join(
            joined, rare_by_row.agg(*(F.sum(v).alias(v) for v in table.values)), "row"
        )
        totals += [
            (col(f"part_{i}.{v}") + zeroifnull(v)).alias(v) for v in table.values
        ]
    return joined.select("doc_id", *totals)


def _count(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count keys per block by sorting, with the training flag in the lowest bit, and merge the counts."""
    pending, n_pending = [], 0
    for batch in batches:
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        for block in arrays.iter_blocks(batch["text"]):
            keys, offsets = keys_of(batch["text"][block])
            packed_keys = keys.view(np.uint64) << np.uint64(1)
            packed_keys |= np.repeat(is_training[block], np.diff(offsets))
            packed_keys.sort()
            starts = np.flatnonzero(arrays.run_starts(packed_keys))
            pending.append(
                (
                    packed_keys[starts],
                    np.diff(starts, append=len(packed_keys)).astype(np.int32),
                )
            )
            n_pending += len(starts)
            if n_pending >= _MAX_PENDING_COUNTS:
                yield _flush_pending_counts(pending)
                n_pending = 0
    if n_pending:
        yield _flush_pending_counts(pending)


def _flush_pending_counts(
    pending: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Merge the partial counts into one row per key and clear ``pending``."""
    packed_keys, counts = map(np.concatenate, zip(*pending))
    pending.clear()
    order = packed_keys.argsort()
    packed_keys = packed_keys[order]
    counts = counts[order]
    training_counts = counts * (packed_keys.astype(np.uint8) & 1)
    packed_keys >>= np.uint64(1)
    starts = np.flatnonzero(arrays.run_starts(packed_keys))
    return pa.record_batch(
        {
            "key": packed_keys[starts].view(np.int64),
            "occurrences": np.add.reduceat(counts, starts, dtype=np.int64),
            "trained": np.add.reduceat(training_counts, starts, dtype=np.int64),
        }
    )


def _select_frequent_keys(df: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` top keys, using a cutoff from a frequency histogram of under 256 bins."""
    frequency_bin = floor(4 * log2("occurrences"))
    cumulative_count, cutoff_bin = 0, -1
    for bin_index, count in sorted(
        df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            cutoff_bin = bin_index
            break
    return df.where(frequency_bin > cutoff_bin)


def _sum_frequent_keys(table: KeyTable, limit: int) -> Column:
    """Return a struct of the sums over a text's frequent keys, with unmatched keys in ``rest``."""
    value_names = list(table.values)
    keys_of = table.keys_of
    frequent = (
        _select_frequent_keys(table.rows, limit).select("key", *value_names).toArrow()
    )
    # Missing keys map to index -1, so append a zero to each column as the default value.
    columns = [np.append(frequent[name].to_numpy(), 0.0) for name in value_names]
    broadcast_lookup = table.rows.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["key"].to_numpy()), columns)
    )

    def sum_block(texts: pa.Array) -> pa.StructArray:
        key_index, values = broadcast_lookup.value
        keys, offsets = keys_of(texts)
        indices = key_index.get_indexer(keys)
        rare_keys = arrays.to_list_array(*arrays.select(keys, offsets, indices < 0))
        totals = [arrays.segment_sums(column[indices], offsets) for column in values]
        return pa.StructArray.from_arrays([*totals, rare_keys], [*value_names, "rest"])

    @arrow_udf("".join(f"{name} double, " for name in value_names) + "rest array<long>")
    def compute_frequent_sums(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sum_block(texts[block]) for block in arrays.iter_blocks(texts)]
        )

    return compute_frequent_sums("text")
