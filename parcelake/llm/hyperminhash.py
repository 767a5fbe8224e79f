"""Near-duplicate document detection with HyperMinHash (Yu and Weber, "MinHash in LogLog space", 2017).

A sketch has 256 buckets, each storing its minimum hash as a 16-bit float: six bits for the number
of leading zeros and ten for the bits after the leading one. This takes 512 bytes per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when

from parcelake.llm import arrays
from parcelake.llm.linking import (
    SimilarityConfig,
    link_members,
    filter_shared_buckets,
    with_pair_values,
)
from parcelake.llm.tables import broadcast_if_small, store
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
_FRACTION_BITS = 53
_MISS_RATE_AT_THRESHOLD = 1e-6
_PREFILTER_STDDEVS = 6


def group_near_duplicates(
    documents: DataFrame, threshold_pct: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at
    least ``threshold_pct``. A text with fewer than ``shingle_words`` words is one shingle. Each
    connected component is identified by its smallest id, which is the document kept. Identical sets
    are deduplicated first. Sketches then generate candidate pairs, missing one in a million at the
    threshold, and the candidates are verified against the full sets.

    Rows with null or blank text or a null id are never linked and are always kept. Duplicate input
    rows produce duplicate output rows.
    """
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    with scratch_scope(documents.sparkSession) as keep:
        sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, shingle_words),
                "doc_id long, n_shingles long, digest binary, registers binary",
            )
        )
        unique_sketches = store(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("id"))
        )
        roots = _link_near_duplicates(
            unique_sketches, texts, threshold_pct, shingle_words
        )
        components = lookup_join(unique_sketches, roots, "id").select(
            "digest", coalesce("root", "id")
        )
        labeled = lookup_join(sketches, components.toDF("digest", "root"), "digest")
        component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        is_kept = component_id.eqNullSafe(col("doc_id"))
        columns = [
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        ]
        return keep(store(labeled.select(*columns)))


def rows_per_band(threshold_pct: int) -> int:
    """Return the largest LSH band width that meets the target miss rate at the threshold."""
    miss_rates = {
        rows: (1 - (threshold_pct / 100) ** rows) ** (BUCKETS // rows)
        for rows in range(1, 17)
    }
    return max(
        (rows for rows in miss_rates if miss_rates[rows] <= _MISS_RATE_AT_THRESHOLD),
        default=1,
    )


def _link_near_duplicates(
    unique_sketches: DataFrame, texts: DataFrame, threshold_pct: int, shingle_words: int
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = (
            shingle_sets(batch[block], shingle_words)
            for block in arrays.iter_blocks(batch)
        )
        return pa.concat_arrays(
            [
                arrays.to_list_array(hashes.view(np.int64), offsets)
                for hashes, offsets in sets
            ]
        )

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        pair_sketches = with_pair_values(pairs, sketches)
        return pair_sketches.mapInArrow(
            partial(_filter_pairs_by_estimate, threshold_pct / 100),
            "left long, right long",
        )

    compute_buckets = partial(_compute_lsh_buckets, rows_per_band(threshold_pct))
    bands = unique_sketches.select("id", "registers").mapInArrow(
        compute_buckets, "id long, bucket long"
    )
    members = filter_shared_buckets(store(bands))
    candidate_ids = broadcast_if_small(store(members.select("id").distinct()))
    sketches = unique_sketches.select(
        "id", struct("n_shingles", "registers").alias("sketch")
    )
    sketches = store(lookup_join(sketches, candidate_ids, "id", "left_semi"))
    candidates = store(lookup_join(texts, candidate_ids, "id", "left_semi").distinct())
    return link_members(
        members,
        candidates,
        SimilarityConfig(threshold_pct, compute_shingles, prefilter_pairs),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> arrays.RaggedArray:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order."""
    hashes, offsets = arrays.ngram_hashes(*arrays.word_hashes(texts), shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return arrays.select(hashes, offsets, arrays.run_starts(hashes, offsets))


def build_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of ascending hashes. Zero marks an empty bucket."""
    bucket_shift = np.uint64(64 - BUCKET_BITS)
    min_hashes, offsets = arrays.select(
        hashes, offsets, arrays.run_starts(hashes >> bucket_shift, offsets)
    )
    fraction = min_hashes << np.uint64(BUCKET_BITS) >> np.uint64(64 - _FRACTION_BITS)
    significand, exponent = np.frexp(fraction.astype(np.float64))
    mantissa = (significand * (2 << MANTISSA_BITS)).astype(np.int32) % (
        1 << MANTISSA_BITS
    )
    leading_zeros = _FRACTION_BITS - exponent
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    buckets = (min_hashes >> bucket_shift).view(np.int64)
    registers[arrays.parent_indices(offsets), buckets] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum is exponentially distributed. Two minima collide if they fall into the same
    mantissa interval, whose width is constant between consecutive powers of two.
    """
    left_rate = left_sizes[:, None] / BUCKETS
    right_rate = right_sizes[:, None] / BUCKETS
    powers = 0.5 ** np.arange(1, _FRACTION_BITS)
    tail_prob = np.exp(-(left_rate + right_rate) * powers)
    density = (
        left_rate * right_rate / (left_rate + right_rate) * tail_prob * (1 - tail_prob)
    )
    return BUCKETS * (density * powers).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left_sizes: np.ndarray,
    left_registers: np.ndarray,
    right_sizes: np.ndarray,
    right_registers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's collision-corrected Jaccard estimate and number of occupied buckets."""
    n_occupied = np.count_nonzero(left_registers | right_registers, axis=1)
    n_matches = np.count_nonzero(
        (left_registers == right_registers) & (left_registers != 0), axis=1
    )
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / n_occupied, n_occupied


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return arrays.to_utf8_bytes(registers)[0].view(np.uint16).reshape(-1, BUCKETS)


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's sketch and a 128-bit ``digest`` that is equal for equal shingle sets."""
    for batch in batches:
        for block in arrays.iter_blocks(batch["text"]):
            hashes, offsets = shingle_sets(batch["text"][block], shingle_words)
            digest_parts = [
                arrays.segment_sums(hashes, offsets),
                arrays.segment_sums(arrays.mix64(hashes), offsets),
            ]
            row_offsets = np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][block],
                    "n_shingles": np.diff(offsets),
                    "digest": arrays.to_binary_array(
                        np.column_stack(digest_parts), row_offsets * len(digest_parts)
                    ),
                    "registers": arrays.to_binary_array(
                        build_registers(hashes, offsets), row_offsets * BUCKETS
                    ),
                }
            )


def _densify_registers(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

    Values are tagged with their source bucket to reduce accidental collisions between short texts.
    """
    pair_ids = np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)
    probe_order = arrays.mix64(pair_ids).reshape(BUCKETS, BUCKETS).argsort(axis=0)
    tagged = registers.astype(np.uint64) << np.uint64(BUCKET_BITS) | pair_ids[
        :BUCKETS
    ] - np.uint64(1)
    rows, buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        source_buckets = probes[buckets]
        tagged[rows, buckets] = tagged[rows, source_buckets]
        is_empty = registers[rows, source_buckets] == 0
        rows, buckets = rows[is_empty], buckets[is_empty]
    return tagged


def _compute_lsh_buckets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bands = BUCKETS // width
    for batch in batches:
        for block in arrays.iter_blocks(batch["registers"]):
            values = _densify_registers(_unpack_registers(batch["registers"][block]))
            buckets = arrays.mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
            for row in range(width):
                buckets = arrays.mix64(
                    buckets + values[:, row * n_bands : (row + 1) * n_bands]
                )
            ids = np.repeat(batch["id"][block].to_numpy(), n_bands)
            yield pa.record_batch({"id": ids, "bucket": buckets.ravel().view(np.int64)})


def _filter_pairs_by_estimate(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose Jaccard estimate is below the threshold by more than the margin of error."""
    for batch in batches:
        sketches = []
        for sizes, registers in (
            batch["left_value"].flatten(),
            batch["right_value"].flatten(),
        ):
            sketches += [sizes.to_numpy(), _unpack_registers(registers)]
        estimate, n_occupied = estimate_jaccard(*sketches)
        margin = (
            _PREFILTER_STDDEVS * np.sqrt(threshold * (1 - threshold) / n_occupied)
            + 2 / n_occupied
        )
        yield batch.select(["left", "right"]).filter(estimate >= threshold - margin)
