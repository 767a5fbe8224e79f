"""Vectorized NumPy helpers that process a block of texts as a single buffer.

Per-text lists are stored as ragged arrays: text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]

BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``size`` bytes each, to bound per-task memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths + _ROW_OVERHEAD_BYTES)
    splits = np.flatnonzero(np.diff(ends // size)) + 1
    yield from (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's allocator and the system one used by NumPy.

    Workers are reused across tasks and would otherwise retain each allocator's peak memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> RaggedArray:
    """Return each text's UTF-8 bytes wrapped in ``before`` and ``after``, treating null as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    _, offsets_buffer, data_buffer = wrapped.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(wrapped) + 1).astype(np.int64)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def select(values: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> RaggedArray:
    indices = np.flatnonzero(wanted)
    return values[indices], np.searchsorted(indices, offsets)


def run_starts(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the values that differ from the previous value or start a list."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_start[offsets] = True
    return is_start[:-1]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit words with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 64-bit word starting at each byte, zero-padding the end of the buffer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. ``data`` must end with whitespace."""
    boundaries = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, eight bytes at a time."""
    words = sliding_uint64(data, "<")
    lengths = ends - starts
    heads = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * _HASH_MULTIPLIER)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        words[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(tails - offsets.view(np.uint64) * _HASH_MULTIPLIER),
        counts_to_offsets(tail_counts),
    )
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each whitespace-delimited word after ASCII lowercasing."""
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts), after=b" ")
    starts, ends = word_spans(data)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> RaggedArray:
    """Hash the n-grams of each list. A non-empty list shorter than ``n`` yields one n-gram."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (n - 1) * np.arange(len(lengths))
    padded = np.zeros(len(hashes) + (n - 1) * len(offsets), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    ngrams = np.full(len(padded) - n + 1, n, np.uint64)
    for shift in range(n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += padded[shift : shift + len(ngrams)]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    return mix64(ngrams[concat_ranges(starts, counts)]), counts_to_offsets(counts)
