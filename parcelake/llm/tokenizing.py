"""Document tokenization and chunking with a byte-level BPE tokenizer."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from parcelake.llm import arrays

ID_TYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``max_length`` ids.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens`` (the document's
    token count) and ``ids`` (little-endian uint32). Null text is treated as empty and yields only
    ``eos_id``. Rows are not deduplicated and ``doc_id`` is only passed through. The tokenizer is
    broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _token_bytes(tokenizer_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingWordEncoder(*broadcast.value)
            for block in arrays.iter_blocks(batch["text"], _BLOCK_BYTES):
                ids, offsets = encoder.encode(batch["text"][block])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield _pieces(batch["doc_id"][block], ids, offsets, max_length)
        del encoder
        arrays.release_memory()

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    chunk_counts = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = max_length * arrays.concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": arrays.to_binary_array(ids, chunk_offsets),
        }
    )


def _token_bytes(tokenizer_json: str) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    options_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not options_supported
    ):
        raise ValueError(
            "Expected a byte-level tokenizer without normalizer or prefix space."
        )
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token can span, regardless of context.

    Boundaries fall before whitespace that follows a visible character, and before a period or
    comma that follows a letter. Only one- and two-byte characters are recognized as visible.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter[1:] = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.append(
        after_visible & arrays.is_white_space(data) | after_letter & is_punct, True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingWordEncoder:
    """Produces the same ids as the tokenizer, caching them per word to avoid re-tokenizing."""

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> arrays.RaggedArray:
        data, text_offsets = arrays.to_utf8_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy().astype(ID_TYPE, copy=False), offsets.astype(
            np.int64
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, tokenizing only cache misses.

        Entries are never evicted, since the first words seen tend to include the frequent ones.
        """
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = unique_words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_WORD_CACHE_SIZE]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            token_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.uint32)
        token_starts = arrays.counts_to_offsets(self._token_bytes[ids])
        word_starts = arrays.counts_to_offsets(pc.binary_length(words).to_numpy())
        return arrays.to_list_array(ids, np.searchsorted(token_starts, word_starts))
