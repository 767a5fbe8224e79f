"""Score texts with prediction by partial matching (PPM) and a baseline unigram word model.

The model is PPM with escape method C and exclusion (Moffat, "Implementing the PPM Data Compression
Scheme", 1990), pretrained on a corpus. Its trie is stored as two tables and is never pruned. Byte
strings are encoded as big-endian integers with a leading 1, so an edge's context is ``edge >> 8``.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    log10,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from parcelake.llm import arrays
from parcelake.llm.keyed_sums import BROADCAST_KEYS, KeyTable, count_keys, sum_over_keys
from parcelake.llm.tables import store
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

MAX_ORDER = 6
ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
END = b"\xff"
_END_OF_WORDS = 0


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 4,
    max_broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score all rows.

    ASCII letters are lowercased. Returns ``doc_id`` and:

    ``score``, ``bits_per_byte``
        The log10 probability of the text's bytes and end marker, each conditioned on up to
        ``order`` preceding bytes, and the equivalent code length per byte.
    ``n_tokens``, ``n_known``, ``train_tokens``
        The token count (words plus an end marker), how many of those tokens were seen in training,
        and the total token count of the training rows.
    ``base_score``
        The log10 probability of the tokens under a unigram model with add-one smoothing.

    Null text is treated as empty, so only its end marker is scored. Without training rows, all
    bytes are equally likely. Duplicate rows are each counted and returned; ``doc_id`` is only
    passed through.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}, not {order}.")
    with scratch_scope(documents.sparkSession) as keep:
        word_model, train_tokens = _fit_word_model(documents, training)
        tables = [word_model, _fit_byte_model(documents, training, order)]
        scores = sum_over_keys(documents, tables, max_broadcast_keys).select(
            "doc_id",
            col("n_tokens").cast("long"),
            col("n_known").cast("long"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (-col("score") / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
        )
        return keep(store(scores))


def _extract_word_keys(texts: pa.Array) -> arrays.RaggedArray:
    hashes, offsets = arrays.word_hashes(texts)
    keys = np.insert(
        (hashes >> np.uint64(1)).view(np.int64), offsets[1:], _END_OF_WORDS
    )
    return keys, offsets + np.arange(len(offsets))


def _fit_word_model(documents: DataFrame, training: Column) -> tuple[KeyTable, int]:
    counts = store(count_keys(documents, training, _extract_word_keys))
    is_known = col("trained") > 0
    train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("trained")), count_if(is_known)
    ).first()
    values = {
        "n_tokens": lit(1.0),
        "n_known": is_known.cast("double"),
        "base_score": log10((col("trained") + 1) / (train_tokens + vocab_size + 1)),
    }
    return (
        KeyTable(_extract_word_keys, counts.withColumns(values), list(values)),
        train_tokens,
    )


def _extract_byte_keys(order: int, texts: pa.Array) -> arrays.RaggedArray:
    """Return an n-gram key for each byte of each text, including the end marker.

    The key's lowest byte is the current byte; the higher ones are the ``order`` preceding bytes.
    """
    data, offsets = arrays.to_utf8_bytes(pc.ascii_lower(texts), END * order, END)
    keys = arrays.sliding_uint64(data, ">") >> np.uint64(8 * (7 - order))
    cross_boundary = arrays.concat_ranges(
        offsets[1:] - order, np.full(len(texts), order)
    )
    return np.delete(keys, cross_boundary).view(np.int64), offsets - order * np.arange(
        len(offsets)
    )


def _fit_byte_model(documents: DataFrame, training: Column, order: int) -> KeyTable:
    """Fit the byte-level PPM model.

    A byte's probability depends only on its context, so each distinct n-gram is scored once.
    """
    extract_keys = partial(_extract_byte_keys, order)
    ngram_counts = store(count_keys(documents, training, extract_keys))
    scored = lookup_join(ngram_counts, _log_probabilities(ngram_counts, order), "key")
    score = coalesce("score", lit(-math.log10(ALPHABET_SIZE))).alias("score")
    scores = store(scored.select("key", "occurrences", score)).withColumn(
        "n_bytes", lit(1.0)
    )
    return KeyTable(extract_keys, scores, ["score", "n_bytes"])


def _last_bytes(col_name: str, num_bytes: Column) -> Column:
    leading_one = call_function("shiftleft", lit(1).cast("long"), 8 * num_bytes)
    return col(col_name).bitwiseAND(leading_one - 1).bitwiseOR(leading_one)


def _build_trie(ngram_counts: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Build the trie as two tables: the ``count`` per ``edge``, and statistics per ``context``.

    ``total`` is the context's total count and ``kinds`` its number of distinct symbols.
    ``excluded`` is the count of those symbols in the next shorter context, where they are excluded
    after an escape.
    """
    edges = store(
        ngram_counts.filter("trained > 0")
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy("depth", _last_bytes("key", col("depth") + 1).alias("edge"))
        .agg(F.sum("trained").alias("count"))
    )
    edge_counts = edges.select("edge", "count")
    edges_with_suffix = edges.withColumn("shorter", _last_bytes("edge", col("depth")))
    contexts = (
        lookup_join(
            edges_with_suffix, edge_counts.toDF("shorter", "shorter_count"), "shorter"
        )
        .groupBy(shiftright("edge", 8))
        .agg(F.sum("count"), count("*"), F.sum("shorter_count"))
        .toDF("context", "total", "kinds", "excluded")
    )
    return edge_counts, contexts


def _log_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Score each n-gram by backing off from its longest known context until its symbol is found.

    A context contains every symbol seen in its longer contexts, so the exclusions depend only on
    the context just escaped from. Below the empty context, unseen symbols are equally likely.
    """
    edges, contexts = _build_trie(ngram_counts, order)
    min_depth = when(col("trained") > 0, order).otherwise(0)
    steps = (
        ngram_counts.select(
            "key", explode(sequence(min_depth, lit(order))).alias("depth")
        )
        .withColumn("edge", _last_bytes("key", col("depth") + 1))
        .withColumn("context", shiftright("edge", 8))
    )
    steps = lookup_join(lookup_join(steps, contexts, "context", "inner"), edges, "edge")

    def get_higher_order(col_name: str) -> Column:
        return zeroifnull(
            lag(col_name).over(Window.partitionBy("key").orderBy(desc("depth")))
        )

    escape_count = col("kinds") - get_higher_order("kinds")
    denominator = col("total") - get_higher_order("excluded") + escape_count
    escape_probability = when(escape_count > 0, escape_count / denominator).otherwise(
        1.0
    )
    probability = (
        when(get_higher_order("count") > 0, 1.0)
        .when(col("count").isNotNull(), col("count") / denominator)
        .when(col("depth") > 0, escape_probability)
        .otherwise(escape_probability / (ALPHABET_SIZE - col("kinds")))
    )
    step_scores = steps.select("key", log10(probability).alias("score"))
    return step_scores.groupBy("key").agg(F.sum("score").alias("score"))
