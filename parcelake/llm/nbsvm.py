"""NBSVM text classifier: a linear support vector machine over naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012), and fitted as in Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, size, xxhash64

from parcelake.llm import arrays
from parcelake.llm.tables import frugal, store
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
_SCORE_SLOPE = 2.0

# Maps bytes to word-shape classes: one class each for digits, uppercase and other letters.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and resource limits.

    At most ``max_rows`` labelled documents are sampled by a hash of the id. They are split into
    shards of about ``shard_features`` indicators to limit memory per task. Each shard is fitted
    independently and the weights are averaged. ``cost`` is the hinge loss penalty C. N-grams that
    occur in fewer than ``min_documents`` documents are ignored.
    """

    max_rows: int = 50_000
    shard_features: int = 4_000_000
    min_documents: int = 3
    smoothing: float = 1.0
    cost: float = 4.0
    max_epochs: int = 20
    tolerance: float = 0.05


@dataclass(frozen=True)
class Classifier:
    """A linear model over n-gram indicators, scaled by ``ratios`` and L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        features, offsets = ngram_indicators(texts)
        values = self.ratios[features]
        norms = np.sqrt(arrays.segment_sums(values**2, offsets))
        dot_products = arrays.segment_sums(values * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 and a ``predicted`` label, which is 1 if score >= 0.5.

        Rows are scored independently from ``text``. Null or empty text is scored by the bias alone.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            model = Classifier(*broadcast_model.value)
            margins = [
                model.margins(texts[block]) for block in arrays.iter_blocks(texts)
            ]
            return pa.array(
                (1 + np.tanh(_SCORE_SLOPE / 2 * np.concatenate(margins))) / 2
            )

        scored = documents.withColumn("score", score("text"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict ``labels`` (``doc_id``, ``label`` 0 or 1) from document text.

    Null ids, invalid labels and documents with conflicting labels are dropped, and duplicate rows
    count once. If there are no labelled documents, every score is 0.5.
    """
    with scratch_scope(documents.sparkSession):
        examples = store(_build_training_examples(documents, labels, config.max_rows))
        total_indicators = examples.agg(F.sum(size("features"))).first()[0] or 0
        ratios = _log_count_ratios(examples, config)
        broadcast_ratios = documents.sparkSession.sparkContext.broadcast(ratios)

        def fit_shard(shard: pa.Table) -> pa.Table:
            arrays.release_memory()
            weights = dual_coordinate_descent(
                *_sort_shard(shard), broadcast_ratios.value, config
            )
            arrays.release_memory()
            # The last entry holds the row count, used for the weighted average across shards.
            scaled_weights = np.append(weights, 1.0) * len(shard)
            nonzero = np.flatnonzero(scaled_weights)
            return pa.table({"feature": nonzero, "value": scaled_weights[nonzero]})

        num_shards = max(1, math.ceil(total_indicators / config.shard_features))
        shard_weights = (
            examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
            .repartitionByRange(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, value double")
        )
        weight_sums = _collect_feature_sums(shard_weights, NUM_FEATURES + 2)
    weights = weight_sums[:-1] / max(weight_sums[-1], 1)
    return Classifier(ratios, weights[:-1], float(weights[-1]))


def ngram_indicators(texts: pa.Array) -> arrays.RaggedArray:
    """Return each text's distinct hashed n-grams of words (n = 1, 2) and word shapes (n = 1 to 3).

    A shape encodes the class of a word's first and last character, and whether the word repeats
    the previous one.
    """
    data, byte_offsets = arrays.to_utf8_bytes(texts, after=b" ")
    starts, ends = arrays.word_spans(data)
    words = arrays.hash_spans(data, starts, ends)
    offsets = np.searchsorted(starts, byte_offsets)
    shapes = _BYTE_SHAPE_TABLE[data[starts]] << np.uint64(9) | _BYTE_SHAPE_TABLE[
        data[ends - 1]
    ] << np.uint64(1)
    shapes = arrays.mix64(shapes | arrays.run_starts(words, offsets))

    key_chunks = []
    for tokens, n in ((words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        hashes, hash_offsets = arrays.ngram_hashes(tokens, offsets, n)
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        key_chunks.append(
            arrays.parent_indices(hash_offsets) << FEATURE_BITS | features
        )
    keys = np.sort(np.concatenate(key_chunks))
    keys = keys[arrays.run_starts(keys)]
    return keys & (NUM_FEATURES - 1), np.searchsorted(
        keys, np.arange(len(offsets)) << FEATURE_BITS
    )


def dual_coordinate_descent(
    rows: list[np.ndarray],
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the L2-regularized hinge loss and return the weights with the bias appended.

    Sets one dual variable at a time to its optimum within [0, cost], until no projected gradient
    exceeds the tolerance or ``max_epochs`` is reached.
    """
    vectors = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    hessian_diag = [vector @ vector + 1 for vector in vectors]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signed_labels[i] * (weights[rows[i]] @ vectors[i] + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), config.cost)
            if new_dual != duals[i]:
                step, duals[i] = (new_dual - duals[i]) * signed_labels[i], new_dual
                weights[rows[i]] += step * vectors[i]
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < config.tolerance:
            break
    return np.append(weights, bias)


def _sort_shard(shard: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the feature rows (zero-copy views) and their -1/+1 labels in deterministic order."""
    order = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text_hash", "ascending")]
    ).to_numpy()
    rows = [row.values.to_numpy() for row in shard["features"]]
    return [rows[i] for i in order], 2.0 * shard["label"].to_numpy()[order] - 1


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        indicators = (
            ngram_indicators(texts[block]) for block in arrays.iter_blocks(texts)
        )
        return pa.concat_arrays(
            [
                arrays.to_list_array(ids.astype(np.int32), offsets)
                for ids, offsets in indicators
            ]
        )

    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    matched_labels = lookup_join(
        consistent_labels, documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = store(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select(
        "doc_id",
        "label",
        xxhash64("text").alias("text_hash"),
        featurize("text").alias("features"),
    ).distinct()


def _collect_feature_sums(entries: DataFrame, length: int) -> np.ndarray:
    """Sum ``value`` by ``feature`` and collect the result as a dense vector.

    Feature indices must be below ``length``, which bounds the number of rows collected.
    """
    with frugal(entries.sparkSession):
        totals = entries.groupBy("feature").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length)
    vector[totals["feature"].to_numpy()] = totals["value"].to_numpy()
    return vector


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_FEATURES)
    for batch in batches:
        labels = np.repeat(
            batch["label"].to_numpy(), batch["features"].value_lengths().to_numpy()
        )
        flat_indices = labels * NUM_FEATURES + batch["features"].flatten().to_numpy()
        counts += np.bincount(flat_indices, minlength=len(counts))
    nonzero = np.flatnonzero(counts)
    yield pa.record_batch({"feature": nonzero, "value": counts[nonzero]})


def _log_count_ratios(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Compute each n-gram's log-count ratio of class 1 to class 0.

    Smoothing is proportional to class size, so rare n-grams are not biased to the minority class.
    """
    partial_counts = examples.select("label", "features").mapInArrow(
        _count_by_class, "feature long, value double"
    )
    counts = _collect_feature_sums(partial_counts, 2 * NUM_FEATURES).reshape(
        2, NUM_FEATURES
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = counts / totals + 2 * config.smoothing / totals.sum()
    return np.log(positive / negative) * (counts.sum(axis=0) >= config.min_documents)
