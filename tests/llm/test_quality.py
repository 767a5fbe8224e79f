import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from parcelake.llm import nbsvm, queries
from parcelake.llm.likelihood_ratio import QualityRules, evaluate_quality
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    table_rows,
    split_words,
)
from tests.support import assert_same_rows

LABELS = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def test_base_counts_on_edge_cases_without_trusted_documents(spark, scalable_plans):
    phrase = random_text("half", 13)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d a b",
        "a a a a",
        "<a> #\n<a> #\n \n \n<a> # ",
        random_text(1, 49),
    ]
    texts += [
        random_text(2, 50),
        f"{phrase} {phrase} {random_text(3, 26)}",
        f"{phrase} {phrase} {random_text(3, 25)}",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b c a b c")]
    documents = make_df(spark, DOCUMENTS, rows, ["kept", "words", "trusted"])
    results = evaluate_quality(documents, documents.limit(0)).collect()
    assert_same_rows([row[:7] for row in results], [base_counts(*row) for row in rows])
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in results)


def test_log_ratio_matches_hand_computed_values(spark):
    documents = make_df(
        spark, DOCUMENTS, [(1, "good good"), (2, "good junk"), (3, "junk junk")]
    )
    rules = QualityRules(min_words=1, buckets=4099, smoothing=1.0)
    results = (
        evaluate_quality(documents, documents.filter("doc_id = 1"), rules)
        .sort("doc_id")
        .collect()
    )
    good, junk, trusted_bigram, other_bigram = (
        math.log(ratio) for ratio in (3 / 2, 1 / 2, 1.5, 0.75)
    )
    expected = [
        2 * good + trusted_bigram,
        good + junk + other_bigram,
        2 * junk + other_bigram,
    ]
    assert np.allclose([row.log_ratio * 3 for row in results], expected, atol=2e-3)
    assert [row.kept for row in results] == [True, False, False]


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, medium_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    rows = table_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in results.values()], [base_counts(*row) for row in rows]
    )
    labels = dict(table_rows(medium_dir, "labels", "doc_id", "quality"))

    def retention_rate(label):
        passed = [row for row in results.values() if not row.base_failed]
        return np.mean([row.kept for row in passed if labels.get(row.doc_id) == label])

    assert (
        retention_rate(1) > 0.99
        and retention_rate(None) > 0.85
        and retention_rate(0) < 0.1
    )


def test_classifier_accuracy_on_held_out_documents(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir).collect()
    labels = dict(table_rows(medium_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.96


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = [i for i in range(30) if zlib.crc32(b"%d" % i) % 3 == 1]
    documents = make_df(spark, DOCUMENTS, [(i, random_text(i, 9)) for i in range(30)])
    labels = make_df(spark, LABELS, [(i, 0) for i in held_out]).toDF(
        "doc_id", "quality"
    )
    assert {
        row.score for row in queries.with_quality_scores(documents, labels).collect()
    } == {0.5}


def test_sharded_classifier_handles_edge_cases(spark, scalable_plans):
    rows = [
        (i, random_text(i, 20) + (" fine" if i % 2 else " awful") * 2)
        for i in range(120)
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 200), (None, "fine fine"), rows[0]]
    labels = [(i, i % 2) for i in range(80)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (81, None),
        (200, 0),
    ]
    documents = make_df(
        spark, DOCUMENTS, rows + edge_case_rows, ["score", "label", "features"]
    )
    config = nbsvm.TrainingConfig(shard_features=2000)
    model = nbsvm.fit_classifier(documents, make_df(spark, LABELS, labels), config)
    scored = model.classify(documents).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows + edge_case_rows) and all(
        0 < row.score < 1 for row in scored
    )
    assert all(by_id[i].predicted == i % 2 for i in range(80, 120))
    assert by_id[200].score == by_id[201].score


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = np.sign(feature_mask @ ratios + rng.normal(size=60))
    config = nbsvm.TrainingConfig(max_epochs=3000, tolerance=1e-8)
    feature_indices = list(map(np.flatnonzero, feature_mask))
    solution = nbsvm.dual_coordinate_descent(feature_indices, labels, ratios, config)
    vectors = feature_mask * ratios
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)

    def loss(weights):
        margins = labels * (vectors @ weights[:-1] + weights[-1])
        return weights @ weights / 2 + config.cost * np.maximum(1 - margins, 0).sum()

    assert all(
        loss(solution) <= loss(solution + delta)
        for delta in rng.normal(0, 0.01, (300, 7))
    )
