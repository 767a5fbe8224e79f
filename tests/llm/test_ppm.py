import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from parcelake.llm import queries
from parcelake.llm.ppm import score_documents
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_df,
    ascii_lower,
    random_text,
    table_rows,
    split_words,
)
from tests.support import assert_same_rows


def predictions(text, order):
    data = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for context, symbol in predictions(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += 1
    return trie


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            s: n for s, n in trie.get(context[start:], {}).items() if s not in excluded
        }
        total_weight = sum(counts.values()) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / total_weight
        escape_prob *= len(counts) / total_weight if counts else 1
        excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


def word_scores(texts, training_texts):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for text in texts:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield len(frequencies), sum(count > 0 for count in frequencies), total, score


def test_reference_model_probabilities_sum_to_one():
    trie = build_trie(["abracadabra", "banana"], 2)
    for context in (b"ra", b"na", b"zz"):
        assert math.isclose(
            sum(probability(trie, context, symbol) for symbol in range(256)), 1
        )


@pytest.mark.parametrize(
    "order, broadcast_keys, trained", [(4, 40, 12), (6, 0, 12), (0, 999, 0)]
)
def test_scores_match_reference_model(
    spark, scalable_plans, order, broadcast_keys, trained
):
    texts = [random_text(i, 60) for i in range(8)] + [
        "abracadabra",
        "Banana bandana",
        None,
    ]
    texts += [
        "again again",
        *EDGE_CASE_TEXTS[:-1],
        "abracabanana",
        random_text(0, 30) + random_text(20, 30),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "banana")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id < trained
    ]
    trie = build_trie(training_texts, order)
    expected = []
    for (doc_id, text), baseline in zip(
        rows, word_scores([text for _, text in rows], training_texts)
    ):
        ngram_counts = Counter(predictions(text, order))
        score = sum(
            n * math.log10(probability(trie, *ngram))
            for ngram, n in ngram_counts.items()
        )
        expected.append(
            (doc_id, *baseline, score, -score / math.log10(2) / ngram_counts.total())
        )
    documents = make_df(spark, DOCUMENTS, rows, ["score", "key", "row", "training"])
    scores = score_documents(documents, col("doc_id") < trained, order, broadcast_keys)
    assert_same_rows(scores, expected)


def test_held_out_corpus_texts_compress_well(spark, small_dir):
    texts = dict(sorted(table_rows(small_dir, "documents", "doc_id", "text")))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    baseline = word_scores(
        texts.values(), [texts[doc_id] for doc_id in texts if not held_out[doc_id]]
    )
    scores = queries.language_model_scores(spark, small_dir).collect()
    expected = [(*split, *stats) for split, stats in zip(held_out.items(), baseline)]
    assert_same_rows([row[:6] for row in scores], expected)
    bits_per_byte = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 3
