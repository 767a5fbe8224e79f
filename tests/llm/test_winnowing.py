import random
import re

import pyarrow as pa
from pyspark.sql.functions import col, split

from parcelake import catalog
from parcelake.llm import queries
from parcelake.llm.winnowing import find_benchmark_passages, compute_fingerprints
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_df,
    ascii_lower,
    random_text,
    shingles,
)
from tests.support import query_duckdb, assert_same_table

ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_benchmark_contamination_matches_equivalent_sql(spark, small_dir):
    expected = query_duckdb(
        small_dir, catalog.equivalent_sql(queries.benchmark_contamination)
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, small_dir), expected)


def test_finds_all_shared_ngrams_without_false_positives(spark, spread, scalable_plans):
    rng = random.Random(0)
    item_words = random_text("item", 40).split()

    def random_ab_text(n_words):
        return " ".join(rng.choices("ab", k=n_words))

    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:12])),
        (1, "ΟΔΟΣ 😀"),
        (2, "One"),
        (3, None),
    ]
    items += [
        (4, "?!"),
        (5, random_ab_text(40)),
        (6, "again " * 12),
        (None, "tail end"),
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [random_ab_text(i * 9) for i in range(30)]
        + ["οδος 😀", "the tail, end", "tail"]
    )
    texts += [
        f"{random_text(start, start % 7)} {', '.join(item_words[start : start + count])}. {random_text(count, 3)}"
        for start in range(31)
        for count in (9, 10, 13)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "one two ONE")]
    results = find_benchmark_passages(
        make_df(spark, DOCUMENTS, rows, ["key", "words", "n_hit"]),
        make_df(spark, ITEMS, items * 2),
    ).collect()

    item_ngrams = [
        (item_id, shingles(split_words(text), 10)) for item_id, text in items
    ]
    assert len(results) == len(set(rows))
    for row in results:
        words = split_words(dict(rows)[row.doc_id])
        hits = [
            (item_id, range(start, start + width))
            for item_id, ngrams in item_ngrams
            for width in set(map(len, ngrams))
            for start in range(len(words) - width + 1)
            if tuple(words[start : start + width]) in ngrams
        ]
        positions = sorted({position for _, span in hits for position in span})
        assert (row.n_words, row.n_hit) == (len(words), len(positions))
        assert [
            position for span in row.spans for position in range(*span)
        ] == positions
        assert row.item_ids == sorted({item_id for item_id, _ in hits} - {None})


def test_fingerprint_density_is_about_two_sevenths(spark):
    documents = make_df(spark, DOCUMENTS, [(1, random_text(1, 7000))])
    words = documents.select(
        col("doc_id").alias("key"), split("text", " ").alias("words")
    )
    assert 1900 < compute_fingerprints(words, 10).count() < 2100
