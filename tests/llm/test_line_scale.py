import random
from collections import Counter

import pyarrow as pa
import pytest

from parcelake.llm import fuzzy_lines, linking, tables
from tests.llm.corpus import DOCUMENTS, mutate_text, make_df, random_text, shingles
from tests.support import assert_same_rows, settings, measure_shuffle


def test_unmatched_lines_are_not_shuffled_once_per_band(spark):
    # Synthetic lines of random characters.
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklé語", k=60)) for _ in range(3000)]
    documents = make_df(spark, DOCUMENTS, enumerate(texts))

    def deduplicate_lines():
        # The optimization relies on broadcasting small tables, which ``measure_shuffle`` disables.
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
            return fuzzy_lines.drop_repeated_lines(documents)

    assert measure_shuffle(spark, deduplicate_lines)["rows"] < 6 * len(texts)


def test_signature_file_count_does_not_exceed_shuffle_partitions(spark, monkeypatch):
    file_counts = []
    original_materialize = tables.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        if "bucket_0" in materialized.columns:
            file_counts.append(len(materialized.inputFiles()))
        return materialized

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    documents = make_df(spark, DOCUMENTS, [(i, random_text(i, 9)) for i in range(300)])
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with settings(spark, large_table_conf):
        fuzzy_lines.drop_repeated_lines(documents)
    assert 1 < max(file_counts) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_two_member_buckets_are_paired_without_center_selection(spark):
    pair_rows = [(i // 2 * 6 + band, 2, i) for i in range(400) for band in range(6)]
    rows = [*pair_rows, (-1, 3, 500), (-1, 3, 7), (-1, 3, -5), (-2, 2, 9), (-2, 2, 9)]
    members = make_df(
        spark, pa.schema(dict.fromkeys(["bucket", "crowd", "id"], pa.int64())), rows
    )
    expected = [(i, i + 1) for i in range(0, 400, 2)] + [(-5, 7), (7, 500)]
    assert_same_rows(linking._pair_with_bucket_centers(members), expected)
    assert measure_shuffle(spark, lambda: linking._pair_with_bucket_centers(members))[
        "rows"
    ] < 2 * len(rows)


@pytest.mark.parametrize("previewed", [0, 40, 5000])
def test_bucket_counts_are_exact_for_any_sample_size(spark, previewed):
    rng = random.Random(6)
    buckets = (
        [rng.randrange(-2000, 2000) for _ in range(3000)] + [7] * 900 + [-(2**63)] * 2
    )
    rng.shuffle(buckets)
    schema = pa.schema({"bucket": pa.int64()})
    bands, sample = (
        make_df(spark, schema, zip(keys)) for keys in (buckets, buckets[:previewed])
    )
    expected = [
        (bucket, count) for bucket, count in Counter(buckets).items() if count > 1
    ]
    assert_same_rows(linking.count_shared_buckets_by_sort(bands, sample, 256), expected)


def test_bitmap_filter_prunes_dissimilar_pairs_without_false_negatives(spark):
    # Synthetic near-duplicates and edge-case lines.
    texts = [mutate_text(random_text(i % 2, 60), i, i % 12) for i in range(60)]
    texts += [mutate_text(random_text("long", 2000), i, i * 20) for i in range(3)]
    texts += [
        "é語𝄞" * 4,
        "é語𝄞" * 900,
        "ab",
        "abcdefghijkl",
        "abcdefghijk",
        "has no bitmap",
    ]
    sets = [shingles(text, 8) for text in texts]
    config = fuzzy_lines.LineMatchConfig()
    jaccard_pct = {
        (left, right): 100
        * len(sets[left] & sets[right])
        / len(sets[left] | sets[right])
        for right in range(len(texts))
        for left in range(right)
    }
    lines = make_df(spark, DOCUMENTS, enumerate(texts[:-1])).toDF("id", "text")
    pairs = make_df(
        spark, pa.schema({"left": pa.int64(), "right": pa.int64()}), jaccard_pct
    )
    candidates = fuzzy_lines._filter_pairs_by_bitmap(
        fuzzy_lines._build_shingle_bitmaps(lines, config), config, pairs
    )
    candidates = set(map(tuple, candidates.collect()))
    missing_bitmap = {pair for pair in jaccard_pct if len(texts) - 1 in pair}
    assert candidates >= missing_bitmap | {
        pair for pair in jaccard_pct if jaccard_pct[pair] >= 80
    }
    assert all(jaccard_pct[pair] > 60 for pair in candidates if max(pair) < 60)


@pytest.mark.parametrize("ids", [(-3, 2), (-(2**63), 2**63 - 1), ("a", "b")])
def test_keeps_first_matching_line_regardless_of_id_type_or_range(spark, ids):
    line, (first_id, second_id) = random_text("shared", 40), ids
    schema = pa.schema({"doc_id": pa.array(ids).type, "text": pa.string()})
    rows = [(second_id, f"{line}!\nlast"), (first_id, f"top\n\n{line}\n{line}?")]
    assert_same_rows(
        fuzzy_lines.drop_repeated_lines(make_df(spark, schema, rows)),
        [(first_id, f"top\n\n{line}", 3, 1), (second_id, "last", 2, 1)],
    )
