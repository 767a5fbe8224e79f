import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_distinct, lit, split

from parcelake.llm import hyperminhash, queries
from parcelake.llm.fuzzy_lines import drop_repeated_lines
from parcelake.llm.linking import SimilarityConfig, link_members
from parcelake.llm.union_find import find_roots
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    components,
    mutate_text,
    make_df,
    ascii_lower,
    random_text,
    shingles,
    find_component_roots,
    table_rows,
    split_words,
)
from tests.support import assert_same_rows


def test_union_find_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    roots = find_component_roots(range(400), edges)
    edges_df = make_df(spark, pa.schema({"a": pa.int64(), "b": pa.int64()}), edges * 2)
    assert_same_rows(
        find_roots(edges_df), [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_skewed_bucket_yields_exact_components_with_few_comparisons(spark):
    texts = [mutate_text(random_text(i % 3, 120), i, 1 + i % 7 * 3) for i in range(450)]
    pair_counts = []

    def count_pairs(pairs):
        pair_counts.append(pairs.count())
        return pairs

    df = make_df(spark, DOCUMENTS, enumerate(texts)).toDF("id", "text")
    members = df.select(lit(0).alias("bucket"), lit(len(texts)).alias("crowd"), "id")
    similarity = SimilarityConfig(
        80, lambda text: array_distinct(split(text, " ")), count_pairs
    )
    expected = components({i: set(text.split(" ")) for i, text in enumerate(texts)}, 80)
    linked = link_members(members, df, similarity)
    assert_same_rows(linked, [pair for pair in expected.items() if pair[0] != pair[1]])
    assert sum(pair_counts) < len(texts) ** 2 / 2 / 8


def expected_groups(rows, threshold_pct):
    shingle_sets = {
        doc_id: shingles(split_words(ascii_lower(text)), 5) for doc_id, text in rows
    }
    roots = components(
        {key: value for key, value in shingle_sets.items() if key is not None},
        threshold_pct,
    )
    return [
        (key, len(shingle_sets[key]), roots.get(key), roots.get(key) == key)
        for key, _ in rows
    ]


def test_corpus_groups_match_brute_force(spark, medium_dir):
    expected = expected_groups(
        table_rows(medium_dir, "documents", "doc_id", "text"), 85
    )
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)


def test_grouping_handles_edge_cases_large_clusters_and_threshold_pairs(
    spark, spread, scalable_plans
):
    words = random_text("edge", 24).split()
    texts = EDGE_CASE_TEXTS * 2 + [
        mutate_text(random_text("crowd", 150), i, i % 5) for i in range(200)
    ]
    texts += [" ".join(words[:count]) for count in (24, 21, 18)] + [
        EDGE_CASE_TEXTS[-1] + " end"
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    documents = make_df(spark, DOCUMENTS, rows, ["id", "kept", "bucket"])
    assert_same_rows(
        hyperminhash.group_near_duplicates(documents, 85), expected_groups(rows, 85)
    )


def test_jaccard_estimate_is_unbiased_after_collision_correction():
    rng = np.random.default_rng(0)
    n_pairs = 1500
    size = 2000
    offsets = np.arange(n_pairs + 1) * size
    sizes = np.full(n_pairs, size)

    def estimate_similarities(n_shared):
        hashes = rng.integers(0, 2**64, (n_pairs, 2 * size - n_shared), np.uint64)
        left_registers, right_registers = (
            hyperminhash.build_registers(np.sort(part).ravel(), offsets)
            for part in (hashes[:, :size], hashes[:, -size:])
        )
        return hyperminhash.estimate_jaccard(
            sizes, left_registers, sizes, right_registers
        )[0]

    uncorrected_bias = (
        hyperminhash.expected_collisions(sizes, sizes)[0] / hyperminhash.BUCKETS
    )
    assert abs(estimate_similarities(0).mean()) < uncorrected_bias / 3
    assert abs(estimate_similarities(1500).mean() - 0.6) < 0.003


def test_line_dedup_matches_brute_force(spark, scalable_plans):
    cluster = [
        f"{mutate_text(random_text('crowd', 50), i, i % 7)}\n\n{random_text(i, 8)}\nMenu "
        for i in range(120)
    ]
    pairs = [mutate_text(random_text(f"pair{i // 3}", 40), i, i % 3) for i in range(45)]
    texts = [
        *EDGE_CASE_TEXTS,
        " one\r\none\n\n two",
        "x" * 9000,
        EDGE_CASE_TEXTS[-1] + "!",
        *cluster,
        *pairs,
    ]
    lines = {
        (doc_id, line_number): line.strip(" \t\x0b\x0c\r")
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
    }
    roots = components(
        {line_id: shingles(line, 8) for line_id, line in lines.items()}, 80
    )

    def expected_row(doc_id, text):
        doc_lines = [
            ((doc_id, i), line) for i, line in enumerate((text or "").split("\n"))
        ]
        retained = [line for line_id, line in doc_lines if roots[line_id] == line_id]
        n_nonblank = sum(bool(lines[line_id]) for line_id, _ in doc_lines)
        return (
            doc_id,
            text and "\n".join(retained),
            "extra",
            n_nonblank,
            len(doc_lines) - len(retained),
        )

    rows = [*enumerate(texts), (13, texts[13])]
    documents = make_df(
        spark, DOCUMENTS, [*rows, (None, "one\none")], ["line", "n_lines", "_kept"]
    )
    assert_same_rows(
        drop_repeated_lines(documents),
        [*(expected_row(*row) for row in rows), (None, "one\none", "extra", 2, 0)],
    )


def test_line_dedup_recall_at_threshold_across_line_lengths(spark):
    rng = random.Random(2)
    alphabet = "abcdefghijklmnopqrstuvwxyzé語𝄞"
    texts = []
    for n_shingles in (20, 100, 300, 1500) * 150:
        line = "".join(rng.choices(alphabet, k=n_shingles + 7))
        texts.append(f"{line}\n{line[: n_shingles * 4 // 5 + 7]}")
    phrases = ["".join(rng.choices(alphabet, k=30)) for _ in range(20)]
    repetitive = [f"{phrase * 20}\n{phrase * 500}" for phrase in phrases]
    emoji = [chr(0x1F600 + i) for i in range(64)]
    multibyte = ["".join(rng.choices(emoji, k=107)) for _ in range(300)]
    multibyte = [f"{line}\n{line[:87]}" for line in multibyte]
    documents = make_df(spark, DOCUMENTS, enumerate(multibyte + texts + repetitive))
    deduplicated = drop_repeated_lines(documents).select("doc_id", "n_removed")
    removed_counts = [row.n_removed for row in sorted(deduplicated.collect())]
    assert max(removed_counts) == 1
    assert sum(removed_counts[: len(multibyte)]) >= 0.98 * len(multibyte)
    del removed_counts[: len(multibyte)]
    assert sum(removed_counts[: len(texts)]) >= 0.98 * len(texts)
    assert all(removed_counts[len(texts) :])


def test_line_dedup_detects_same_shingles_with_different_repeat_counts(spark):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyzé語𝄞"

    def repeat_phrase(length, *counts):
        phrase = "".join(rng.choices(alphabet, k=length))
        return "\n".join(phrase * count for count in counts)

    def join_cells(*widths):
        cells = ["", *("".join(rng.choices(alphabet, k=6)) for _ in range(4)), ""]
        return "\n".join(("-" * width).join(cells) for width in widths)

    # Synthetic low-quality lines.
    cases = [
        (repeat_phrase, 30, 2, 20),
        (repeat_phrase, 20, 3, 12),
        (repeat_phrase, 15, 5, 20),
        (join_cells, 8, 300),
    ]
    texts = [make_text(*sizes) for make_text, *sizes in cases for _ in range(100)]
    deduplicated = drop_repeated_lines(
        make_df(spark, DOCUMENTS, enumerate(texts))
    ).collect()
    hits_by_case = Counter(
        r.doc_id // 100
        for r in deduplicated
        if r.text == texts[r.doc_id].split("\n")[0]
    )
    assert [hits_by_case[case] for case in range(len(cases))] == [100] * len(cases)
