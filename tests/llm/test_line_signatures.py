import random
import zlib

import pytest

from parcelake.llm import fuzzy_lines
from tests.llm.corpus import DOCUMENTS, make_df
from tests.support import assert_same_rows, final_plan


def test_minhash_needs_distinct_shingles_only_for_repetitive_lines(spark):
    # Synthetic lines of random characters.
    rng = random.Random(4)
    config = fuzzy_lines.LineMatchConfig()
    texts = [
        "".join(rng.choices("abcdefghijklé語𝄞", k=k)) for k in (5, 40, 300, 2000) * 50
    ]
    documents = make_df(
        spark, DOCUMENTS, enumerate(texts + [line[:30] * 9 for line in texts])
    )
    lines = fuzzy_lines._deduplicate_exact_lines(fuzzy_lines._lines(documents))
    signatures = fuzzy_lines._minhash_all_shingles(lines, config)
    assert "array_distinct" not in final_plan(signatures)

    expected = {
        row.doc_id: row
        for row in fuzzy_lines._minhash_distinct_shingles(lines, config).collect()
    }
    dense_signatures = signatures.filter("NOT sparse").collect()
    assert len(dense_signatures) >= 0.97 * len(texts)
    for row in dense_signatures:
        shared_buckets = set(row[-config.bands :]) & set(
            expected[row.doc_id][-config.bands :]
        )
        assert row.doc_id < len(texts) and len(shared_buckets) >= config.bands - 1


def xxhash64(*numbers):
    """Compute Spark's ``xxhash64`` of long integers in pure Python."""
    p1 = 0x9E3779B185EBCA87
    p2 = 0xC2B2AE3D27D4EB4F
    p3 = 0x165667B19E3779F9
    p4 = 0x85EBCA77C2B2AE63
    p5 = 0x27D4EB2F165667C5
    mask = 2**64 - 1

    def rotate_left(value, bits):
        return (value << bits | (value & mask) >> 64 - bits) & mask

    state = 42
    for number in numbers:
        state = (
            rotate_left(state + p5 + 8 ^ rotate_left(number * p2, 31) * p1, 27) * p1
            + p4
            & mask
        )
        for bits, factor in (33, p2), (29, p3), (32, 1):
            state = (state ^ state >> bits) * factor & mask
    return state - (state >> 63 << 64)


def reference_signature(line, bands, rows):
    """Return the line's sparse flag and LSH buckets, computed one hash at a time."""
    ngrams = [line[i : i + 8].encode("utf-32-be") for i in range(max(len(line) - 7, 1))]
    threshold = int(4 * bands * rows / len(ngrams) * 2**40) - 1
    samples = [[] for _ in range(bands)]
    for i, ngram in enumerate(ngrams):
        for hash_round in range((threshold >> 40) + 1):
            hash_bits = xxhash64(hash_round << 32 | zlib.crc32(ngram)) % 2**64
            value = hash_round << 40 | hash_bits >> 24
            if value <= threshold or i == hash_round == 0:
                samples[hash_bits % 4096 % bands].append(
                    ((hash_bits >> 12) % 4096 % rows, value)
                )

    def hash_band(band):
        ranks = (
            [(row ^ slot) << 56 | value for slot, value in samples[band]]
            for row in range(rows)
        )
        return xxhash64(band, *map(min, ranks)) if samples[band] else None

    empty_slots = bands * rows - sum(
        len(dict(band_samples)) for band_samples in samples
    )
    return empty_slots * 15 > bands * rows, *map(hash_band, range(bands))


@pytest.mark.parametrize("bands, rows", [(12, 5), (3, 1)])
def test_signatures_are_independent_of_shingle_block_boundaries(spark, bands, rows):
    # Synthetic lines of random characters.
    rng = random.Random(7)
    config = fuzzy_lines.LineMatchConfig(bands=bands, rows=rows)
    lengths = [*range(1, 34), *range(244, 250), 3000]
    texts = ["".join(rng.choices("abcdefghijklé語𝄞", k=k)) for k in lengths]
    texts += [text * 200 for text in texts[:12]]
    lines = fuzzy_lines._lines(make_df(spark, DOCUMENTS, enumerate(texts)))
    assert_same_rows(
        fuzzy_lines._minhash_all_shingles(
            fuzzy_lines._deduplicate_exact_lines(lines), config
        ),
        [
            (doc_id, 0, *reference_signature(text, bands, rows))
            for doc_id, text in enumerate(texts)
        ],
    )
