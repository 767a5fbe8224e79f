import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parcelake.llm import queries
from parcelake.llm.cutting_stock import plan_patterns, solve_relaxation
from parcelake.llm.packing import assemble_sequences, pack_pieces
from parcelake.llm.tokenizing import tokenize_and_chunk
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, make_df, table_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def token_ids(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in rows
    }


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


def test_lp_relaxation_matches_textbook_solution():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, amounts = solve_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(452.25) and np.allclose(
        amounts @ patterns, demand
    )


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing needs 11 bins for every 9 in the optimal packing.
    plan = plan_patterns(
        {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100
    )
    assert plan.total() == 9 * 10**9


@pytest.mark.parametrize(
    "least, most", [(1, 256), (40, 130), (70, 100), (120, 256), (256, 256)]
)
def test_plan_assigns_every_item_exactly_once(least, most):
    rng = random.Random(least)
    histogram = {
        size: rng.choice([1, 3, 10**3, 10**9]) for size in range(least, most + 1)
    }
    assigned = Counter()
    for pattern, n_bins in plan_patterns(histogram, 256).items():
        assert sum(size * count for size, count in pattern) <= 256
        assigned.update({size: count * n_bins for size, count in pattern})
    assert assigned == histogram


def test_corpus_packing_covers_all_tokens_with_little_padding(
    spark, medium_dir, tokenizer_file
):
    ids = token_ids(
        tokenizer_file, table_rows(medium_dir, "documents", "doc_id", "text")
    )
    pieces = sorted(queries.packed_pieces(spark, medium_dir).collect())
    covered = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (covered[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        covered[doc_id] += length
    assert covered == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) <= 2048 and lengths.total() > 0.99 * 2048 * len(
        lengths
    )


def test_sequences_match_tokenizer_output(
    spark, spread, scalable_plans, tokenizer_file
):
    rng = random.Random(0)
    parts = [
        *" \n\t\r.,'sdaé1😀\xa0\x85\u2028\u3000\x1c",
        "  ",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=i % 60)) for i in range(900)
    ]
    rows = [*enumerate(texts), *[(3, texts[3])] * 300, (None, "no id")]
    ids = token_ids(tokenizer_file, rows)
    documents = make_df(spark, DOCUMENTS, rows, ["length", "ids", "offset"])
    packed = pack_pieces(tokenize_and_chunk(documents, tokenizer_file, 1, 300), 300)
    pieces = packed.collect()
    sequences = sorted(assemble_sequences(packed, 300, 7).collect())
    assert sequence_lengths(pieces).total() == sum(
        len(ids[doc_id]) for doc_id, _ in rows
    )
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected[piece.sequence_id] += ids[piece.doc_id][piece.start :][
            : piece.length
        ].tolist()
    for row in sequences:
        padding = [7] * (0 if row.n_tokens.bit_count() == 1 else 300 - row.n_tokens)
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == expected[row.sequence_id] + padding
        )


def test_oversized_piece_raises_value_error(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
