import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsift.llm import queries
from callsift.llm.packing import build_sequences, tokenize_and_split, pack_pieces
from callsift.llm.packing_plan import combinations, plan_packing, solve_repeats
from callsift.llm.tokens import Encoder
from tests.llm.corpus import (
    make_documents,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def assert_sequences_are_gapless(rows, window):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= window
    )
    return 1 - sum(end_offsets.values()) / (window * len(end_offsets))


@settings(deadline=None, max_examples=500)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n\t\r\x1c\x85\xa0'sdlt9.é")
    )
)
@example("a<|endoftext|> b")
@example("it's  a\t <|endoftext|> \n b. " * 20_000)
@example("x" * 3000 + " " * 3000 + "y")
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_encoder_matches_tokenizer_splits_across_code_points(encoder, plain_ids):
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(code_points), 64):
        text = " ".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        assert encoder.encode(text).tolist() == plain_ids(text), hex(code_points[start])


def test_encoder_supports_other_vocabulary_types():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Some  Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode("Some  Words").tolist() == expected


def test_combinations_sum_to_window_size():
    assert list(combinations(4, 3, 4)) == [(4, 0, 0), (3, 1, 0), (2, 2, 0), (2, 1, 1)]


@given(st.lists(st.integers(0, 50) | st.integers(0, 10**10), min_size=12, max_size=12))
def test_solve_repeats_satisfies_nnls_optimality_conditions(counts):
    combos = np.array(list(combinations(12, 3, 12)))
    histogram = np.array([0, *counts], float)
    repeats = solve_repeats(combos, histogram)
    packing_matrix = np.array(
        [np.bincount(combo, minlength=13)[1:] for combo in combos]
    )
    neg_gradient = (
        packing_matrix @ (histogram[1:] - repeats @ packing_matrix) / max(*counts, 1)
    )
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (np.abs(neg_gradient[repeats > 0]) < 1e-6).all()
    )


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 301), st.integers(1, 10**9) | st.integers(1, 5), max_size=30
    )
)
def test_packing_plan_uses_each_piece_exactly_once(histogram):
    packed_counts = Counter()
    for pieces, repeats in sum(plan_packing(histogram, 301, 3), []):
        assert repeats > 0 and sum(pieces.elements()) <= 301
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == histogram


def test_least_squares_finds_packing_missed_by_longest_first_heuristic():
    solved, residual = plan_packing({40: 1000, 30: 2000}, 100, 3)
    assert solved == [({40: 1, 30: 2}, 1000)] and not residual


def test_sample_corpus_is_packed_losslessly_with_low_padding(
    spark, medium_tables, plain_ids
):
    texts = (
        queries.read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in texts
    }
    rows = queries.packed_sequences(spark, medium_tables).collect()
    packed_lengths = Counter()
    for row in sorted(rows):
        assert (row.start, row.doc_tokens) == (
            packed_lengths[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        packed_lengths[row.doc_id] += row.length
    assert packed_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert assert_sequences_are_gapless(rows, 2048) < 0.01


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file, plain_ids):
    texts = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text(4, 20_000)),
        *[(3, "a repeated row")] * 200,
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents(spark, texts), "length", "ids"),
        tokenizer_file,
        1,
        window=64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "first", "number", "piece"),
        window=64,
    )
    rows = packed_df.collect()
    assert preserves_input_columns(rows)
    assert_sequences_are_gapless(rows, 64)

    unpacked = Counter()
    for sequence in build_sequences(packed_df, pad_id=7, window=64).collect():
        *parts, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (64 - sum(sequence.lengths))
        unpacked.update(zip(sequence.doc_ids, (tuple(part.tolist()) for part in parts)))
    tokenized_docs = [(doc_id, (*plain_ids(text), 1)) for doc_id, text in texts]
    assert unpacked == Counter(
        (doc_id, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_accepts_empty_input_and_rejects_oversized_pieces(spark, tokenizer_file):
    assert pack_pieces(
        tokenize_and_split(make_documents(spark, []), tokenizer_file, 1)
    ).isEmpty()
    with pytest.raises(ValueError):
        plan_packing({65: 1}, 64, 3)
