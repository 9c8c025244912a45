"""Tests for tokenization and harmonic bin packing."""

import json
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm import queries
from pricetrail.llm.packing import (
    Piece,
    compute_piece_lengths,
    harmonic_bins,
    pack_documents,
    padded_sequences,
)
from pricetrail.llm.tokenising import TextEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ7.'é語 \n\t\r\xa0 　\x85\x1c\x00",
    "'s",
    "'ll",
    "  ",
    " word",
    "<|endoftext|>",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TextEncoder:
    return TextEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(queries.tokenizer_file()).read_text())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (ids,) = TextEncoder(json.dumps(tokenizer_config)).encode([b"two words"])
    assert ids.tolist() == encode_token_ids(
        Tokenizer.from_str(json.dumps(tokenizer_config)), "two words"
    )


@pytest.mark.parametrize(
    ("tokens", "max_waste", "lengths"),
    [
        (1, 0, [1]),
        (2048, 0, [2048]),
        (1500, 0.03, [1024, 476]),
        (1500, 1, [1500]),
        (4796, 0, [2048, 2048, 682, 18]),
    ],
)
def test_splits_documents_to_fit_size_classes(tokens, max_waste, lengths):
    assert compute_piece_lengths(tokens, 2048, 32, max_waste) == lengths


def test_class_k_bins_hold_k_pieces_and_partial_bins_are_merged():
    lengths = [40, 30, 70, 50, 26, 20, 33, 25, 24, 22, 21, 45]
    bins = harmonic_bins(
        [Piece(0, 0, 0, length, b"") for length in lengths], capacity=100, classes=4
    )
    actual = [[piece.length for piece in pieces] for pieces in bins]
    assert actual == [[70], [40, 50], [30, 26, 33], [20, 25, 24, 22], [45, 21]]


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, tokenizer):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces = (
        pack_documents(docs_df, queries.tokenizer_file(), end_id=1, capacity=256)
        .coalesce(1)
        .collect()
    )
    actual = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]
    tokenized_docs = [
        (doc_id, [*encode_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(ids), *pair)
            for doc_id, ids in tokenized_docs
            for pair in enumerate(ids)
        ],
    )
    assert max(get_sequence_lengths(pieces)) <= 256


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.tokenizer_file(), end_id=1
        ).collect()
        == []
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i % 20, generate_text(10 + i, i)) for i in range(40)]
    input_dfs = (
        make_documents_df(spark, ordered_rows, partitions=1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(df, queries.tokenizer_file(), end_id=1, capacity=128)
        for df in input_dfs
    )
    assert_same_rows(forward_df, reversed_df)


def test_concatenates_pieces_into_padded_sequences(spark, tokenizer):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)], 1),
        queries.tokenizer_file(),
        1,
        6,
    )
    (sequence,) = padded_sequences(pieces_df, pad_id=9, capacity=6).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_token_ids(tokenizer, "a b"),
        1,
        1,
        9,
        9,
    ]
    assert sequence.lengths == [3, 1]


def test_harmonic_packing_query_on_sample_data(spark, small_sample, tokenizer):
    rows = read_rows(small_sample, "documents", "doc_id", "text")
    tokenized_docs = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.harmonic_packing(spark, small_sample).orderBy("start").collect()
    packed_token_counts = defaultdict(int)
    for piece in pieces:
        assert piece.start == packed_token_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokenized_docs[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: ids.size for doc_id, ids in tokenized_docs.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.98 * 2048
