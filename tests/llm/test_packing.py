"""Test that sequence packing is lossless and that the subset-sum solver matches an exhaustive search."""

import os
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, in_order, generate_text
from tillcast.llm.jobs import default_tokenizer_file
from tillcast.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    Piece,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    pack_windows,
)
from tillcast.llm.tokenization import Encoder

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    *"a7é日😀.'«\n\t\x1c\u00a0\u2003\u3000\u0085",
    " ",
    " ",
    "  ",
    "'s",
    " the",
    "ア",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 70),
)
def test_subset_sum_matches_exhaustive_search(available, capacity):
    selected = solve_subset_sum(available.items(), capacity)
    sums = (
        np.dot(counts, list(available))
        for counts in product(*(range(count + 1) for count in available.values()))
    )
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in sums if total <= capacity
    )
    assert all(count <= available[length] for length, count in selected.items())


def get_packed_lengths(lengths, config):
    pieces = (
        Piece(doc_id, length, 0, np.zeros(length, TOKEN_ID_DTYPE))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window] for window in pack_windows(pieces, config)
    ]


def test_uses_fewer_windows_than_first_fit():
    assert get_packed_lengths(
        [5, 4, 3, 3, 3, 2], PackingConfig(window=10, max_slack=10)
    ) == [[5, 2, 3], [4, 3, 3]]


def test_splits_pieces_only_to_stay_within_max_slack():
    assert (
        get_packed_lengths([6] * 5, PackingConfig(window=10, max_slack=4)) == [[6]] * 5
    )
    assert (
        list(
            map(sum, get_packed_lengths([6] * 5, PackingConfig(window=10, max_slack=0)))
        )
        == [10] * 3
    )


def test_packing_round_trips_all_documents(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = pack_documents(
        documents(spark, rows),
        default_tokenizer_file(),
        PackingConfig(window=128, pool_size=16),
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 128, pad_id=9).collect()
    }

    actual, piece_lengths = [], defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda row: row.offset):
        assert piece.offset == sum(piece_lengths[piece.sequence_id])
        piece_lengths[piece.sequence_id].append(piece.length)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length].tolist()
        actual += [
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenized = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert in_order(actual) == in_order(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized
        for indexed_token in enumerate(ids)
    )

    for sequence_id, row in sequences.items():
        assert row.lengths == piece_lengths[sequence_id]
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE)[sum(row.lengths) :].tolist() == [
            9
        ] * (128 - sum(row.lengths))
    assert (
        sum(sum(lengths) < 120 for lengths in piece_lengths.values())
        <= spark.sparkContext.defaultParallelism
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_file()).collect() == []
    )
