"""Tests that tokenization matches the reference tokenizer and that packing is lossless and within its bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, generate_sample_texts, make_dirty_documents
from wakehouse.llm.packing import build_sequences, place_pieces, plan_sequences
from wakehouse.llm.texts import TextBlock
from wakehouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    tokenize_and_chunk,
    tokenizer_path,
)
from wakehouse.session import create_small_dataframe

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\u00a0\u2003\u3000'.,<|é語×7\0",
    "  ",
    "\n\n",
    "s",
    "re",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, derandomize=True, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(TextBlock(pa.record_batch({"text": texts})))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    plan = plan_sequences(counts, 40)
    assigned = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and sum(pattern.elements()) <= 40
        assigned.update({length: count * repeats for length, count in pattern.items()})
    assert assigned == counts
    assert len(plan) <= 3 * len(counts)


def test_exact_complements_use_fewer_sequences_than_best_fit_alone():
    plan = plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert [(sorted(pattern.elements()), repeats) for pattern, repeats in plan] == [
        ([2, 3, 5], 1),
        ([2, 4, 4], 1),
    ]


def test_packing_is_near_optimal_for_skewed_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 1_024 + 1 for _ in range(50_000)]
    assert sum(
        count for _, count in plan_sequences(Counter(lengths), 1_024)
    ) <= 1.001 * math.ceil(sum(lengths) / 1_024)


def test_packed_sequences_round_trip_every_document(spark):
    texts = generate_sample_texts()
    path = tokenizer_path(BYTE_LEVEL_TOKENIZER)
    placements = place_pieces(
        tokenize_and_chunk(
            make_dirty_documents(spark, texts), path, end_id=2, capacity=256
        ),
        256,
    )
    pieces = {doc_id: {} for doc_id in texts}
    for sequence in build_sequences(placements).collect():
        ids, offset = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces[piece.doc_id][piece.piece] = ids[piece.offset : offset]
        assert offset == len(ids) <= 256

    tokenizer = Tokenizer.from_file(str(path))
    for doc_id, text in texts.items():
        first_piece, *full_pieces = (
            pieces[doc_id][index] for index in range(len(pieces[doc_id]))
        )
        assert all(len(ids) == 256 for ids in full_pieces)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.concatenate([first_piece, *full_pieces]).tolist() == [*expected, 2]
    for row in placements.select("doc_id", "piece", "start").collect():
        assert row.start == (
            row.piece and len(pieces[row.doc_id][0]) + 256 * (row.piece - 1)
        )


def test_places_duplicate_rows_and_preserves_extra_columns(spark):
    schema = "doc_id long, piece int, length long, number string, offset string"
    rows = place_pieces(
        create_small_dataframe(spark, [(None, 0, 4, "mine", "replaced")] * 4, schema), 8
    ).collect()
    assert sorted((row.sequence_id, row.offset, row.number) for row in rows) == [
        (sequence_id, offset, "mine") for sequence_id in (0, 1) for offset in (0, 4)
    ]


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            create_small_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_empty_corpus_produces_no_sequences(spark):
    assert place_pieces(
        tokenize_and_chunk(
            documents(spark, {}), tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
        )
    ).isEmpty()
