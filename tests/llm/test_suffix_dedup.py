"""Tests for removing byte spans seen in earlier documents, using a set of all windows as the reference."""

from __future__ import annotations

import random

import pytest

from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_sample_texts,
    positions_to_spans,
    make_dirty_documents,
)
from wakehouse.llm.suffix_dedup import remove_repeated_bytes


def brute_force_suffix_dedup(texts: dict, window: int) -> dict:
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        ngrams = [data[i : i + window] for i in range(len(data) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        retained = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        expected[doc_id] = {
            "n_bytes": len(data),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "kept": retained,
        }
    return expected


def test_removed_bytes_match_brute_force(spark):
    texts = generate_sample_texts()
    result = remove_repeated_bytes(
        make_dirty_documents(spark, texts), whole_characters=False
    )
    assert collect_by_id(result) == brute_force_suffix_dedup(texts, 50)


def test_matches_brute_force_with_more_buckets_than_a_block_can_fill(
    spark, monkeypatch
):
    monkeypatch.setattr("wakehouse.llm.exchange.RECORDS_PER_BUCKET", 60)
    monkeypatch.setattr("wakehouse.llm.exchange._MOST_LOAD", 500)
    texts = generate_sample_texts(seed=2)
    assert collect_by_id(
        remove_repeated_bytes(documents(spark, texts), whole_characters=False)
    ) == brute_force_suffix_dedup(texts, 50)


@pytest.mark.parametrize(
    ("window", "shard_segments"), [(1, 1_000), (13, 30), (20, 1_000)]
)
def test_matches_brute_force_with_custom_window_sizes_and_skewed_anchors(
    spark, window, shard_segments
):
    rng = random.Random(window)
    texts = {
        doc_id: "".join(rng.choices("ab", [3, 1], k=rng.randrange(90)))
        for doc_id in range(60)
    }
    result = remove_repeated_bytes(
        documents(spark, texts), window, False, shard_segments
    )
    assert collect_by_id(result) == brute_force_suffix_dedup(texts, window)


def test_preserves_partially_matched_multibyte_characters(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "è" and "ê" share their first byte.
    result = collect_by_id(
        remove_repeated_bytes(
            documents(spark, {1: "é passage è", 2: "ĩ passage ê"}), window=8
        )
    )
    assert result[2] == {
        "n_bytes": 13,
        "n_removed": 9,
        "spans": [{"start": 2, "end": 11}],
        "kept": "ĩê".encode(),
    }


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "short", 3: "short"}], ids=["no rows", "no windows"]
)
def test_removes_nothing_when_corpus_has_no_windows(spark, texts):
    assert collect_by_id(
        remove_repeated_bytes(documents(spark, texts))
    ) == brute_force_suffix_dedup(texts, 50)
