"""Tests for word-level substring deduplication, using brute-force window counts as the reference."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_sample_texts,
    positions_to_spans,
    make_dirty_documents,
)
from wakehouse.llm.substring_dedup import remove_repeated_windows, repeat_profile


def brute_force_substring_dedup(texts: dict, window: int) -> dict:
    words_by_doc = {
        doc_id: re.findall("[^ \t-\r]+", text or "") for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    expected = {}
    for doc_id, words in words_by_doc.items():
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected[doc_id] = {
            "n_words": len(words),
            "n_removed": len(removed),
            "spans": positions_to_spans(removed),
            "text": text,
        }
    return expected


@pytest.mark.parametrize(("window", "first_length"), [(35, 9), (3, 1)])
def test_removed_words_match_brute_force(spark, window, first_length):
    texts = generate_sample_texts()
    result = remove_repeated_windows(
        make_dirty_documents(spark, texts), window, first_length, keep_layout=False
    )
    assert collect_by_id(result) == brute_force_substring_dedup(texts, window)


def test_preserves_whitespace_around_removed_spans(spark):
    result = collect_by_id(
        remove_repeated_windows(
            documents(spark, {1: "Head\n\nx y\tz\n tail", 2: "x  y z"}), 3
        )
    )
    assert [result[doc_id]["text"] for doc_id in (1, 2)] == ["Head\n\n\n tail", ""]


def test_repeat_profile_doubles_length_until_no_window_repeats(spark):
    profile = repeat_profile(
        documents(spark, {1: "p a b c d e", 2: "a b c d e q", 3: "r a b"}),
        first_length=2,
    )
    actual = {
        (row.length, row.doc_id): [tuple(span) for span in row.spans]
        for row in profile.collect()
    }
    assert actual == {
        (2, 1): [(1, 6)],
        (2, 2): [(0, 5)],
        (2, 3): [(1, 3)],
        (4, 1): [(1, 6)],
        (4, 2): [(0, 5)],
    }


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["no rows", "no words"])
def test_removes_nothing_when_corpus_has_no_words(spark, texts):
    assert collect_by_id(
        remove_repeated_windows(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 35)
