"""Test the prefix-filtered decontamination join against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_sample_texts,
    random_text,
    positions_to_spans,
    make_dirty_documents,
)
from wakehouse.llm import decontamination
from wakehouse.llm.decontamination import find_contamination
from wakehouse.session import create_small_dataframe


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts: dict, items: list) -> dict:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    expected = {}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        expected[doc_id] = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "spans": positions_to_spans(hit_positions),
        }
        expected[doc_id]["item_ids"] = sorted(map(str, matched_ids))
    return expected


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS window", "2 AS doc_id"
    )


def test_finds_all_benchmark_ngram_occurrences(spark):
    texts = generate_sample_texts()
    tokenized_texts = [text.split() for text in list(texts.values())[:6]]
    items = [
        (i * 7, ", ".join(words[20:55]).replace("a", "A"))
        for i, words in enumerate(tokenized_texts)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (101, "TWO words"),
        (102, "again"),
        (103, " ".join(tokenized_texts[5][70:77])),
    ]
    items += [
        (None, "one"),
        (104, None),
        (105, "..."),
        (106, random_text(random.Random(9), 30)),
    ]
    result = find_contamination(
        make_dirty_documents(spark, texts), benchmark(spark, items)
    )
    assert collect_by_id(result) == brute_force_contamination(texts, items)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_CELL_BITS", 1)
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abc", [8, 2, 1], k=rng.randrange(40)))
        for doc_id in range(40)
    }
    items = [
        (item_id, " ".join(rng.choices("abcd", [6, 2, 1, 1], k=rng.randint(7, 14))))
        for item_id in range(60)
    ]
    assert collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    ) == brute_force_contamination(texts, items)


def test_lower_containment_threshold_matches_ngram_with_one_changed_word(spark):
    texts = {
        1: "z a b c d X f g h i j z",
        2: "a b X d e f X h i j",
        3: "b c d e f g h i j",
    }
    benchmark_df = benchmark(spark, [(1, "a b c d e f g h i j")])
    result = find_contamination(
        documents(spark, texts), benchmark_df, min_containment=0.6
    )
    assert {doc_id: row["n_hit"] for doc_id, row in collect_by_id(result).items()} == {
        1: 10,
        2: 0,
        3: 0,
    }


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [(1, "some words")]), ({1: "some words", 2: None}, [])]
)
def test_empty_corpus_or_benchmark_returns_no_hits(spark, texts, items):
    assert collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    ) == brute_force_contamination(texts, items)
