"""Test license scanning on synthetic documents, and check banded alignment against full local alignment."""

from __future__ import annotations

import random
import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_sample_texts,
    random_text,
    make_dirty_documents,
)
from wakehouse.llm.license_templates import NOTICES
from wakehouse.llm.licenses import align, scan_licenses


def scan(spark, texts: dict) -> dict:
    """Scan the texts and return the license, coverage and matched text spans of each match, keyed by document ID."""

    def summarize_match(text: str, match: dict) -> tuple:
        return (
            match["license"],
            match["coverage"],
            [text[span["start"] : span["end"]] for span in match["spans"]],
        )

    rows = collect_by_id(scan_licenses(make_dirty_documents(spark, texts)))
    return {
        doc_id: [summarize_match(texts[doc_id], match) for match in row["matches"]]
        for doc_id, row in rows.items()
    }


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=10), st.lists(st.integers(0, 3), max_size=10)
)
def test_wide_band_finds_optimal_local_alignment(notice, text):
    scores = {}
    for i, notice_word in enumerate(notice):
        for j, text_word in enumerate(text):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if notice_word == text_word else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    score, positions = align(notice, text, 0, 10)
    assert score == max(scores.values(), default=0)
    remaining = iter(notice)
    assert all(text[pos] in remaining for pos in positions)


def test_identifies_every_notice_without_false_positives(spark):
    rng = random.Random(1)
    clean_texts = generate_sample_texts()
    notices = dict(enumerate(NOTICES, 1_000))
    texts = {
        doc_id: f"{random_text(rng, 40)}\n{notice.text}\n{random_text(rng, 9)}"
        for doc_id, notice in notices.items()
    }
    expected = {
        doc_id: [(notice.license, 1.0, [notice.text.rstrip(".")])]
        for doc_id, notice in notices.items()
    }
    assert scan(spark, clean_texts | texts) == dict.fromkeys(clean_texts, []) | expected


def test_handles_modified_repeated_and_similar_notices(spark):
    mit_notice = max(
        (notice.text for notice in NOTICES if notice.license == "MIT"), key=len
    )
    reworded = mit_notice.replace("any person", "anybody").replace(
        "without limitation", "without any limitation"
    )
    matches = scan(
        spark,
        {
            1: textwrap.indent(textwrap.fill(reworded.upper(), 50), "// "),
            2: "é All rights reserved. All rights reserved. Released under the MIT License.",
            3: "Released under the Invented License.",
            4: "This work is licensed under the GNU General Public License, version 9.",
            5: mit_notice[: len(mit_notice) // 2],
            6: "語 " * 300_000 + "so it is. Licensed under CC BY-NC 4.0",
        },
    )
    ((license_name, coverage, spans),) = matches[1]
    assert license_name == "MIT" and 0.95 < coverage < 1 and len(spans) == 3
    assert [match[0] for match in matches[2]] == [
        "All-Rights-Reserved",
        "All-Rights-Reserved",
        "MIT",
    ]
    assert matches[2][2][2] == ["Released under the MIT License"]
    assert matches[3] == matches[4] == matches[5] == []
    assert matches[6] == [("CC-BY-NC-4.0", 1.0, ["Licensed under CC BY-NC 4.0"])]


def test_distinguishes_related_licenses_in_spdx_tags_footers_and_headers(spark):
    cases = {
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "# SPDX-License-Identifier: Invented-1.0\n# MIT wrote none of this": [],
        "This blog is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License": [
            "CC-BY-NC-4.0"
        ],
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
        "Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of "
        "the License, or (at your option) any later version.": ["LGPL-2.1"],
    }
    matches = scan(spark, dict(enumerate(cases)))
    assert [
        [match[0] for match in matches[doc_id]] for doc_id in range(len(cases))
    ] == list(cases.values())


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()
