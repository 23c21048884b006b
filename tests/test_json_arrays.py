"""Tests that block-wise parsing matches whole-file parsing, regardless of block boundaries.

The inputs are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
import tracemalloc
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import records
from tests.plain_json import parse_json_records
from wakehouse.ingest.records import ReadLimits, parse_text_records
from wakehouse.operators.json_arrays import _summarize_block
from wakehouse.session import create_small_dataframe

TRICKY_STRINGS = ['",', "\\", '\\"', "\\" * 9 + '"', "],[", "}{", "é😀é😀", '"' * 5]
VALID_TEXTS = [
    json.dumps(
        [{"note": text, "more": [text, {"deep": [1, 2]}]} for text in TRICKY_STRINGS],
        ensure_ascii=False,
    ),
    *(" " * shift + json.dumps(TRICKY_STRINGS) for shift in range(4)),
    json.dumps(records(3), indent=4),
    '{"lone": [1, 2, 3], "record": true}',
    "[1, null, [], {}]\n\n",
]
EMPTY_TEXTS = ["", "      ", "[]", "  [     ]  "]
MALFORMED_TEXTS = [
    "[1, 2,]",
    "[, 1]",
    "[1,, 2]",
    "[1, 2] [3]",
    "[1, 2], 3",
    "[1, 2",
    "1, 2]",
    '[1, "a, 2]',
    "[1, {]}",
    "[1, 2}",
]
MALFORMED_TEXTS += [
    '{"a": 1}, {"a": 2}',
    '{"a": 1} x',
    "[1, NaN]",
    "12345678",
    '"a, b"',
    "x[1, 2]",
]

_TEXT = st.text('\\",[]{} aé', max_size=6)
_VALUES = st.recursive(
    st.none() | st.integers(-9, 99) | _TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXT, children, max_size=3),
    max_leaves=5,
)


@st.composite
def array_texts(draw) -> str:
    """Generate a serialized JSON array, optionally with one character removed."""
    text = json.dumps(
        draw(st.lists(_VALUES, min_size=1, max_size=4)), ensure_ascii=False
    )
    drop_index = draw(st.none() | st.integers(0, len(text)))
    return text if drop_index is None else text[:drop_index] + text[drop_index + 1 :]


def assert_read_like_python(spark, texts, limits):
    rows = [(file_key, text, len(text) + 1) for file_key, text in enumerate(texts)]
    files_df = create_small_dataframe(
        spark, rows, "file_key int, file_text string, size_bytes bigint"
    )
    actual = defaultdict(list)
    parsed = parse_text_records(files_df, limits=limits).select(
        "file_key", "record_no", "file_fault", F.to_json("record")
    )
    for file_key, record_no, file_fault, record_json in parsed.collect():
        actual[file_key].append(
            file_fault or (record_no, json.loads(record_json or "null"))
        )

    for file_key, text in enumerate(texts):
        elements = parse_json_records(text)
        expected = (
            ["malformed_file"]
            if elements is None
            else list(enumerate(elements)) or ["empty_file"]
        )
        assert sorted(actual[file_key]) == expected, text


def test_whole_file_parsing_matches_reference(spark):
    assert_read_like_python(
        spark, VALID_TEXTS + EMPTY_TEXTS + MALFORMED_TEXTS, ReadLimits()
    )


@pytest.mark.parametrize("block_bytes", [2, 6, 64])
def test_block_parsing_matches_reference(spark, block_bytes):
    assert_read_like_python(
        spark,
        VALID_TEXTS + EMPTY_TEXTS + MALFORMED_TEXTS,
        ReadLimits(never_whole_bytes=0, block_bytes=block_bytes),
    )


@settings(
    max_examples=4,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(array_texts(), min_size=60, max_size=60),
    half_block=st.integers(1, 8),
)
def test_block_parsing_matches_reference_on_random_files(spark, texts, half_block):
    assert_read_like_python(
        spark, texts, ReadLimits(never_whole_bytes=0, block_bytes=2 * half_block)
    )


def test_rejects_odd_block_size():
    with pytest.raises(ValueError, match="even"):
        ReadLimits(block_bytes=3)


def test_summarize_block_peak_memory_is_a_small_multiple_of_block_size():
    block = json.dumps(
        [{"source_id": "ship-1", "values": {"lat": 51.5123, "lon": -0.1256}}] * 30_000
    ).encode()
    tracemalloc.start()
    try:
        summary = _summarize_block(block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (summary["quotes"], summary["if_outside"]["commas"]) == (300_000, 29_999)
    assert peak_bytes < 7 * len(block)
