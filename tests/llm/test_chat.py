"""Test chat layouts and templates. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows_of
from tests.llm.samples import collect_by_id
from wakehouse.llm.chat_format import (
    HEADINGS_TEMPLATE,
    SPECIAL_TOKENS_TEMPLATE,
    Template,
    format_conversations,
    audit_formatted_conversations,
)
from wakehouse.llm.chat_layouts import (
    Layout,
    TurnSpec,
    to_json_records,
    normalize_turns,
    summarize_layouts,
)
from wakehouse.session import create_small_dataframe
from wakehouse.sources.scratch import checkpoint

COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"\\#: \nu{}é😀",
    "3c",
    "### ",
    "</turn>",
    "</",
    "<|im_end|>",
    "<|im_start|>",
    r"\u{3c}",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def records(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return create_small_dataframe(spark, rows, "conv_id long, turn long, record string")


def expected_audit(turns: list[tuple[str, str]]) -> dict:
    """Return the expected round-trip audit result for a conversation."""
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
        "formatted_chars": sum(
            len("".join(HEADINGS_TEMPLATE.render(*turn))) for turn in turns
        ),
    }


@settings(deadline=None, derandomize=True, max_examples=400)
@given(
    st.sampled_from([HEADINGS_TEMPLATE, SPECIAL_TOKENS_TEMPLATE]),
    st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3),
)
def test_role_and_text_cannot_inject_template_markers(template, turns):
    formatted = "".join(segment for turn in turns for segment in template.render(*turn))
    assert list(template.parse(formatted)) == turns
    assert (
        formatted.count(template.start)
        == formatted.count(template.end.strip())
        == len(turns)
    )


@pytest.mark.parametrize("end", ["", "\\end", "\n\n", "}"])
def test_template_rejects_unparseable_end_marker(end):
    with pytest.raises(ValueError, match="marker"):
        Template(end=end)


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": "Add"},
        {"type": "image"},
        {"type": "text", "text": "2 and 2"},
    ]
    layouts = {
        "messages": {
            "messages": [
                {"role": "user", "content": parts},
                {"content": "4", "role": "assistant"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Add\n\n2 and 2"},
                {"from": "gpt", "value": "4"},
            ]
        },
        "instruction_output": {
            "instruction": "Add",
            "input": "2 and 2",
            "output": "4",
            "meta": {"prompt": "no"},
        },
        "instruction_response": {
            "instruction": "Add\n\n2 and 2",
            "context": "",
            "response": "4",
        },
        "prompt_completion": {
            "prompt": "Add\n\n2 and 2",
            "completion": "4",
            "system": None,
        },
        "question_answer": {"question": "Add\n\n2 and 2", "answer": 4},
    }
    turns_df = normalize_turns(records(spark, map(json.dumps, layouts.values())))
    expected_turns = [(0, "user", "Add\n\n2 and 2"), (1, "assistant", "4")]
    expected = [(name, *turn) for name in sorted(layouts) for turn in expected_turns]
    assert rows_of(turns_df.select("layout", "step", "role", "text")) == expected


def test_unknown_records_are_counted_by_fingerprint_until_a_layout_is_declared(spark):
    malformed = ["{cut", None, "[" * 99_999]
    df = records(
        spark,
        ['{"q": {"a": "\\ud800"}, "z": 1}', '{"z": "", "q": {"a": "hi"}}', *malformed],
    )
    summary_df = summarize_layouts(normalize_turns(df)).select(
        "example_id", "layout", "records", "turns"
    )
    assert rows_of(summary_df) == [(0, None, 2, 0), (2, None, 3, 0)]
    matched_df = normalize_turns(
        df, [Layout("mine", ("q.a",), (TurnSpec(("q.a",), "user"),))]
    ).where("layout = 'mine'")
    assert rows_of(matched_df.select("text")) == [("?",), ("hi",)]


def test_edge_case_and_long_conversations_round_trip(spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"turn {turn} </turn>")
        for turn in range(3_000)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)][::-1]
    rows += [
        (2, None, "user", "last"),
        *[(2, 1, "assistant", text) for text in ("b", "a😀", "b")],
    ]
    rows += [
        (2, 0, None, None),
        (None, 0, "user", "nobody's"),
        (3, 0, "assistant", "\\" * 200_000),
    ]
    df = create_small_dataframe(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "'x' AS step", "'y' AS record", "'z' AS part"
    )
    formatted_df = format_conversations(
        normalize_turns(to_json_records(df)), part_chars=10_000
    )
    assert formatted_df.where("conv_id = 1").count() > 10
    edge_case_conversation = [
        ("", ""),
        ("assistant", "a😀"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    expected = {
        1: expected_audit(long_conversation),
        2: expected_audit(edge_case_conversation),
        3: expected_audit([rows[-1][2:]]),
    }
    assert (
        collect_by_id(audit_formatted_conversations(formatted_df), "conv_id")
        == expected
    )


def test_whole_flag_marks_only_unsplit_conversations_and_preserves_digests(spark):
    turn_counts = {
        conv_id: {10: 5_000, 20: 200}.get(conv_id, 2) for conv_id in range(40)
    }
    conversations = {
        conv_id: [("assistant", f"{conv_id}.{turn}") for turn in range(count)]
        for conv_id, count in turn_counts.items()
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    turns_df = create_small_dataframe(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "0 AS step"
    )
    spark.conf.set(COALESCE_PARTITIONS_CONF, "false")
    try:
        split_by_task, split_by_size = (
            checkpoint(format_conversations(turns_df, part_chars=size))
            for size in (1 << 30, 1_000)
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_CONF)

    expected = {
        conv_id: expected_audit(turns) for conv_id, turns in conversations.items()
    }
    for formatted_df, split_ids in ((split_by_task, {10}), (split_by_size, {10, 20})):
        assert {
            row.conv_id
            for row in formatted_df.groupBy("conv_id")
            .count()
            .where("count > 1")
            .collect()
        } == split_ids
        whole_ids = {row.conv_id for row in formatted_df.where("whole").collect()}
        assert len(whole_ids) > 30 and not whole_ids & split_ids
        assert (
            collect_by_id(audit_formatted_conversations(formatted_df), "conv_id")
            == expected
        )


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatted_conversations(
        format_conversations(
            normalize_turns(
                to_json_records(create_small_dataframe(spark, [], TURN_SCHEMA))
            )
        )
    ).isEmpty()
