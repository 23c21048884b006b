"""Normalize prompt, instruction and message-list datasets into a single table of conversation turns.

The nested field paths of each JSON record are hashed into a schema fingerprint. Each fingerprint is matched once
against the declared layouts, and the matching layout locates the role and text fields. Supporting a new source only
requires declaring a new `Layout`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_FINGERPRINT_CACHE_SIZE = 100_000
_TURNS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "turn"), pa.int64()),
        **dict.fromkeys(("fingerprint", "layout"), pa.string()),
        "step": pa.int32(),
        **dict.fromkeys(("role", "text"), pa.string()),
    }
)


@dataclass(frozen=True)
class TurnSpec:
    """Field paths for extracting turns from a record. Paths are dot-separated, with `[]` for list elements.

    Each value at `each` (by default the record itself) produces one turn. Its text is the values at the `text`
    paths, joined by blank lines. Its role is either read from `role_at` or fixed by `role`. A fixed-role turn is
    skipped if none of its text paths has a value.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    each: str = ""


@dataclass(frozen=True)
class Layout:
    """A record format that matches when all paths in `needs` exist. `roles` maps source roles to canonical ones."""

    name: str
    needs: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a record."""
        for spec in self.turns:
            for value in _values_at(record, spec.each):
                texts = [text for path in spec.text for text in _texts_at(value, path)]
                if spec.role_at or texts:
                    role = spec.role or "".join(_texts_at(value, spec.role_at))
                    yield self.roles.get(role, role), "\n\n".join(filter(None, texts))


def _question_answer_layout(
    name: str, question: tuple[str, ...], answer: str
) -> Layout:
    system = TurnSpec(("system", "system_prompt"), "system")
    return Layout(
        name,
        (question[0], answer),
        (system, TurnSpec(question, "user"), TurnSpec((answer,), "assistant")),
    )


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            TurnSpec(("system",), "system"),
            TurnSpec(("content", "content[].text"), role_at="role", each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            TurnSpec(("system",), "system"),
            TurnSpec(("value",), role_at="from", each="conversations[]"),
        ),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    _question_answer_layout("instruction_output", ("instruction", "input"), "output"),
    _question_answer_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _question_answer_layout("prompt_completion", ("prompt",), "completion"),
    _question_answer_layout("prompt_response", ("prompt",), "response"),
    _question_answer_layout("question_answer", ("question",), "answer"),
    Layout("single_turn", ("role", "text"), (TurnSpec(("text",), role_at="role"),)),
)


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialize all columns except `conv_id` and the optional `turn` into a JSON `record` column."""
    payload = F.struct(
        *(
            F.col(f"`{name}`")
            for name in rows.columns
            if name not in ("conv_id", "turn")
        )
    )
    turn = F.col("turn") if "turn" in rows.columns else F.lit(0)
    return rows.select(
        "conv_id",
        turn.alias("turn"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("record"),
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Extract turns from rows of `conv_id`, `turn` and `record`, a full or partial conversation as JSON.

    Returns one row per turn with `conv_id`, `turn`, the record's `fingerprint` and `layout`, the turn's index within
    the record (`step`), and its `role` and `text`, with nulls read as empty strings. If several layouts match, the
    one with the most required paths is used, with ties broken by order. A record that is null, is invalid JSON,
    matches no layout or has no turns produces one row with a null `step`, so it can still be counted. Duplicate
    records produce duplicate turns. Other columns are ignored.
    """

    def extract_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in batches:
            rows = []
            for conv_id, turn, raw_json in zip(*batch.to_pydict().values()):
                record, paths = _parse_record(raw_json)
                fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)))
                if fingerprint not in layout_cache:
                    if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                        layout_cache.clear()
                    candidates = (
                        layout for layout in layouts if paths.issuperset(layout.needs)
                    )
                    layout_cache[fingerprint] = max(
                        candidates, key=lambda layout: len(layout.needs), default=None
                    )
                layout = layout_cache[fingerprint]
                turns = [
                    (step, *message)
                    for step, message in enumerate(
                        layout.read(record) if layout else ()
                    )
                ]
                rows += [
                    (conv_id, turn, fingerprint, layout and layout.name, *values)
                    for values in turns or [()]
                ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_TURNS_SCHEMA.names, row)) for row in rows], _TURNS_SCHEMA
            )

    typed = records.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", "binary(record) AS record"
    )
    return typed.mapInArrow(extract_turns, from_arrow_schema(_TURNS_SCHEMA))


def summarize_layouts(turns: DataFrame) -> DataFrame:
    """Count `records` and `turns` per fingerprint, with an `example_id`, to help identify unsupported layouts."""
    return turns.groupBy("fingerprint", "layout").agg(
        F.expr("count_if(coalesce(step, 0) = 0) AS records"),
        F.count("step").alias("turns"),
        F.min("conv_id").alias("example_id"),
    )


def _parse_record(raw_json: bytes | None) -> tuple[object, set[str]]:
    """Return the parsed record and its field paths, or `(None, set())` if parsing fails."""
    try:
        record = json.loads((raw_json or b"").decode(errors="replace"))
        return record, set(_iter_field_paths(record, ""))
    except (ValueError, RecursionError):
        return None, set()


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if path:
        yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in re.findall(r"\[]|[^.\[]+", path):
        if segment == "[]":
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _texts_at(record: object, path: str) -> list[str]:
    """Return the strings, numbers and booleans at a path as text. Lone surrogates, which JSON allows, become `?`."""
    values = (
        value
        for value in _values_at(record, path)
        if isinstance(value, str | int | float)
    )
    texts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    return [text.encode(errors="replace").decode() for text in texts]
