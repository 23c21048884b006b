"""Render conversation turns as training text with a loss mask, in a format that round-trips exactly."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakehouse.llm.corpus import SPANS_TYPE

_ROWS_PER_BATCH = 64
_AUDIT_SCHEMA = "struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary, formatted_chars: long>"


@dataclass(frozen=True)
class Template:
    r"""A chat template: each turn is `start`, role, `separator`, text, `end`. Loss applies to `learned_roles` text.

    In roles and text, backslashes are doubled and the first character of a marker is escaped as its code point, as in
    `\u{3c}`. Text therefore cannot open or close a turn, even if the tokenizer treats the markers as special tokens.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>\n"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in (self.start, self.separator, self.end):
            if not marker or "\\" in marker or marker[0] in "u{}0123456789abcdef":
                raise ValueError(
                    f"The marker {marker!r} could be mistaken for part of an escape"
                )
        for marker in (self.separator, self.end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"The marker {marker!r} ends as it begins, so a text could run into it"
                )

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        role_pattern, text_pattern = self._to_escape
        return (
            f"{self.start}{role_pattern.sub(_escape_match, role)}{self.separator}",
            text_pattern.sub(_escape_match, text),
            self.end,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.start).partition(self.separator)
            yield unescape(role), unescape(text)

    @cached_property
    def _to_escape(self) -> tuple[re.Pattern, re.Pattern]:
        markers = "|".join(
            re.escape(marker.rstrip("\n") or marker)
            for marker in (self.start, self.end)
        )
        role_markers = f"{markers}|{re.escape(self.separator)}"
        return tuple(
            re.compile(rf"(?s)\\|(?={pattern}).") for pattern in (role_markers, markers)
        )


HEADINGS_TEMPLATE = Template()
SPECIAL_TOKENS_TEMPLATE = Template("<|im_start|>", "\n", "<|im_end|>\n")


def unescape(text: str) -> str:
    """Decode the escape sequences written by a template."""
    return re.sub(
        r"\\(?:\\|u\{([0-9a-f]+)})",
        lambda found: chr(int(found[1], 16)) if found[1] else "\\",
        text,
    )


def format_conversations(
    turns: DataFrame, template: Template = HEADINGS_TEMPLATE, part_chars: int = 1 << 20
) -> DataFrame:
    """Render canonical turns as rows of `conv_id`, `part`, `text` and `loss_spans` (character offsets into `text`).

    Each conversation produces one row, unless it exceeds `part_chars` or has enough turns to span partitions. It is
    then split at turn boundaries into rows with increasing `part`. A row marked `whole` is guaranteed to hold the entire
    conversation. Turns are ordered by `turn` (nulls last), `step`, role and text; duplicates are kept. Null roles and
    texts become empty strings, rows with a null `conv_id` or `step` are dropped, and other columns are ignored.
    """

    def render_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            chunks, spans, size = [], [], 0
            for _, role, text in conversation:
                if size >= part_chars:
                    yield conv_id, "".join(chunks), spans
                    chunks, spans, size = [], [], 0
                prefix, body, suffix = template.render(role, text)
                if role in template.learned_roles:
                    spans.append((size + len(prefix), size + len(prefix) + len(body)))
                chunks += (prefix, body, suffix)
                size += len(prefix) + len(body) + len(suffix)
            yield conv_id, "".join(chunks), spans

    valid_turns = (
        turns.select("conv_id", "turn", "step", "role", "text")
        .dropna(subset=["conv_id", "step"])
        .fillna("")
    )
    # Bucket consecutive turns so that only very long conversations are split across partitions.
    turn_bucket = F.asc_nulls_last(F.shiftright("turn", 10))
    ordered = valid_turns.repartitionByRange(
        "conv_id", turn_bucket
    ).sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "step", "role", "text")
    ddl = f"conv_id long, text string, loss_spans {SPANS_TYPE}, whole boolean"
    rendered = _stream_rows(
        ordered.select("conv_id", "role", "text"),
        lambda rows: _flag_complete_conversations(render_parts(rows)),
        ddl,
    )
    return rendered.select(
        "conv_id",
        F.monotonically_increasing_id().alias("part"),
        "text",
        "loss_spans",
        "whole",
    )


def audit_formatted_conversations(
    formatted: DataFrame, template: Template = HEADINGS_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums from only the formatted text and loss mask, for comparison with the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of role, newline, text, newline for each turn), `loss_chars` and
    `loss_sha256` (of the unescaped text in the loss spans) and `formatted_chars`. Rows marked `whole` are hashed
    map-side to avoid shuffling their text. Parts of other conversations are shuffled, sorted and hashed incrementally.
    """

    def compute_audit(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        num_turns = loss_chars = total_chars = 0
        for text, spans in parts:
            turns = [f"{role}\n{content}\n" for role, content in template.parse(text)]
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update("".join(turns).encode())
            loss_hash.update(loss_text.encode())
            num_turns = num_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            total_chars = total_chars + len(text)
        return (
            num_turns,
            turns_hash.digest(),
            loss_chars,
            loss_hash.digest(),
            total_chars,
        )

    def audit_complete(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, part, text, spans, is_whole in rows:
            yield (
                (conv_id, part, compute_audit([(text, spans)]), None, None)
                if is_whole
                else (conv_id, part, None, text, spans)
            )

    def audit_remaining(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, precomputed), parts in groupby(rows, itemgetter(0, 2)):
            yield conv_id, (
                tuple(precomputed.values())
                if precomputed
                else compute_audit(part[3:] for part in parts)
            )

    projected = formatted.select("conv_id", "part", "text", "loss_spans", "whole")
    partial_audits = _stream_rows(
        projected,
        audit_complete,
        f"conv_id long, part long, audit {_AUDIT_SCHEMA}, text string, spans {SPANS_TYPE}",
    )
    ordered = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    audits = _stream_rows(
        ordered, audit_remaining, f"conv_id long, audit {_AUDIT_SCHEMA}"
    ).select("conv_id", "audit.*")
    return audits.withColumns(
        {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _escape_match(found: re.Match) -> str:
    return r"\\" if found[0] == "\\" else f"\\u{{{ord(found[0]):x}}}"


def _flag_complete_conversations(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Append the `whole` flag. IDs are range-partitioned, so a part between two other conversations is complete."""
    prev_part = None
    for part, next_part in pairwise(chain(parts, [None])):
        yield *part, bool(prev_part and next_part) and prev_part[0] != part[
            0
        ] != next_part[0]
        prev_part = part


def _stream_rows(
    rows: DataFrame, transform: Callable[[Iterable[tuple]], Iterator[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, so a full conversation never has to fit in memory."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for batch_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)

    return rows.mapInArrow(transform_batches, ddl)
