"""Reference parser for landing files, built on Python's json module and used to verify Spark's output."""

from __future__ import annotations

import json


def parse_json_records(text: str) -> list | None:
    """Return a file's records, [] if it is blank, or None if it is not one complete JSON array or object."""
    if not text.strip():
        return []
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list)
        else [value] if isinstance(value, dict) else None
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
