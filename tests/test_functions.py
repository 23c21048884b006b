"""Tests for timestamp, file key and JSON column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import as_dict
from wakehouse.functions import json_values
from wakehouse.functions.file_keys import key_ship, key_type, key_upload_time
from wakehouse.functions.times import floor_div, parse_iso_timestamp
from wakehouse.session import create_small_dataframe


def make_text_df(spark, texts):
    return create_small_dataframe(spark, [(text,) for text in texts], "text string")


def test_parses_only_valid_iso_timestamps(spark):
    noon = datetime(2026, 3, 1, 12, tzinfo=UTC)
    expected = {
        "2026-03-01T12:00:00Z": noon,
        "2026-03-01T12:00:00": noon,
        "2026-03-01T17:30:00+05:30": noon,
        "2026-03-01T04:00:00.000-08:00": noon,
        "2026-03-01T12:00:00.123456789Z": noon.replace(microsecond=123456),
        "2024-02-29T12:00:00Z": datetime(2024, 2, 29, 12, tzinfo=UTC),
    }
    out_of_range = [
        "2026-02-29T12:00:00Z",
        "2026-03-01T24:00:00Z",
        "2026-03-01T12:00:60Z",
        "0000-01-01T00:00:00Z",
    ]
    malformed = [
        "2026-03-01",
        "2026-03-01 12:00:00",
        "2026-03-01T12:00:00Z\n",
        "2026-03-01T12:00:00 UTC",
        "now",
        "",
    ]
    expected |= dict.fromkeys(
        [*out_of_range, *malformed, "2026-03-01T12:00:00+0530", None]
    )
    assert (
        as_dict(
            make_text_df(spark, expected).withColumn(
                "read", parse_iso_timestamp("text")
            ),
            "text",
            "read",
        )
        == expected
    )


def test_floor_div_rounds_down_across_bigint_range(spark):
    numbers = [0, 149, 150, -1, -150, -151, 2**63 - 1, -(2**63)]
    df = create_small_dataframe(
        spark, [(number,) for number in numbers], "number bigint"
    )
    quotients = as_dict(
        df.withColumn("quotient", floor_div(F.col("number"), 150)), "number", "quotient"
    )
    assert quotients == {number: number // 150 for number in numbers}


def test_extracts_ship_type_and_upload_time_from_file_key(spark):
    upload_time = datetime(2026, 1, 1, tzinfo=UTC)
    expected = {
        "ship-1/ship-1_gps_20260101T000000Z_abcd.json": ("ship-1", "gps", upload_time),
        "my_ship/my_ship_engine_20260101T000000Z_0.json": (
            "my_ship",
            "engine",
            upload_time,
        ),
        "ship-1/weather_20261301T000000Z_abcd.json": ("ship-1", "weather", None),
        "ship-1/a/b_20260101T000000Z_ABCD.json": ("ship-1", "a/b", None),
        "/": ("", "", None),
        "loose_20260101T000000Z_ab.json": (None, None, upload_time),
    }
    extractors = {"ship": key_ship, "type": key_type, "time": key_upload_time}
    df = make_text_df(spark, expected).withColumns(
        {name: fn(F.col("text")) for name, fn in extractors.items()}
    )
    assert as_dict(df, "text", *extractors) == expected


def test_json_accessors_do_not_coerce_types(spark):
    expected = {
        "7": ("number", 7.0, 7, None),
        "-2.50": ("number", -2.5, None, None),
        "1e3": ("number", 1000.0, None, None),
        "0.1234567890123456789": ("number", 0.1234567890123456789, None, None),
        "9223372036854775808": ("number", 2.0**63, None, None),
        '"7"': ("string", None, None, "7"),
        '"NaN"': ("string", None, None, "NaN"),
        "true": ("boolean", None, None, None),
        " null ": ("null", None, None, None),
        "[7]": ("array", None, None, None),
        '{"a": 7}': ("object", None, None, None),
    }
    expected |= dict.fromkeys(
        ["", "7 8", "7, 8", "{} x", "{'a': 7}", "[7,]", "NaN", '{"a": 7', None],
        (None,) * 4,
    )
    accessors = (
        json_values.json_type,
        json_values.as_number,
        json_values.as_integer,
        json_values.as_string,
    )
    parsed = json_values.with_json_value(make_text_df(spark, expected), "text", "value")
    columns = {accessor.__name__: accessor("value") for accessor in accessors}
    assert as_dict(parsed.withColumns(columns), "text", *columns) == expected


@pytest.mark.parametrize(
    ("kind", "opening", "closing"), [("array", "[", "]"), ("object", '{"a":', "}")]
)
def test_serialization_and_type_detection_support_every_parseable_depth(
    spark, kind, opening, closing
):
    texts = {
        depth: f"{opening * depth}1{closing * depth}"
        for depth in (1, 250, 255, 256, 990, 100_000)
    }
    parsed = json_values.with_json_value(
        make_text_df(spark, texts.values()), "text", "value"
    )
    columns = {
        "kind": json_values.json_type("value"),
        "printed": json_values.as_text("value"),
    }
    expected = {
        text: (kind, text) if depth < 256 else (None, None)
        for depth, text in texts.items()
    }
    assert as_dict(parsed.withColumns(columns), "text", *columns) == expected


def test_unpaired_surrogates_become_question_marks_even_if_keys_collide(spark):
    payloads = {
        r'{"\ud800": 1, "\udc00": 2, "?": 3}': '{"?":3}',
        r'"\ud83d\uDE00 \ude00\ud83d \u00e9"': "😀 ?? é",
        r'"\\ud800 \\\ud800 \\ud83d\ude00 \\\""': r"\ud800 \? \ud83d? \"",
        r'"\ud8"': None,
    }
    expected = {f'{{"values": {payload}}}': text for payload, text in payloads.items()}
    parsed = json_values.with_json_value(
        make_text_df(spark, expected), "text", "record"
    )
    serialized = json_values.as_text(json_values.member("record", "values"))
    assert (
        as_dict(parsed.withColumn("printed", serialized), "text", "printed") == expected
    )


def test_extracts_only_top_level_fields_of_one_complete_object(spark):
    expected = {
        '{"size": 1}': 1,
        '{"size": 1, "size": 2}': 2,
        '{"inner": {"size": 3}}': None,
        '{"SIZE": 4}': None,
        '[{"size": 5}]': None,
        '{"size": 6}, {"size": 7}': None,
        '{"size": 8, "cut": "of': None,
    }
    parsed = json_values.with_json_fields(
        make_text_df(spark, expected), "text", ["size"], "body"
    )
    assert (
        as_dict(
            parsed.withColumn("size", json_values.as_integer("body.size")),
            "text",
            "size",
        )
        == expected
    )
