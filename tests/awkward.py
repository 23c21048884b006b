"""A small edge-case dataset covering all tables, with nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed JSON and the error messages.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from tests.builders import ago, make_attempt, file_key, make_message, reading, record
from wakehouse import tables
from wakehouse.tables import Table

SOURCE_IDS = ["ship-73"] * 4 + [
    "ship-1",
    "Ship-1",
    "ship-1 ",
    "shíp-1",
    "ship-2",
    "ship-～",
    "ship-😀",
    "",
]
MEASUREMENT_TYPES = ["gps"] * 5 + ["GPS", "engine", "weather", "sonar"]
FILE_KEYS = [
    *(
        file_key(index, source_id, ago(days=6 * index))
        for index, source_id in enumerate(SOURCE_IDS[2:9])
    ),
    file_key(9, "ship-2", ago(days=30, seconds=1)),
    "ship-2/ship-2_gps_20260230T000000Z_0000000a.json",
    "ship-2/ship-2_engine_20260101T000000Z_ABCDEF00.json",
    "no-slash.json",
    "ship-1",
    "/leading-slash",
    "ship-1/deeper/still 100%+é: [a]*.JSON",
    "ship-3/_hidden",
    "",
]

# Timestamps at and around the thresholds used by the reports.
_BOUNDARY_TIMESTAMPS = [ago(days=days) for days in (0, 1, 30, 60)] + [
    ago(minutes=20),
    ago(seconds=900),
]
_BOUNDARY_TIMESTAMPS += [
    datetime(2026, *date_parts, tzinfo=UTC)
    for date_parts in ((2, 15), (3, 1), (3, 1, 12), (3, 8), (3, 16))
]
_BOUNDARY_OFFSETS = [
    timedelta(seconds=offset)
    for offset in (0, 0, 1e-6, -1e-6, 1, 300, 900, 900.000001, -900, -901)
]
_OUTLIER_TIMESTAMPS = [
    datetime(2020, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    ago(days=-400),
]

TIMESTAMP_TEXTS = [
    *["2026-03-16T13:30:00Z", "2026-03-16T13:30:01Z", "2026-03-16T13:30:02Z"] * 3,
    "2026-03-16T13:30:00",
    "2026-03-16T13:30:00.25Z",
    "2026-03-16T00:30:00+05:30",
    "2026-03-15T23:59:59.999999-08:00",
    "2026-02-30T00:00:00Z",
    "2026-03-16T24:00:00Z",
    "2026-03-16 13:30:00",
    " 2026-03-16T13:30:00Z",
    "2026-03-16",
    "",
    None,
]
PAYLOADS = [
    *[{"lat": 33.41, "lon": -41.27, "speed_knots": 12}] * 5,
    {"lat": None, "lon": 1e-7, "speed_knots": 1.5e300},
    {"lat": "3.5", "lon": 1},
    {"lat": True},
    {"lon": [1], "rpm": 5},
    {
        "latitude": 1.5,
        "lat": "x",
        "speed": 2,
        "heading_deg": 90,
        "note": 'a "],[" \\ {',
    },
    {"rpm": 900, "temp_c": "hot"},
    {"wind_knots": 7.5, "air_c": None, "more": {"lat": "x"}},
    {"LAT": "x"},
    {},
    [],
    "text",
    5,
    None,
]
INVALID_FILE_TEXTS = [
    "",
    " \n\t",
    "[]",
    " [ ] ",
    "{}",
    "null",
    "7",
    '"text"',
    "not json {{{",
    '[{"other": 1}]',
    "[1, null]",
]
INVALID_FILE_TEXTS += [
    json.dumps([record(), record(1)])[:-9],
    json.dumps(record()) * 2,
    json.dumps([record()]) + " x",
]
ERRORS = [None] * 4 + [
    "SchemaError: no",
    "JSONDecodeError: a: b",
    "DeleteError: busy",
    "Timeout: x\n  at y",
    "odd",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    texts = _random_file_texts(rng)
    landing_files = dict(
        zip(
            [*FILE_KEYS[3:], *(file_key(100 + n, "ship-4") for n in range(len(texts)))],
            texts,
        )
    )
    return {
        tables.MEASUREMENTS: _random_measurements(rng, 400)
        + [reading(0, file_key=FILE_KEYS[0], source_id="ship-73")],
        tables.LEGACY_MEASUREMENTS: _random_measurements(rng, 30),
        tables.REGISTRY: [
            {"file_key": key}
            for key in [
                *FILE_KEYS[::3],
                *FILE_KEYS[5:8],
                FILE_KEYS[0],
                "never-loaded.json",
            ]
        ],
        tables.LANDING_FILES: [
            {
                "file_key": key,
                "bucket_name": rng.choice(
                    ["telemetry"] * 4 + ["relay-inbox", "_odd/bucket"]
                ),
                "size_bytes": len(text.encode()),
                "modified_at": _random_timestamp(rng),
                "file_text": text,
            }
            for key, text in landing_files.items()
        ],
        tables.FILE_MESSAGES: _with_duplicates(
            rng,
            [
                _random_message(rng, message_id, [*FILE_KEYS, *landing_files])
                for message_id in range(200)
            ],
        ),
        tables.FILE_ATTEMPTS: _with_duplicates(
            rng, _random_attempts(rng, [*FILE_KEYS, *landing_files])
        ),
        tables.RAW_RECORDS: _with_duplicates(
            rng, [_random_raw_record(rng) for _ in range(400)]
        ),
        tables.QUARANTINE: _with_duplicates(
            rng,
            [
                {
                    "file_key": rng.choice(FILE_KEYS),
                    "reason": "bad_values",
                    "raw_text": text,
                    "first_seen": _random_timestamp(rng),
                }
                for text in [*texts, None]
            ],
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_BOUNDARY_OFFSETS)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_measurements(rng: random.Random, count: int) -> list[dict]:
    rows = [
        reading(
            source_id="ship-4",
            recorded_at=ago(days=30),
            measurement="still",
            speed_knots=None,
        )
    ]
    rows.append(
        reading(
            source_id="ship-5",
            file_key="timeless.json",
            event_ts=None,
            recorded_at=ago(days=1),
        )
    )
    for _ in range(count):
        event_ts = rng.choice(
            [_random_timestamp(rng)] * 12 + [None, None, *_OUTLIER_TIMESTAMPS]
        )
        rows.append(
            reading(
                file_key=rng.choice([*FILE_KEYS[:9], None]),
                measurement=rng.choice(MEASUREMENT_TYPES),
                source_id=rng.choice(SOURCE_IDS),
                event_ts=event_ts,
                date=rng.choice(
                    [
                        None,
                        _random_timestamp(rng).date(),
                        *[event_ts and event_ts.date()] * 6,
                    ]
                ),
                latitude=rng.choice(
                    [None, -90.0, 90.0, 90.5, 0.0, -0.05, 0.125, 0.25, 30.0, 35.0, 35.5]
                ),
                longitude=rng.choice(
                    [None, -180.0, 180.0, 181.0, 0.0, -0.05, 0.125, 0.375]
                ),
                speed_knots=rng.choice([None, -0.25, 0.0, 0.25, 0.5, 14.5, 25.0, 25.5]),
                recorded_at=_random_timestamp(rng),
            )
        )
    return _with_duplicates(rng, rows)


def _record(rng: random.Random) -> dict:
    fields = {
        "source_id": rng.choice([*SOURCE_IDS, 73, None]),
        "measurement": rng.choice([*MEASUREMENT_TYPES, None]),
        "timestamp": rng.choice([*TIMESTAMP_TEXTS, 1773667800]),
        "values": rng.choice(PAYLOADS),
    }
    return {name: value for name, value in fields.items() if rng.random() > 0.03}


def _random_file_texts(rng: random.Random) -> list[str]:
    arrays = [[_record(rng) for _ in range(rng.choice([1, 2, 12]))] for _ in range(24)]
    contents = [
        *arrays,
        record(),
        [record(), 5, None, [record()], record()],
        [record(source_id=None)],
    ]
    json_options = [
        {},
        {"indent": 2},
        {"separators": (",", ":"), "ensure_ascii": False},
    ]
    return [
        json.dumps(content, **rng.choice(json_options)) for content in contents
    ] + INVALID_FILE_TEXTS


def _random_raw_record(rng: random.Random) -> dict:
    return {
        "file_key": rng.choice([*FILE_KEYS, "timeless.json"]),
        "record_no": rng.randrange(6),
        "source_id": rng.choice([*SOURCE_IDS, None]),
        "measurement": rng.choice([*MEASUREMENT_TYPES, None]),
        "timestamp_text": rng.choice(TIMESTAMP_TEXTS),
        "values_json": rng.choice(
            [*map(json.dumps, PAYLOADS), None, "", '{"lat": 1', '{"lat": 1} {}']
        ),
        "loaded_at": rng.choice(_BOUNDARY_TIMESTAMPS[2:3] + _BOUNDARY_TIMESTAMPS[6:8]),
    }


def _random_message(rng: random.Random, message_id: int, file_keys: list[str]) -> dict:
    fields = {
        "file_key": rng.choice([*file_keys, 5, None]),
        "source_id": rng.choice([*SOURCE_IDS, 73]),
        "measurement": "gps",
        "timestamp": rng.choice(TIMESTAMP_TEXTS),
        "size": rng.choice(
            [0, -1, 149, 150, 15_000, 14_999_999, 15_000_000, 1.5, "150", 2**63, None]
        ),
        "source_bucket": rng.choice(
            [None] * 4 + ["telemetry", "relay-inbox", "_odd/bucket", ".."]
        ),
        "nested": {"file_key": "inner", "size": 7},
    }
    body = {name: value for name, value in fields.items() if rng.random() > 0.1}
    body = rng.choice(
        [body] * 12 + [[body], json.dumps(body)[:-1], rng.choice(INVALID_FILE_TEXTS)]
    )
    return make_message(
        message_id,
        body,
        enqueued_at=_random_timestamp(rng),
        retry_count=rng.choice([None, None, 0, 1, 3]),
    )


def _random_attempts(rng: random.Random, file_keys: list[str]) -> list[dict]:
    rows = []
    for attempt_id in range(300):
        started_at = _random_timestamp(rng)
        duration_seconds = rng.choice([None, None, 0, 1, 1.000001, 30, 901, -2])
        rows.append(
            make_attempt(
                attempt_id,
                message_id=rng.choice([7, rng.randrange(220), rng.randrange(220)]),
                worker_id=rng.choice(["w1", "w1", "W1", "w2"]),
                file_key=rng.choice([*[file_keys[0]] * 60, *file_keys, None]),
                retry_count=rng.choice([0, 0, 1, 3, 4]),
                started_at=started_at,
                finished_at=(
                    None
                    if duration_seconds is None
                    else started_at + timedelta(seconds=duration_seconds)
                ),
                error_text=rng.choice(ERRORS),
            )
        )
    return rows
