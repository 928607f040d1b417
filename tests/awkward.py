"""Small edge-case tables: ties, boundary values, malformed input, nulls and hot keys with a third of the rows.

All data is synthetic, including the malformed JSON and the SQL-like strings.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_DOCUMENT = {
    "id": _TEXT,
    "doc_version": _LONG,
    "shard": _TEXT,
    "indexed_at": _TIME,
    "file_name": _TEXT,
    "message": _TEXT,
    "time_stamp": _TEXT,
    "severity": _TEXT,
    "host": _TEXT,
    "elapsed_ms": pa.float64(),
    "tags": pa.list_(_TEXT),
    "http": pa.struct(
        {"status": pa.int32(), "size_bytes": _LONG, "cached": pa.bool_()}
    ),
}
_FILE_STATE = {
    "id": _TEXT,
    "replay": _TEXT,
    "created_date": _TIME,
    "indexing": _TEXT,
    "persistence": _TEXT,
}
SCHEMAS = {
    "doc_changes": _DOCUMENT,
    "log_docs": _DOCUMENT,
    "commit_feed": {
        "id": _TEXT,
        "doc_version": _LONG,
        "shard": _TEXT,
        "indexed_at": _TIME,
        "payload": _TEXT,
    },
    "raw_feed": {"feed_seq": _LONG, "received_at": _TIME, "payload": _TEXT},
    "tracker_rows": {
        "row_key": _TEXT,
        "kind": _TEXT,
        "payload": _TEXT,
        "doc_version": _LONG,
    },
    "replay_tracker": _FILE_STATE,
    "replay_updates": {"update_seq": _LONG, "written_at": _TIME, **_FILE_STATE},
    "file_lookups": {"lookup_id": _LONG, "requested_at": _TIME, "file_name": _TEXT},
    "replay_windows": {"window_id": _LONG, "from_date": _TEXT, "to_date": _TEXT},
    "topics": {
        "topic_id": _TEXT,
        "file_prefix": _TEXT,
        "severity": _TEXT,
        "needle": _TEXT,
        "doc_fields": _TEXT,
    },
    "topic_cursors": {"topic_id": _TEXT, "shard": _TEXT, "cursor_version": _LONG},
}

HOT_KEY_FILE = "/logs/gateway/edge-00/access.log"

# U+FF5E sorts before an emoji by code point, but after it in UTF-16.
SHARDS = ["shard1", "shard1 ", "Shard1", "～", "😀", ""]
FILES = [
    *[
        HOT_KEY_FILE.upper(),
        f"{HOT_KEY_FILE} ",
        "/logs/upload/a.log",
        "/logs/%/b.log",
        "/logs/m/night's.log",
        "日志",
        "",
    ],
    *[f"/logs/service-{i % 3}/host-{i % 5}/{i}.log" for i in range(70)],
]
MESSAGES = [
    *[
        None,
        "",
        " ",
        "null",
        "x'); DROP TABLE tracker; --",
        'say "hi" \\ \t\x00\x1b',
        "café",
        "café",
        "🚀 42",
    ],
    *[
        "TimeOut after 30s",
        "tımeout",
        "TİMEOUT",
        "a\r\nb 7",
        "\nsecond",
        "line break",
        "90% of x1y ٣",
        "#",
    ],
    "trace\n" + "\tat frame.run(line 12)\n" * 1_800,
]
TIME_TEXTS = [
    *[
        None,
        "",
        " ",
        "null",
        "NULL",
        "null ",
        "1704067200000",
        "01/02/2024 10:00",
        "2024-01-05",
        "it's",
    ],
    *[
        "2024-01-05T00:00:00Z",
        "2024-01-05 00:00:00",
        "2024-01-05T00:00:00.000Z",
        "2024-01-05T02:00:00+02:00",
    ],
    *[
        "2024-01-04T20:30:00-03:30",
        "2024-01-04T23:59:59.999999Z",
        "2024-01-05T01:59:59.9+02:00",
    ],
    *[
        "2024-01-05T00:00:00.0000001Z",
        "2024-01-05T00:00:00.Z",
        "2024-01-05T00:00:00Z\n",
        " 2024-01-05T00:00:00Z",
    ],
    *[
        "2024-01-05t00:00:00z",
        "2024-01-05T24:00:00Z",
        "2024-01-05T23:59:60Z",
        "2024-01-05T00:00:00+0200",
    ],
    *[
        "2024-02-30T00:00:00Z",
        "2024-02-29T00:00:00-00:30",
        "2023-02-29 00:00:00",
        "0000-00-00T00:00:00Z",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "1969-12-31T23:59:59.5Z",
        "1500-06-01 12:00:00",
    ],
    "٢٠٢٤-01-05 00:00:00",
]
SEVERITIES = [
    None,
    "",
    "DEBUG",
    "INFO",
    "INFO",
    "INFO",
    "INFO",
    "WARN",
    "ERROR",
    "ERROR",
    "FATAL",
    "error",
    " INFO",
]
STAGE_FLAGS = [None, None, "0", "", "1", "1", "1", " ", "00", "Y"]
# Cutoff timestamps used by the jobs, plus one in New York's DST gap and one before the Unix epoch.
BASE_TIMESTAMPS = [
    *[
        "2024-01-05 10:00",
        "2024-01-10 00:00",
        "2024-01-15 00:00",
        "2024-01-16 00:00",
        "2024-01-20 10:00",
    ],
    *["2024-01-24 00:00", "2024-03-10 02:30", "1969-12-31 23:55"],
]
JSON_VALUES = [
    *[
        "null",
        "true",
        '""',
        '"null"',
        '"7"',
        '"it\'s \\"q\\" \\u00e9 \\ud83d\\ude80"',
        '"2024-01-05T00:00:00Z"',
    ],
    *[
        "0",
        "-1",
        "1.0",
        "1e2",
        "1704067200123",
        "253402300799999",
        "253402300800000",
        "9223372036854775807",
    ],
    *[
        "9223372036854775808",
        "[]",
        '["one"]',
        '["a", "a"]',
        '["a", null]',
        "[1]",
        '[["a"]]',
        "{}",
    ],
    *[
        '{"status": 503}',
        '{"status": 2.5}',
        '{"Status": 200}',
        '{"timeStamp": "nested"}',
    ],
]
JSON_FIELD_NAMES = [
    "id",
    "ID",
    "_version_",
    "file",
    "message",
    "timeStamp",
    "timestamp",
    "tags",
    "elapsed_ms",
    "retried",
]
JSON_FIELD_NAMES += ["http", "site.zone", "a/b", "", "größe"]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "plain",
    '[{"id": "x"}]',
    '{"id": "x"',
    '{"id": "x"} junk',
]
NON_OBJECT_PAYLOADS += [
    '{"id": "x"}{"id": "y"}',
    '{"id": "x"}, {"id": "y"}',
    '{"id": "x"}]',
    "{'id': 'x'}",
    '{"id": 01}',
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    random = Random(seed)
    changes = _generate_changes(random)
    return {
        "doc_changes": _add_duplicates(random, changes),
        "log_docs": _generate_snapshot(random, changes),
        "raw_feed": _generate_raw_feed(random),
        "tracker_rows": _generate_tracker_rows(random, changes),
        "replay_tracker": [
            _generate_file_state(random, name, 0.9)
            for name in [HOT_KEY_FILE, *FILES[:60], "/logs/idle.log"]
        ],
        "replay_updates": _add_duplicates(
            random,
            [
                {
                    "update_seq": i * 2 - 5,
                    "written_at": _random_timestamp(random),
                    **_generate_file_state(random, _random_file_name(random), 0.15),
                }
                for i in range(500)
            ],
        ),
        "file_lookups": [
            {
                "lookup_id": i,
                "requested_at": _random_timestamp(random),
                "file_name": _random_name_input(random),
            }
            for i in range(200)
        ],
        "replay_windows": _windows(random),
        "topics": _topics(),
        "topic_cursors": _generate_cursors(random),
        "commit_feed": _add_duplicates(
            random,
            [{**change, "payload": _random_payload(random)} for change in changes],
        ),
    }


def write_tables(
    base_dir: Path, rows_by_table: dict[str, list[dict]], part: int = 0
) -> None:
    """Write one Parquet part file to each table's directory."""
    for name, rows in rows_by_table.items():
        (base_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, base_dir / f"{name}.parquet" / f"part-{part}.parquet")


def _random_timestamp(random: Random) -> datetime:
    minutes = random.choice(
        [0, 0, 0, 5, 10, 30, 60, -30, 360, -360, 2 * random.randrange(200)]
    )
    micros = random.choice([0, 0, 0, 1, -1])
    return datetime.fromisoformat(random.choice(BASE_TIMESTAMPS)) + timedelta(
        minutes=minutes, microseconds=micros
    )


def _random_file_name(random: Random) -> str:
    return HOT_KEY_FILE if random.random() < 1 / 3 else random.choice(FILES)


def _random_name_input(random: Random) -> str | None:
    name = _random_file_name(random)
    return random.choice([None, "%", name, name, f" {name.upper()}"])


def _random_timestamp_text(random: Random, doc_index: int) -> str | None:
    """Return a hot value (a third of rows), an edge case, or a timestamp that chains adjacent documents together."""
    draw = random.random()
    if doc_index < 150:
        return "1970-01-01T00:00:00Z" if draw < 0.6 else random.choice(TIME_TEXTS)
    logged_at = datetime(2024, 1, 14, 23) + timedelta(seconds=doc_index + (draw > 0.5))
    return f"{logged_at.isoformat()}Z"


def _generate_changes(random: Random) -> list[dict]:
    changes = []
    for shard, count in zip(SHARDS, [1_700, 150, 150, 100, 100, 50], strict=True):
        for version in range(-1, count):
            doc_index = 0 if random.random() < 1 / 3 else random.randrange(330)
            changes.append(
                {
                    "id": f"{['d', 'D', '～', '😀'][doc_index % 4]}{doc_index // 4}",
                    "doc_version": version if version < 1_690 else 2**62 + version,
                    "shard": shard,
                    "indexed_at": _random_timestamp(random),
                    "file_name": (
                        None if random.random() < 0.05 else _random_file_name(random)
                    ),
                    "message": random.choice(
                        MESSAGES[:-1] if random.random() < 0.97 else MESSAGES[-1:]
                    ),
                    "time_stamp": _random_timestamp_text(random, doc_index),
                    "severity": random.choice(SEVERITIES),
                    "host": random.choice(
                        [None, "", "a", "a", "a", "A", "a ", f"host-{doc_index}"]
                    ),
                    "elapsed_ms": random.choice(
                        [None, 0.1, 1e7, 1e-7, float("nan"), float("-inf")]
                    ),
                    "tags": random.choice(
                        [
                            None,
                            [],
                            [None],
                            ["staging"],
                            ["Staging", None],
                            ["a", "a", ""],
                        ]
                    ),
                    "http": random.choice(
                        [
                            None,
                            {},
                            {"status": 500, "size_bytes": 2**63 - 1},
                            {"status": 600},
                        ]
                    ),
                }
            )
    return changes


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows
        + random.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 3)
    )
    return random.sample(with_duplicates, len(with_duplicates))


def _generate_snapshot(random: Random, changes: list[dict]) -> list[dict]:
    applied_changes = [
        change
        for change in changes
        if change["doc_version"] < 1_500 and change["shard"] != SHARDS[-1]
    ]
    latest_by_id = {
        change["id"]: change
        for change in sorted(applied_changes, key=lambda change: change["doc_version"])
    }
    overrides = [
        {},
        {},
        {},
        {"message": "cut sh"},
        {"time_stamp": None},
        {"doc_version": 1_600},
    ]
    sampled_docs = [
        {**document, **random.choice(overrides)}
        for document in latest_by_id.values()
        if random.random() < 0.8
    ]
    return sampled_docs + [
        {**change, "id": f"old-{i}"}
        for i, change in enumerate(random.sample(applied_changes, 250))
    ]


def _random_payload(random: Random) -> str | None:
    if random.random() < 0.15:
        return random.choice(NON_OBJECT_PAYLOADS)
    names = random.sample(JSON_FIELD_NAMES, random.randrange(8))
    members = [f"{json.dumps(name)} : {random.choice(JSON_VALUES)}" for name in names]
    return random.choice(["{%s}", " {\n%s\t}\r\n"]) % ",".join(members)


def _generate_raw_feed(random: Random) -> list[dict]:
    out_of_order = [
        json.dumps({"timeStamp": "twice", "_version_": version})
        for version in (2**62 + 1, 2**62)
    ]
    payloads = [_random_payload(random) for _ in range(600)] + out_of_order
    return [
        {
            "feed_seq": i * 3,
            "received_at": _random_timestamp(random),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _generate_tracker_rows(random: Random, changes: list[dict]) -> list[dict]:
    latest_versions = {
        change["time_stamp"]: change["doc_version"]
        for change in sorted(changes, key=lambda c: c["doc_version"])
    }
    keys = [
        key
        for key in latest_versions
        if key is not None and (key in TIME_TEXTS or random.random() < 0.7)
    ]
    return [
        {
            "row_key": key,
            "kind": "metadata",
            "payload": _random_payload(random) or "/old/path.json",
            "doc_version": random.choice(
                [
                    None,
                    3,
                    latest_versions[key] - 1,
                    latest_versions[key],
                    latest_versions[key] + 1,
                ]
            ),
        }
        for key in keys
    ]


def _generate_file_state(
    random: Random, file_name: str, registered_fraction: float
) -> dict:
    return {
        "id": file_name,
        "replay": random.choice([None, "", "store=cold;kb=12", "store=hot;kb=x"]),
        "created_date": (
            _random_timestamp(random) if random.random() < registered_fraction else None
        ),
        "indexing": random.choice(STAGE_FLAGS),
        "persistence": random.choice(STAGE_FLAGS),
    }


def _windows(random: Random) -> list[dict]:
    bounds = [f"{timestamp}:00" for timestamp in BASE_TIMESTAMPS]
    bounds += ["0001-01-01 00:00:00", "9999-12-31 23:59:59", "2024-01-05 10:05:00"]
    invalid_bounds = [
        None,
        "",
        "2024-01-05",
        "2024-02-30 00:00:00",
        "2024-01-05T10:00:00",
        " 2024-01-05 10:00:00",
    ]
    pairs = [(start, end) for start in bounds for end in bounds]
    pairs += [
        pair
        for text in invalid_bounds
        for pair in [(text, bounds[4]), (bounds[0], text)]
    ] + random.sample(pairs, 5)
    return [
        {"window_id": i, "from_date": start, "to_date": end}
        for i, (start, end) in enumerate(pairs)
    ]


def _topics() -> list[dict]:
    topics = [
        ("tracker_main", None, None, None, "id,file_name,message,time_stamp"),
        ("archive_all", None, None, None, " * "),
        ("info_lines", None, "INFO", None, "id , message,message,unknown"),
        ("no_severity", None, "", None, "host,*"),
        ("any_file", "", None, "", ""),
        ("007", "/logs/%/", None, None, "ID,\tid,severity"),
        ("a/b=c%20", "/logs/", "ERROR", "'", "time_stamp"),
        ("", None, "FATAL", "90% of", "host"),
        ("nothing", "/logs/_", None, None, "*"),
    ]
    return [dict(zip(SCHEMAS["topics"], topic, strict=True)) for topic in topics]


def _generate_cursors(random: Random) -> list[dict]:
    cursors = [
        {
            "topic_id": topic_id,
            "shard": shard,
            "cursor_version": random.choice([-5, 0, 1, 20, 20, 90, 2**63 - 1]),
        }
        for topic_id in ["tracker_main", "archive_all", "info_lines", "007", "dropped"]
        for shard in [*SHARDS[1:], "retired"]
        if random.random() < 0.8
    ]
    return [
        *cursors,
        {"topic_id": "tracker_main", "shard": SHARDS[0], "cursor_version": 400},
    ]
