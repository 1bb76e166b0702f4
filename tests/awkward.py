"""Generate a small edge-case dataset. All names and corrupted messages are synthetic.

Covers IDs that are empty, null, very long or unsafe as directory names; distance ties from a coarse
position grid; plays that span time bucket boundaries; and conflicting, out-of-order duplicates.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests import rows
from yardlake.plans.dimensions import GAMES, PLAYERS, PLAYS

GAME_IDS = ["2025_00_OXV_TZR", "007", "", "a/b=c %2F é", "long" * 200, None]
PLAY_IDS = ["play_1", "huddle_pre_2", "play_2", "play_02", "huddle_pre_3", "play_9", ""]
ROSTER = {
    "11_Arlo": ("WR", "AAA"),
    "12_D'Évry": ("WR", "AAA"),
    "07_Quill": ("QB", "AAA"),
    "21_Brix": ("CB", "BBB"),
    "22_Ｚed": ("CB", "BBB"),
    "22_𝒵ed": ("CB", "BBB"),
    "": ("DT", "CCC"),
}
MALFORMED_MESSAGES = [
    "",
    "  ",
    "{}",
    "null",
    "17",
    "[{}]",
    "not json",
    '{"game_id": "cut',
    '{"game_id": "g1"} trailing',
    '{"game_id": "g1"}]',
    "{'game_id': 'g1'}",
    '{"Game_Id": "g1", "": 1, "only_null": null}',
]
_EDGE_CASE_FIELDS = [
    {"speed_mph": "12.4"},
    {"speed_mph": 7},
    {"heart_rate_bpm": 151.0},
    {"heart_rate_bpm": 2**31},
    {"stamina_pct": [71.5], "test": True},
    {"timestamp": "noon"},
    {"team": 49},
    {"antenna": {"zone": 'a "quoted" \\ one'}, "status": None},
]
_QUOTED_NUMBERS = [
    *(
        {"heart_rate_bpm": text}
        for text in ("162", "151.5", "1e2", "007", "2147483648")
    ),
    *(
        {"x_coord": text}
        for text in ("-1.5e1", "7,9", "88%", " 3", "3\n", "1e999", "NaN", "+1")
    ),
    {"timestamp": str(rows.KICKOFF_MS + 999)},
]
_START_TIMES_MS = [
    rows.KICKOFF_MS - 1400,
    rows.KICKOFF_MS + 298_700,
    0,
    253_402_200_000_000,
]


def history(seed: int = 1) -> list[dict]:
    """Generate bronze rows in arbitrary order."""
    rng = random.Random(seed)
    samples = []
    for game_id in GAME_IDS:
        for play_id in PLAY_IDS:
            event_ms = rng.choice(_START_TIMES_MS)
            for _ in range(10):
                samples += [
                    _random_sample(rng, game_id, play_id, player_id, event_ms)
                    for player_id in ROSTER
                ]
                event_ms += rng.choice(
                    [200] * 10 + [1, 199, 500, 501, 1000, 1001, 5000, 5001, 900_000]
                )
    for original in rng.sample(samples, 300):
        key = (
            original[name] for name in ("game_id", "play_id", "player_id", "timestamp")
        )
        samples.append(rng.choice([original, _random_sample(rng, *key)]))
    samples += [{} for _ in range(5)]
    rng.shuffle(samples)

    messages = []
    for offset, fields in zip(
        sorted(rng.sample(range(len(samples) + 70), len(samples))), samples
    ):
        delay_ms = rng.choice(
            [40] * 12 + [1000, 1001, -5, 11_000, 3_600_000, 3_600_001]
        )
        arrival_ms = (
            min(fields.get("timestamp") or 0, rows.KICKOFF_MS + 10**7) + delay_ms
        )
        messages.append(
            {
                **fields,
                "topic": "telemetry",
                "partition": rng.choice([0] * 9 + [3]),
                "offset": offset,
                "kafka_timestamp": rows.from_epoch_ms(arrival_ms),
                "ingested_at": rows.from_epoch_ms(
                    arrival_ms + rng.choice([900] * 5 + [10**8])
                ),
            }
        )
    return messages + rng.sample(messages, 40)


def write_archive(folder: Path, empty: bool = False) -> str:
    rng = random.Random(2)
    messages = history()
    tables = {
        "tracking_bronze": (messages, rows.BRONZE_SCHEMA),
        "telemetry_topic": (_records(rng, messages), rows.KAFKA_RECORD_SCHEMA),
        "landed_lines": (_lines(rng, messages), rows.LANDED_LINE_SCHEMA),
        "game_csv": (
            [_random_game(rng, game_id) for game_id in GAME_IDS * 3],
            _string_schema(GAMES),
        ),
        "play_csv": (_random_plays(rng), _string_schema(PLAYS)),
        "player_csv": (
            [_random_player(rng, player_id) for player_id in [*ROSTER, None] * 2],
            _string_schema(PLAYERS),
        ),
        "player_updates": (
            _random_updates(rng),
            f"update_id bigint, changed_at timestamp, {_string_schema(PLAYERS)}",
        ),
        "play_labels": (
            _random_labels(rng),
            "game_id string, play_id string, won int, play_type string",
        ),
    }
    for name, (data, schema) in tables.items():
        table = rows.make_arrow_table([] if empty else data, schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_sample(rng, game_id, play_id, player_id, event_ms) -> dict:
    position, team = ROSTER.get(player_id, ("CB", "BBB"))
    fields = rows.sample(
        player_id,
        game_id=game_id,
        play_id=play_id,
        play_status=rng.choice(["ACTIVO"] * 12 + ["HUDDLE"]),
        position=rng.choice([position] * 20 + ["wr", "CB", "WR"]),
        team=team,
        x_coord=rng.choice([0.0, 1.5, 3.0, 3.0, 4.5, 9.0, 120.0, 120.5]),
        y_coord=rng.choice([0.0, 0.0, 0.0, 1.5, 4.0, 53.3, -0.1]),
        speed_mph=rng.choice(
            [15.0, 17.3, 22.125, 30.0] * 6 + [0.0, 4.9, 5.0, -0.1, 30.1]
        ),
        acceleration_m_s2=rng.choice([1.005, -1.005, 2.675, -0.004, 3.0]),
        heart_rate_bpm=rng.choice([180, 185, 190, 255, 179, 0]),
        stamina_pct=round(rng.uniform(65, 98), 1),
        timestamp=event_ms,
    )
    if rng.random() < 0.1:
        fields[rng.choice(list(fields))] = None
    return fields


def _random_payload(rng, message) -> str:
    fields = json.loads(rows.as_json(message))
    if rng.random() < 0.05:
        fields.update(rng.choice(_EDGE_CASE_FIELDS))
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _records(rng, messages) -> list[dict]:
    unique_messages = {message["offset"]: message for message in messages}.values()
    records = [
        {
            **rows.as_kafka_record(message),
            "value": _random_payload(rng, message).encode(),
        }
        for message in unique_messages
    ]
    malformed_payloads = [
        None,
        b"\xff\xfe",
        b'{"team": "\xff"}',
        *(text.encode() for text in MALFORMED_MESSAGES),
    ]
    return records + [
        {**records[0], "offset": offset, "value": value}
        for offset, value in enumerate(malformed_payloads, 2**40)
    ]


def _lines(rng, messages) -> list[tuple]:
    file_names = ["a.json", "B.json", "_hidden.json", "with space+plus%20é.json.gz"]
    landed_at = {
        name: rows.from_epoch_ms(rows.KICKOFF_MS + ms - 1)
        for ms, name in enumerate(file_names)
    }
    lines = [
        _random_payload(rng, message) for message in messages if rng.random() < 0.9
    ] + MALFORMED_MESSAGES
    lines += [
        json.dumps(rows.sample(at=i, **overrides))
        for i, overrides in enumerate(_QUOTED_NUMBERS)
    ]
    source_files = rng.choices(file_names, k=len(lines))
    return [
        (name, line_no, line, landed_at[name])
        for line_no, (name, line) in enumerate(zip(source_files, lines), 1)
    ]


def _string_schema(dimension) -> str:
    return ", ".join(f"{name} string" for name in dimension.columns)


def _random_numeric_string(rng, value: int) -> str | None:
    edge_cases = [
        f" {value} ",
        f"+0{value}",
        f"{value}.0",
        f"\t{value}",
        "2147483648",
        "-7",
        "",
        None,
    ]
    return rng.choice([str(value)] * 12 + edge_cases)


def _random_text(rng) -> str | None:
    return rng.choice(
        ["Man", "man", " padded ", 'a "b", c', "two\nlines", "\\", "#", "", None]
    )


def _random_game(rng, game_id) -> tuple:
    numeric_fields = _random_numeric_string(rng, 2026), _random_numeric_string(
        rng, rng.randint(1, 3)
    )
    return (
        game_id,
        *numeric_fields,
        "AAA",
        *(_random_text(rng) for _ in range(4)),
        _random_numeric_string(rng, 60),
    )


def _random_plays(rng) -> list[tuple]:
    keys = [
        (play_id, game_id)
        for game_id in GAME_IDS
        for play_id in PLAY_IDS
        if "huddle" not in play_id
    ]
    return [
        (
            *key,
            rng.choice(["1", "OT"]),
            _random_numeric_string(rng, 3),
            _random_numeric_string(rng, 5),
            _random_text(rng),
            _random_text(rng),
        )
        for key in keys * 2
    ] + [(None,) * 7]


def _random_player(rng, player_id) -> tuple:
    name = rng.choice(["Some Name", "Some Name", "Other, Name", "Third Name", None])
    team = rng.choice(["AAA", "BBB", None])
    position = rng.choice(["WR", "CB", None])
    measurements = _random_numeric_string(
        rng, rng.randint(70, 73)
    ), _random_numeric_string(rng, 200)
    return (player_id, name, team, position, *measurements, _random_text(rng), "UDFA")


def _random_updates(rng) -> list[tuple]:
    player_versions = [
        _random_player(rng, player_id)
        for player_id in ["11_Arlo", "21_Brix", "99_New", ""] * 3
    ]
    timestamps = [
        rows.from_epoch_ms(rows.KICKOFF_MS + hours * 3_600_000)
        for hours in range(0, 200, 9)
    ]
    return [
        (update_id, rng.choice(timestamps), *rng.choice(player_versions))
        for update_id in range(120)
    ]


def _random_labels(rng) -> list[tuple]:
    labels = [
        (
            game_id,
            play_id,
            rng.randint(0, 1),
            rng.choice(["run", "deep_pass", "", None]),
        )
        for game_id in GAME_IDS[:-1]
        for play_id in PLAY_IDS
        if "huddle" not in play_id
    ]
    return labels[2:] + labels[-3:]
