"""Builders for small test inputs. All players, games and messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from yardlake.schema import TELEMETRY_FIELDS, TELEMETRY_TYPES

# 2026-01-01 00:00:00 UTC, which is also the start of a time slice.
KICKOFF_MS = 1_767_225_600_000

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TELEMETRY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TELEMETRY_TYPES.items()
)
_KAFKA_POSITION_SCHEMA = "topic string, partition int, offset bigint"

BRONZE_SCHEMA = f"{_TELEMETRY_SCHEMA}, kafka_timestamp timestamp, {_KAFKA_POSITION_SCHEMA}, ingested_at timestamp"
KAFKA_RECORD_SCHEMA = (
    f"key binary, value binary, {_KAFKA_POSITION_SCHEMA}, timestamp timestamp"
)
LANDED_LINE_SCHEMA = (
    "source_file string, line_no bigint, line string, landed_at timestamp"
)


def from_epoch_ms(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def make_arrow_table(rows: list, schema_ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a DDL schema such as ``"a int, b string"``."""
    fields = [column.split() for column in schema_ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl))


def sample(player_id: str | None = "11_Arlo", at: int = 0, **overrides) -> dict:
    """Build a valid telemetry sample timestamped ``at`` milliseconds after kickoff."""
    return {
        "game_id": "g1",
        "play_id": "play_1",
        "play_status": "ACTIVO",
        "player_id": player_id,
        "player_name": "Some Name",
        "position": "WR",
        "team": "AAA",
        "x_coord": 0.0,
        "y_coord": 0.0,
        "speed_mph": 10.0,
        "acceleration_m_s2": 1.0,
        "heart_rate_bpm": 150,
        "stamina_pct": 90.0,
        "timestamp": KICKOFF_MS + at,
        **overrides,
    }


def cornerback_sample(
    player_id: str, x: float | None, y: float = 0.0, at: int = 0, **overrides
) -> dict:
    return sample(
        player_id, at, position="CB", team="BBB", x_coord=x, y_coord=y, **overrides
    )


def make_bronze_rows(samples: list[dict], first_offset: int = 0) -> list[dict]:
    """Add Kafka metadata for on-time arrival on a single partition, unless a sample overrides it."""
    rows = []
    for offset, fields in enumerate(samples, first_offset):
        arrival_time = from_epoch_ms((fields.get("timestamp") or KICKOFF_MS) + 50)
        kafka_position = {"topic": "telemetry", "partition": 0, "offset": offset}
        rows.append(
            {
                "kafka_timestamp": arrival_time,
                "ingested_at": arrival_time,
                **kafka_position,
                **fields,
            }
        )
    return rows


def bronze(spark: SparkSession, *samples: dict, first_offset: int = 0) -> DataFrame:
    return make_df(spark, make_bronze_rows(list(samples), first_offset), BRONZE_SCHEMA)


def as_json(row: dict) -> str:
    return json.dumps(
        {name: row.get(name) for name in TELEMETRY_FIELDS}, ensure_ascii=False
    )


def as_kafka_record(row: dict) -> dict:
    """Build the Kafka record that decodes to the given bronze row."""
    return {**row, "value": as_json(row).encode(), "timestamp": row["kafka_timestamp"]}


def make_kafka_df(
    spark: SparkSession, *values: bytes | None, first_offset: int = 0
) -> DataFrame:
    rows = [
        (None, value, "telemetry", 0, offset, from_epoch_ms(KICKOFF_MS))
        for offset, value in enumerate(values, first_offset)
    ]
    return make_df(spark, rows, KAFKA_RECORD_SCHEMA)


def lines(spark: SparkSession, *texts: str, source_file: str = "a.json") -> DataFrame:
    rows = [
        (source_file, line_no, text, from_epoch_ms(KICKOFF_MS))
        for line_no, text in enumerate(texts, 1)
    ]
    return make_df(spark, rows, LANDED_LINE_SCHEMA)
