"""Test bronze decoding and rescued data handling. All corrupt messages are synthetic."""

from __future__ import annotations

import json
from collections import Counter

from tests import rows
from tests.support import assert_rows_equal, records, to_sorted_tuples
from yardlake.plans import bronze, drift
from yardlake.schema import TELEMETRY_FIELDS, TELEMETRY_TYPES


def make_message(**overrides) -> bytes:
    return json.dumps(rows.sample(**overrides)).encode()


def test_decodes_message_fields_and_keeps_kafka_timestamp(spark):
    (row,) = records(
        bronze.decode_records(rows.make_kafka_df(spark, make_message(at=7)))
    )
    assert {name: row[name] for name in TELEMETRY_FIELDS} == rows.sample(at=7)
    assert row["kafka_timestamp"] == rows.from_epoch_ms(rows.KICKOFF_MS)
    assert row["ingested_at"] is not None


def test_invalid_number_nulls_only_that_field(spark):
    invalid_values = [
        "151",
        "",
        "NaN",
        151.5,
        151.0,
        2**31,
        True,
        [151],
        {"bpm": {"now": 151}},
    ]
    kafka_df = rows.make_kafka_df(
        spark, *(make_message(heart_rate_bpm=value) for value in invalid_values)
    )
    decoded_rows = records(bronze.decode_records(kafka_df).select(*TELEMETRY_FIELDS))
    assert decoded_rows == [rows.sample(heart_rate_bpm=None)] * len(invalid_values)


def test_malformed_or_non_object_payload_decodes_to_null_row(spark):
    values = [
        None,
        b"",
        b"\xff",
        b"garbage",
        b"[1]",
        b"7",
        make_message()[:-9],
        make_message() + b"}",
    ]
    decoded_df = bronze.decode_records(rows.make_kafka_df(spark, *values))
    assert to_sorted_tuples(decoded_df, *TELEMETRY_FIELDS) == [(None,) * 14] * len(
        values
    )


def test_dead_letters_keep_raw_value_and_first_failure_reason(spark):
    values = [
        None,
        b"",
        b"{",
        b"{}",
        make_message(timestamp="noon"),
        make_message(speed_mph=-1),
    ]
    dead_letters_df = bronze.extract_dead_letters(rows.make_kafka_df(spark, *values))
    reasons = ["empty", "empty", "malformed", "missing_key", "missing_key"]
    assert to_sorted_tuples(dead_letters_df, "offset", "reason", "value") == list(
        zip(range(5), reasons, values)
    )


def test_typed_and_rescued_fields_reconstruct_original_record(spark):
    drifted_fields = {
        "speed_mph": "12.4",
        "Team": 'a "b"',
        "antenna": {"zone": [1, None]},
        "test": True,
    }
    record = rows.sample(**drifted_fields)
    (row,) = records(
        bronze.decode_lines(rows.lines(spark, json.dumps({**record, "status": None})))
    )
    typed_fields = {
        name: row[name] for name in TELEMETRY_FIELDS if row[name] is not None
    }
    assert {**typed_fields, **json.loads(row["_rescued_data"])} == record
    assert row["rescued_fields"] == "Team,antenna,speed_mph,test"


def single_char_mutations() -> list[str]:
    """Return variants of a JSON line with one character deleted, replaced or inserted at each position."""
    line = json.dumps(
        rows.sample(antenna={"zone": ["a", 1]}, test=True), separators=",:"
    )
    return [
        line[:pos] + char + line[pos + n_removed :]
        for pos in range(len(line) + 1)
        for n_removed in (0, 1)
        for char in ["", *'"\\,:{}[]0.-\t é']
    ]


def try_parse_json(line: str) -> dict | None:
    try:
        return json.loads(line)
    except ValueError:
        return None


def decoded_by_hand(line: str) -> tuple:
    parsed = try_parse_json(line)
    if parsed is None:
        return (*[None] * 14, None, True)

    def try_cast(value, dtype):
        if dtype == "double":
            return float(value) if type(value) in (int, float) else None
        limit = {"int": 2**31, "bigint": 2**63}.get(dtype)
        return (
            value
            if not limit or (type(value) is int and -limit <= value < limit)
            else None
        )

    fields = {
        name: try_cast(parsed.get(name), dtype)
        for name, dtype in TELEMETRY_TYPES.items()
    }
    rescued = [
        name for name in parsed if parsed[name] is not None and fields.get(name) is None
    ]
    return (*fields.values(), ",".join(sorted(rescued)) if rescued else None, False)


def test_decoding_mutated_lines_matches_python_json(spark):
    decoded_df = bronze.decode_lines(rows.lines(spark, *single_char_mutations()))
    actual = to_sorted_tuples(
        decoded_df, *TELEMETRY_FIELDS, "rescued_fields", "malformed"
    )
    assert_rows_equal(actual, list(map(decoded_by_hand, single_char_mutations())))


def test_schema_inference_counts_only_valid_json_lines(spark):
    field_stats = to_sorted_tuples(
        drift.infer_fields(rows.lines(spark, *single_char_mutations()))
    )
    expected = Counter(
        name for line in single_char_mutations() for name in try_parse_json(line) or {}
    )
    assert {name: sum(counts) for name, *counts, _ in field_stats} == expected


def test_skips_blank_lines_and_rescues_malformed_lines_verbatim(spark):
    decoded_df = bronze.decode_lines(
        rows.lines(spark, "", " \t", "{}", '{"game_id": "cut')
    )
    assert to_sorted_tuples(
        decoded_df, "malformed", "_rescued_data", "rescued_fields"
    ) == [
        (False, None, None),
        (True, '{"game_id": "cut', None),
    ]


def test_trailing_text_is_malformed_even_if_it_closes_an_array(spark):
    suffixes = [",null] junk", ",{}]", ',{"end_":""}]', "]", ",null", ',{"a":[1']
    lines_df = rows.lines(spark, *('{"game_id":"g"}' + suffix for suffix in suffixes))
    assert set(
        to_sorted_tuples(bronze.decode_lines(lines_df), "game_id", "malformed")
    ) == {(None, True)}
    assert drift.infer_fields(lines_df).isEmpty()


def test_duplicate_json_key_uses_last_value(spark):
    pairs = [("5", '"x"'), ('"x"', "5"), ("5", "6"), ("5", "null")]
    lines_df = rows.lines(
        spark, *(f'{{"speed_mph":{a},"speed_mph":{b}}}' for a, b in pairs)
    )
    assert to_sorted_tuples(
        bronze.decode_lines(lines_df), "speed_mph", "_rescued_data"
    ) == [
        (None, None),
        (None, '{"speed_mph":"x"}'),
        (5.0, None),
        (6.0, None),
    ]


def test_types_are_inferred_from_all_lines(spark):
    lines_df = rows.lines(
        spark, '{"a":1,"b":1,"c":true,"d":true,"e":null}', '{"b":1.5,"d":1}', "[]"
    )
    assert dict(
        to_sorted_tuples(drift.infer_fields(lines_df), "field_name", "inferred_type")
    ) == {
        "a": "bigint",
        "b": "double",
        "c": "boolean",
        "d": "string",
        "e": "string",
    }


def test_widen_schema_adds_only_eligible_fields_and_preserves_telemetry_types(spark):
    line = (
        '{"speed_mph":"x","timestamp":0.5,"TEAM":1,"malformed":1,"a b":9,"unset":null}'
    )
    widened_schema = drift.widen_schema(
        TELEMETRY_TYPES, drift.infer_fields(rows.lines(spark, line))
    )
    assert widened_schema == {**TELEMETRY_TYPES, "a b": "bigint"}
