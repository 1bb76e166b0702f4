from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import KICKOFF_MS, make_df, from_epoch_ms
from tests.support import md5
from yardlake.functions import clock, json_members, keys, numeric
from yardlake.functions.geometry import round_distance


def evaluate(spark, column, values, data_type):
    """Evaluate ``column`` for each value, supplied in an input column named ``v``."""
    df = make_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_surrogate_key_is_md5_of_joined_parts_and_propagates_null(spark):
    df = make_df(spark, [("g", "é"), (None, "p"), ("", "")], "a string, b string")
    hashes = [row[0] for row in df.select(keys.surrogate_key("a", "b")).collect()]
    assert hashes == [md5("g||é"), None, md5("||")]


def test_safe_int_parses_only_plain_integers(spark):
    valid = {"7": 7, " -7 ": -7, "+007": 7, "2147483647": 2**31 - 1}
    invalid = [
        "3.0",
        "6-2",
        "OT",
        "58F",
        "",
        None,
        "2147483648",
        "7\n",
        "\t7",
        "1e3",
        "٧",
    ]
    values = evaluate(
        spark, F.expr(numeric.safe_int_sql("v")), [*valid, *invalid], "string"
    )
    assert values == [*valid.values(), *[None] * len(invalid)]


def test_fast_round_matches_decimal_half_up(spark):
    values = [n / 1000 for n in range(-5000, 5001)] + [
        1.0049999999,
        1e-300,
        1e12 + 0.125,
        1e20,
    ]
    expected = [
        float(Decimal(str(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0
        for v in values
    ]
    actual = evaluate(spark, numeric.fast_round(F.col("v"), 2), values, "double")
    assert list(map(str, actual)) == list(map(str, expected))


def test_sums_are_exact_for_short_and_long_decimals(spark):
    values = [0.1, 0.2, 29.999, -3.0, 0.1234567, 1e-9] * 50
    total = (
        make_df(spark, [(v,) for v in values], "v double")
        .agg(numeric.exact_sum("v"))
        .first()[0]
    )
    assert total == sum(Decimal(str(v)) for v in values)


def test_rounded_mean_rounds_half_up(spark):
    speeds = make_df(spark, [(1.0,), (1.01,)], "v double")
    mean = numeric.rounded_mean(numeric.exact_sum("v"), F.count("v"), 2)
    assert speeds.agg(mean).first()[0] == 1.01


def test_array_mean_skips_nulls_and_handles_empty_arrays(spark):
    arrays = F.from_json("v", "array<double>")
    json_strings = ["[1, 3]", "[1, null]", "[null]", "[]"]
    assert evaluate(spark, numeric.array_mean(arrays), json_strings, "string") == [
        2.0,
        1.0,
        None,
        None,
    ]


@pytest.mark.parametrize(("grain", "expected"), [("second", 0), ("millisecond", 799)])
def test_timestamps_are_truncated_to_grain(spark, grain, expected):
    truncated = evaluate(
        spark, clock.truncate_to_grain("v", grain), [KICKOFF_MS + 799], "bigint"
    )
    assert truncated == [KICKOFF_MS + expected]


def test_unknown_grain_raises():
    with pytest.raises(ValueError, match="grain"):
        clock.truncate_to_grain("v", "fortnight")


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [from_epoch_ms(KICKOFF_MS - 1), from_epoch_ms(KICKOFF_MS)]
    dates = evaluate(spark, clock.utc_date("v"), timestamps, "timestamp")
    assert list(map(str, dates)) == ["2025-12-31", "2026-01-01"]


def test_round_distance_removes_floating_point_noise(spark):
    a, b, c = evaluate(
        spark, round_distance(F.col("v")), [0.1 + 0.2, 0.3, 0.300001], "double"
    )
    assert a == b < c


def test_member_types_are_inferred_from_json_syntax(spark):
    text = r'{"a":7,"b":"7","c":7.0,"d":1e3,"e":true,"f":"true","g":null,"h":["x"],"i\"":"{"}'
    (members,) = evaluate(
        spark, json_members.infer_member_types(F.col("v")), [text], "string"
    )
    expected_types = (
        "integer text fraction fraction boolean text null nested text".split()
    )
    assert list(map(tuple, members)) == list(zip([*"abcdefgh", 'i"'], expected_types))


def test_deduplicate_members_keeps_last_value(spark):
    deduplicated = json_members.deduplicate_members(
        json_members.infer_member_types(F.col("v"))
    )
    (members,) = evaluate(spark, deduplicated, ['{"a":1,"b":2,"a":"x"}'], "string")
    assert list(map(tuple, members)) == [("b", "integer"), ("a", "text")]
