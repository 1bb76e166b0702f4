"""Tests for silver, gold and the star schema, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.rows import KICKOFF_MS, cornerback_sample, from_epoch_ms, sample
from tests.support import md5, select_columns, records, to_sorted_tuples
from yardlake.analytics import matchups
from yardlake.plans import bronze, gold, separation, silver
from yardlake.plans.dimensions import PLAYERS, PLAYS


def clean_samples(spark, *samples):
    return silver.clean(rows.bronze(spark, *samples))


def build_dimension(spark, dimension, *entries):
    schema = ", ".join(f"{name} string" for name in dimension.columns)
    return dimension.build(rows.make_df(spark, list(entries), schema))


def test_deduplication_keeps_lowest_partition_and_offset(spark):
    duplicates = (
        sample(speed_mph=1.0, partition=1),
        sample(speed_mph=2.0),
        sample(speed_mph=3.0),
    )
    assert to_sorted_tuples(
        clean_samples(spark, *duplicates, sample(at=1)), "speed_mph"
    ) == [(2.0,), (10.0,)]


def test_valid_duplicate_does_not_replace_invalid_first_record(spark):
    assert clean_samples(spark, sample(heart_rate_bpm=None), sample()).isEmpty()


def test_position_filter_applies_after_deduplication(spark):
    bronze_df = rows.bronze(
        spark, sample(position="TE"), sample(position="WR"), sample(at=200)
    )
    assert to_sorted_tuples(silver.samples_at(bronze_df, ["WR"]), "event_ms") == [
        (KICKOFF_MS + 200,)
    ]


def test_conform_truncates_time_rounds_acceleration_and_drops_broker_columns(spark):
    bronze_df = rows.bronze(spark, sample(at=799, acceleration_m_s2=-1.005))
    (row,) = records(silver.conform(bronze_df, now=F.timestamp_millis(F.lit(5))))
    assert (row["timestamp"], row["event_ms"]) == (
        from_epoch_ms(KICKOFF_MS),
        KICKOFF_MS + 799,
    )
    assert (row["acceleration_m_s2"], row["silver_processed_at"]) == (
        -1.01,
        from_epoch_ms(5),
    )
    assert "ingested_at" in row and not {"topic", "partition", "offset"} & row.keys()


def test_timestamps_stay_distinct_across_dst_fall_back(spark):
    repeated_local_time_ms = [1_793_505_600_000, 1_793_509_200_000]
    cleaned = clean_samples(
        spark, *(sample(timestamp=ms) for ms in repeated_local_time_ms)
    )
    assert to_sorted_tuples(cleaned, "timestamp") == [
        (from_epoch_ms(ms),) for ms in repeated_local_time_ms
    ]


def test_topic_takes_precedence_and_files_backfill_missing_samples(spark):
    landed = rows.lines(
        spark, *(rows.as_json(sample(at=at, speed_mph=2.0)) for at in (0, 200))
    )
    combined = silver.union_routes(
        rows.bronze(spark, sample()), bronze.decode_lines(landed)
    )
    cleaned = silver.clean(combined, silver.TWO_ROUTE_ORDER)
    assert to_sorted_tuples(cleaned, "route", "speed_mph") == [
        ("files", 2.0),
        ("topic", 10.0),
    ]


def test_history_arrays_are_time_ordered_across_slices(spark):
    tracking = clean_samples(
        spark,
        sample(at=900_000, acceleration_m_s2=3.0),
        sample(at=-1, acceleration_m_s2=1.0),
        sample(at=1, acceleration_m_s2=None),
        sample(at=0, acceleration_m_s2=2.0),
        sample(timestamp=None, acceleration_m_s2=0.0),
    )
    (player,) = records(gold.player_features(tracking))
    (play,) = records(gold.play_trajectories(tracking))
    assert player["acceleration_history_array"] == [0.0, 1.0, 2.0, 3.0]
    history = select_columns(play["telemetry_history_array"], "acceleration_m_s2")
    assert (history, play["players_tracked"]) == (
        [(0.0,), (1.0,), (2.0,), (None,), (3.0,)],
        1,
    )


def test_fact_references_nearest_cornerback_by_surrogate_key(spark):
    tracking = clean_samples(
        spark,
        sample("wr"),
        cornerback_sample("near", 3.0, 4.0),
        cornerback_sample("far", 30.0),
    )
    keys = map(md5, ["g1", "g1||play_1", "wr", "near"])
    expected = ("g1", "play_1", from_epoch_ms(KICKOFF_MS), 5.0, *keys)
    assert to_sorted_tuples(separation.separation_facts(tracking)) == [expected]


@pytest.mark.parametrize(
    ("corners", "expected"),
    [
        pytest.param(
            [cornerback_sample("b", 3.0), cornerback_sample("a", 0.0, 3.0)],
            ["a"],
            id="tie",
        ),
        pytest.param(
            [cornerback_sample("b", 0.3), cornerback_sample("a", 0.1 + 0.2)],
            ["a"],
            id="tie but for noise",
        ),
        pytest.param(
            [cornerback_sample("a", None), cornerback_sample("b", 5.0)],
            ["b"],
            id="no coordinate",
        ),
        pytest.param([cornerback_sample("a", 1.0, game_id="g2")], [], id="other game"),
        pytest.param([], [], id="no corner"),
    ],
)
def test_nearest_defender_selection(spark, corners, expected):
    separations = separation.receiver_separations(
        clean_samples(spark, sample(), *corners)
    )
    assert [row["defender_id"] for row in records(separations)] == expected


@pytest.mark.parametrize(
    ("grain", "yards"), [("second", [1.0]), ("millisecond", [5.0, 6.0])]
)
def test_grain_determines_which_samples_are_compared(spark, grain, yards):
    later_samples = sample(at=200, x_coord=4.0), cornerback_sample("cb", 10.0, at=200)
    facts = separation.separation_facts(
        clean_samples(spark, sample(), cornerback_sample("cb", 5.0), *later_samples),
        grain,
    )
    assert sorted(row["separation_yards"] for row in records(facts)) == yards


def test_dimension_deduplication_keeps_lowest_valid_row(spark):
    duplicates = [("p", "Name", "AAA", "WR", height) for height in ("6-2", "100", "9")]
    players = build_dimension(spark, PLAYERS, ("p", ""), ("", "No Id"), *duplicates)
    assert to_sorted_tuples(players, "player_sk", "height_in") == [(md5("p"), 9)]


def test_matchup_report_includes_only_plays_and_players_in_dimensions(spark):
    yards = {"play_1": 2.0, "play_2": 5.0, "huddle_pre_2": 50.0}
    tracking = clean_samples(
        spark,
        *(
            sample(player_id, play_id=play)
            for play in yards
            for player_id in ("wr", "unlisted")
        ),
        *(cornerback_sample("cb", x, play_id=play) for play, x in yards.items()),
    )
    facts = separation.separation_facts(tracking)
    players = build_dimension(
        spark, PLAYERS, ("wr", "Receiver", "AAA"), *[("cb", "Corner", "BBB")] * 2
    )
    plays = build_dimension(
        spark, PLAYS, ("play_1", "g1", "1", "1"), ("play_2", "g1", "OT", "3")
    )

    def run_report(**filters):
        return to_sorted_tuples(
            matchups.top_matchups_by_separation(facts, players, plays, **filters)
        )

    assert run_report() == [("Receiver", "AAA", "Corner", 3.5, 2)]
    assert run_report(down=3) == [("Receiver", "AAA", "Corner", 5.0, 1)]
    assert run_report(min_plays=3) == []
