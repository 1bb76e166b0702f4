"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

import pytest

from tests.rows import (
    KICKOFF_MS,
    bronze,
    cornerback_sample,
    make_df,
    from_epoch_ms,
    sample,
)
from tests.support import assert_rows_equal, md5, to_sorted_tuples
from yardlake.analytics import field, matchups, signal, workload
from yardlake.plans import player_versions, separation, silver
from yardlake.plans.dimensions import PLAYERS


@pytest.fixture
def samples(spark):
    return lambda *rows: silver.samples(bronze(spark, *rows))


def test_recovery_compares_last_heart_rates_of_play_and_next_huddle(samples):
    readings = {
        "play_1": [(0, 190), (200, 180)],
        "huddle_pre_2": [(9000, 150), (30_200, 135)],
    }
    readings["huddle_pre_1"] = [(-200, 100)]
    rows = [
        sample(at=at, play_id=play, heart_rate_bpm=bpm)
        for play in readings
        for at, bpm in readings[play]
    ]
    recovery_df = workload.compute_huddle_recovery(samples(*rows))
    assert to_sorted_tuples(recovery_df) == [
        ("g1", "play_1", "11_Arlo", 180, 135, 45, 30_000)
    ]


def test_stamina_slope_is_least_squares_fit_across_time_slices(samples):
    levels = {0: 90.0, 10: 89.0, 20: 82.0, 25: None}
    rows = [
        sample(at=60_000 * minute, stamina_pct=level)
        for minute, level in levels.items()
    ]
    decline_df = workload.compute_stamina_decline(samples(*rows, sample("once")))
    expected = [
        ("g1", "11_Arlo", 3, 90.0, 82.0, -0.4),
        ("g1", "once", 1, 90.0, 90.0, None),
    ]
    assert_rows_equal(to_sorted_tuples(decline_df), expected)


def test_formation_includes_only_players_present_at_first_tick(samples):
    samples_df = samples(
        sample("a", x_coord=10.0, y_coord=5.0),
        sample("b", x_coord=10.0, y_coord=45.0),
        sample("c", x_coord=4.0, y_coord=25.0, position="QB"),
        sample("a", at=200, x_coord=99.0),
        cornerback_sample("too_late", 12.0, at=200),
    )
    expected = ("g1", "play_1", "AAA", KICKOFF_MS, 3, 8.0, 25.0, 6.0, 40.0, "QB,WR,WR")
    assert to_sorted_tuples(field.summarize_formations(samples_df)) == [expected]


def test_separation_is_attributed_to_team_as_of_event_time(spark, samples):
    schema = ", ".join(f"{name} string" for name in PLAYERS.columns)
    player = {"player_sk": "11_Arlo", "full_name": "Ann Arlo", "team": "OLD"}
    trade = {
        **player,
        "team": "NEW",
        "update_id": 1,
        "changed_at": from_epoch_ms(KICKOFF_MS + 1000),
    }
    history_df = player_versions.build_version_history(
        PLAYERS.build(make_df(spark, [player], schema)),
        make_df(spark, [trade], f"update_id bigint, changed_at timestamp, {schema}"),
    )
    yards = {0: 2.0, 1000: 4.0, 2000: 8.0}
    rows = [
        row
        for at in yards
        for row in (sample(at=at), cornerback_sample("cb", yards[at], at=at))
    ]
    plays_df = make_df(spark, [(md5("g1||play_1"),)], "play_sk string")
    facts_df = separation.separation_facts(samples(*rows))
    report_df = matchups.aggregate_by_historical_team(facts_df, history_df, plays_df)
    assert to_sorted_tuples(report_df, "team", "mean_separation") == [
        ("NEW", 6.0),
        ("OLD", 2.0),
    ]


def test_completeness_counts_complete_and_uncovered_ticks(samples):
    receiver_rows = [sample(at=at) for at in (0, 200, 400, 600)]
    defender_rows = [
        cornerback_sample("cb", 1.0),
        cornerback_sample("cb", None, at=200),
    ]
    completeness_df = signal.compute_frame_completeness(
        samples(*receiver_rows, *defender_rows)
    )
    assert to_sorted_tuples(completeness_df) == [("g1", "play_1", 6, 2, 4, 1, 3, 0.75)]


def test_resampling_interpolates_gaps_up_to_one_second_and_never_extrapolates(samples):
    x_by_time = {100: 1.0, 500: 5.0, 600: 9.0, 1601: 0.0, 1700: 0.0}
    track_df = signal.resample(
        samples(*(sample(at=at, x_coord=x) for at, x in x_by_time.items()))
    )
    actual_df = track_df.selectExpr(
        f"grid_ms - {KICKOFF_MS}", "x_coord", "interpolated"
    )
    assert to_sorted_tuples(actual_df) == [
        (200, 2.0, True),
        (400, 4.0, True),
        (600, 9.0, False),
    ]
