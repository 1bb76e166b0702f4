"""Tests for queries with no SQL equivalent, using brute force, round trips and held-out accuracy."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    query_duckdb,
    assert_rows_subset,
    assert_rows_equal,
    md5,
    parametrize_queries,
    select_columns,
    run_reference_sql,
)
from yardlake.ml.features import FEATURES
from yardlake.ml.scouting import SHAPE_COLUMNS
from yardlake.plans.dimensions import PLAYERS
from yardlake.schema import PLAY_KEY, SAMPLE_KEY, TELEMETRY_TYPES, TRACK_KEY

ALL_ARCHIVES = ("medium", "awkward", "empty")
NON_EMPTY_ARCHIVES = ("medium", "awkward")


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def play_of(row):
    return row["game_id"], row["play_id"]


def read_play_labels(folder):
    return {play_of(row): row for row in query_duckdb(folder, "FROM play_labels")}


def read_valid_plays(folder):
    plays = run_reference_sql(folder, "play_motion_features")
    return [
        row
        for row in plays
        if None not in play_of(row) and row["play_id"][:6] != "huddle"
    ]


def labelled_play_keys(folder):
    return set(map(play_of, run_reference_sql(folder, "play_motion_features"))) & set(
        read_play_labels(folder)
    )


def is_held_out(play):
    return md5("||".join(play))[0] in "0123"


def reference_roc_auc(scores, folder, column):
    labels = {play: row["won"] for play, row in read_play_labels(folder).items()}
    positives, negatives = (
        [row[column] for row in scores if labels.get(play_of(row)) == label]
        for label in (1, 0)
    )
    return fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)


def assert_tiers_match_scores(scores):
    for row in scores:
        percent = row["ml_win_probability_pct"]
        tiers = ["Baja Confianza", "50/50 Incertidumbre", "Alta Confianza"]
        assert 0 <= percent <= 100 and percent == round(percent, 2)
        assert row["estrategia"] == tiers[(percent >= 40) + (percent >= 65)]


@parametrize_queries("bronze_landed_ingest", *ALL_ARCHIVES)
def test_landed_bronze_preserves_all_lines_and_rescued_data(result, folder):
    typed_rows = [
        {name: row[name] for name in row if name != "_rescued_data"} for row in result
    ]
    assert_rows_equal(typed_rows, run_reference_sql(folder, "landed_bronze"))
    malformed = [
        row
        for row in run_reference_sql(folder, "landed_documents")
        if row["doc"] is None
    ]
    rescued = select_columns(
        [row for row in result if row["malformed"]], "_rescued_data"
    )
    assert_rows_equal(rescued, select_columns(malformed, "line"))
    for row in result:
        if row["rescued_fields"] is not None:
            assert (
                ",".join(sorted(json.loads(row["_rescued_data"])))
                == row["rescued_fields"]
            )
        elif not row["malformed"]:
            assert row["_rescued_data"] is None


@parametrize_queries("landed_schema_evolution", *ALL_ARCHIVES)
def test_schema_evolution_accounts_for_every_value(result, folder):
    non_null_counts = Counter(
        row["field_name"]
        for row in run_reference_sql(folder, "landed_members")
        if row["type"] != "NULL"
    )
    invalid_column_names = {"", "Game_Id"}
    assert {row["field_name"] for row in result} == {*non_null_counts, *TELEMETRY_TYPES}
    for row in result:
        assert (
            row["filled_rows"] + row["rescued_rows"]
            == non_null_counts[row["field_name"]]
        )
        assert (row["data_type"] is None) == (row["field_name"] in invalid_column_names)
        assert row["added"] == (
            row["field_name"] not in {*TELEMETRY_TYPES, *invalid_column_names}
        )


@parametrize_queries("broker_live_subscription", *ALL_ARCHIVES)
def test_subscription_accounts_for_every_offset(result, folder):
    reference_sql = """SELECT topic, "partition", count(*) AS messages,
        min("offset") AS first_offset, max("offset") AS last_offset,
        last_offset - first_offset + 1 - messages AS lost_messages
        FROM telemetry_topic GROUP BY 1, 2"""
    assert_rows_equal(result, query_duckdb(folder, reference_sql))


@parametrize_queries("stream_silver_tracking", *ALL_ARCHIVES)
def test_streaming_silver_keeps_one_accepted_record_per_sample_key(result, folder):
    accepted = run_reference_sql(folder, "timely_copies")
    assert sorted(select_columns(result, *SAMPLE_KEY)) == sorted(
        set(select_columns(accepted, *SAMPLE_KEY))
    )
    assert_rows_subset(result, accepted)


@parametrize_queries("silver_compact_by_player", *ALL_ARCHIVES)
def test_compaction_preserves_rows_and_colocates_them_by_player(result, folder):
    expected = []
    for key, rows in group_rows(
        run_reference_sql(folder, "silver_tracking"), "game_id", "player_id"
    ).items():
        times = [row["event_ms"] for row in rows if row["event_ms"] is not None]
        expected.append(
            (*key, len(rows), min(times, default=None), max(times, default=None), 1)
        )
    columns = ("game_id", "player_id", "samples", "first_ms", "last_ms", "files_after")
    assert_rows_equal(select_columns(result, *columns), expected)
    assert max((row["files_before"] for row in result), default=2) > 1


@parametrize_queries("silver_cluster_player_time", *ALL_ARCHIVES)
def test_clustering_preserves_row_count(result, folder):
    assert sum(row["samples"] for row in result) == len(
        run_reference_sql(folder, "silver_tracking")
    )


@parametrize_queries("silver_cluster_player_time", "medium")
@pytest.mark.parametrize(
    ("column", "bound"), [("player_id", "player_id"), ("event_ms", "ms")]
)
def test_lookup_on_either_clustered_column_skips_most_files(
    result, folder, column, bound
):
    file_ranges = [
        bounds
        for bounds in select_columns(result, f"first_{bound}", f"last_{bound}")
        if None not in bounds
    ]
    values = {row[column] for row in run_reference_sql(folder, "samples")}
    assert (
        fmean(low <= value <= high for value in values for low, high in file_ranges)
        < 0.4
    )


@parametrize_queries("player_table_compact", *ALL_ARCHIVES)
def test_player_table_compaction_preserves_rows_in_one_file(result, folder):
    expected = query_duckdb(folder, "SELECT nullif(COLUMNS(*), '') FROM player_csv")
    assert_rows_equal(
        select_columns(result, *PLAYERS.columns),
        select_columns(expected, *PLAYERS.columns),
    )
    assert len({row["data_file"] for row in result}) <= 1


@parametrize_queries("silver_table_statistics", *ALL_ARCHIVES)
def test_table_statistics_report_row_count_and_size(result, folder):
    row_count = len(run_reference_sql(folder, "silver_tracking"))
    assert select_columns(result, "table_name", "row_count") == [
        ("silver_player_tracking", row_count)
    ]
    assert (result[0]["size_bytes"] > 0) == (row_count > 0)


@parametrize_queries("approx_tracking_counts", "large", "awkward", "empty")
def test_approx_distinct_counts_are_within_tolerance(result, folder):
    reference_sql = """SELECT game_id, count(*) AS row_count, count(DISTINCT player_id) AS players,
        count(DISTINCT (game_id, play_id)) AS plays,
        count(DISTINCT (game_id, play_id, player_id, timestamp)) AS samples
        FROM tracking_bronze WHERE (game_id || play_id || player_id || timestamp) IS NOT NULL
        GROUP BY ROLLUP (game_id)"""
    expected = {row["game_id"]: row for row in query_duckdb(folder, reference_sql)}
    assert len(result) == len(expected)
    for row in result:
        assert row["row_count"] == expected[row["game_id"]]["row_count"]
        for name in ("players", "plays", "samples"):
            assert row[name] == pytest.approx(
                expected[row["game_id"]][name], rel=0.05, abs=2
            )


@parametrize_queries("approx_speed_quantiles", *ALL_ARCHIVES)
def test_approx_quantiles_are_within_rank_error(result, folder):
    groups = group_rows(run_reference_sql(folder, "samples"), "position", "play_status")
    assert len(result) == 2 * len(groups)
    for row in result:
        values = sorted(
            sample[row["measure"]]
            for sample in groups[row["position"], row["play_status"]]
        )
        size = len(values)
        assert (row["samples"], row["min_value"], row["max_value"]) == (
            size,
            values[0],
            values[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


@parametrize_queries("adjusted_matchup_ratings", *ALL_ARCHIVES)
def test_matchup_ratings_match_python_reference(result, folder):
    matchup_key = ("offensive_player_sk", "defensive_player_sk", "play_sk")
    matchups = {"receiver": defaultdict(list), "defender": defaultdict(list)}
    means = []
    for (receiver, defender, _), facts in group_rows(
        run_reference_sql(folder, "listed_facts"), *matchup_key
    ).items():
        means.append(fmean(fact["separation_yards"] for fact in facts))
        matchups["receiver"][receiver].append((("defender", defender), means[-1]))
        matchups["defender"][defender].append((("receiver", receiver), means[-1]))
    global_mean = fmean(means or [0])
    effects = defaultdict(float)
    for role in ["receiver", "defender"] * 10:
        for player, observations in matchups[role].items():
            residual_sum = sum(
                yards - global_mean - effects[opponent]
                for opponent, yards in observations
            )
            effects[role, player] = residual_sum / (len(observations) + 5)
    expected = [
        (
            role,
            player,
            len(observations),
            fmean(yards for _, yards in observations),
            global_mean + effects[role, player],
        )
        for role in matchups
        for player, observations in matchups[role].items()
    ]
    assert_rows_equal([tuple(row.values()) for row in result], expected)


@parametrize_queries("similar_plays", *NON_EMPTY_ARCHIVES)
def test_similar_plays_are_exact_nearest_neighbours(result, folder):
    plays = read_valid_plays(folder)
    values = np.array(select_columns(plays, *FEATURES))
    non_constant_features = values[:, values.std(axis=0) > 1e-9]
    vectors = dict(
        zip(
            map(play_of, plays),
            non_constant_features / non_constant_features.std(axis=0),
        )
    )
    rows_by_play = group_rows(result, *PLAY_KEY)
    assert rows_by_play.keys() == vectors.keys()
    for play, rows in rows_by_play.items():
        distances = {
            other: math.dist(vectors[play], vectors[other])
            for other in vectors
            if other != play
        }
        rows.sort(key=lambda row: row["place"])
        neighbours = select_columns(rows, "similar_game_id", "similar_play_id")
        assert [row["place"] for row in rows] == [1, 2, 3, 4, 5] and len(
            set(neighbours)
        ) == 5
        assert [row["distance"] for row in rows] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [row["distance"] for row in rows] == pytest.approx(
            [distances[key] for key in neighbours]
        )


@parametrize_queries("receiver_route_clusters", *ALL_ARCHIVES)
def test_route_shapes_use_first_middle_and_last_samples(result, folder):
    receiver_samples = [
        row
        for row in sorted(
            run_reference_sql(folder, "samples"), key=lambda row: row["event_ms"]
        )
        if (row["position"], row["play_status"]) == ("WR", "ACTIVO")
        and None not in (row["x_coord"], row["y_coord"])
    ]
    expected = []
    for key, route in group_rows(receiver_samples, *TRACK_KEY).items():
        if len(route) >= 5:
            coords = np.array(select_columns(route, "x_coord", "y_coord"))
            displacements = abs(coords[[math.ceil(len(route) / 2) - 1, -1]] - coords[0])
            expected.append((*key, *displacements.flatten().tolist()))
    assert_rows_equal(select_columns(result, *TRACK_KEY, *SHAPE_COLUMNS), expected)


@parametrize_queries("receiver_route_clusters", "medium")
def test_route_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(result):
    shapes = np.array(select_columns(result, *SHAPE_COLUMNS))

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                shapes[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        return ((shapes[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(shapes, 6, replace=False)
        distances = ((shapes[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(50):
            distances = compute_squared_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    assignments = np.array([row["cluster"] for row in result])
    distances = compute_squared_distances(assignments)
    assert set(assignments) == set(range(6))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert distances[range(len(shapes)), assignments].sum() <= 1.5 * min(
        map(compute_kmeans_inertia, range(10))
    )


@parametrize_queries("play_win_scoring", *ALL_ARCHIVES)
def test_every_play_has_score_and_matching_tier(result, folder):
    assert_rows_equal(
        select_columns(result, *PLAY_KEY),
        select_columns(run_reference_sql(folder, "play_motion_features"), *PLAY_KEY),
    )
    assert_tiers_match_scores(result)


@parametrize_queries("play_win_scoring", "medium")
def test_win_scores_meet_auc_threshold(result, folder):
    assert reference_roc_auc(result, folder, "ml_win_probability_pct") >= 0.85


@parametrize_queries("play_win_holdout", *ALL_ARCHIVES)
def test_predictions_cover_exactly_the_held_out_plays(result, folder):
    assert sorted(map(play_of, result)) == sorted(
        filter(is_held_out, labelled_play_keys(folder))
    )
    assert all(row["predicted"] == (row["win_probability"] > 0.5) for row in result)


@parametrize_queries("play_win_holdout", "medium")
def test_win_model_meets_holdout_auc_threshold(result, folder):
    assert reference_roc_auc(result, folder, "win_probability") >= 0.72


@parametrize_queries("play_win_tier_calibration", "medium")
def test_top_tier_has_higher_win_rate_than_bottom_tier(result, folder):
    win_pct_by_tier = dict(select_columns(result, "estrategia", "actual_win_pct"))
    assert win_pct_by_tier["Alta Confianza"] > win_pct_by_tier["Baja Confianza"]
    assert sum(row["plays"] for row in result) == sum(
        map(is_held_out, labelled_play_keys(folder))
    )


@parametrize_queries("play_win_model_selection", *ALL_ARCHIVES)
def test_model_selection_chooses_depth_with_highest_auc(result, folder):
    play_count = len(labelled_play_keys(folder))
    assert select_columns(result, "max_depth", "plays") == [
        (3, play_count),
        (5, play_count),
        (8, play_count),
    ]
    best = max(
        result, key=lambda row: -1 if row["mean_auc"] is None else row["mean_auc"]
    )
    assert [row for row in result if row["chosen"]] == [best]


@parametrize_queries("play_win_model_selection", "medium")
def test_every_depth_meets_auc_threshold_without_test_fold_leakage(result):
    assert all(0.75 <= row["mean_auc"] <= 0.99 for row in result)


@parametrize_queries("play_win_feature_importance", *ALL_ARCHIVES)
def test_feature_importances_are_ranked_and_normalised(result, folder):
    play_count = len(labelled_play_keys(folder))
    ranked = sorted(result, key=lambda row: (-row["importance"], row["feature"]))
    assert {row["feature"] for row in result} == set(FEATURES)
    assert select_columns(ranked, "place", "plays") == [
        (rank, play_count) for rank in range(1, 7)
    ]
    assert sum(row["importance"] for row in result) == pytest.approx(
        1 if play_count else 0
    )


@parametrize_queries("play_type_prediction", *ALL_ARCHIVES)
def test_every_valid_play_is_assigned_a_type_seen_in_training(result, folder):
    types = {play: row["play_type"] for play, row in read_play_labels(folder).items()}
    plays = list(map(play_of, read_valid_plays(folder)))
    expected = [(*play, types.get(play), is_held_out(play)) for play in plays]
    assert_rows_equal(
        select_columns(result, *PLAY_KEY, "play_type", "held_out"), expected
    )
    training_types = {types.get(play) for play in plays if not is_held_out(play)} - {
        None
    }
    assert all(
        row["predicted_type"] in training_types and 0 <= row["confidence"] <= 1
        for row in result
    )


@parametrize_queries("play_type_prediction", "medium")
def test_play_type_model_meets_holdout_accuracy_threshold(result):
    holdout_rows = [row for row in result if row["held_out"] and row["play_type"]]
    assert (
        fmean(row["predicted_type"] == row["play_type"] for row in holdout_rows) >= 0.7
    )


@parametrize_queries("stream_play_scoring", "large", "awkward", "empty")
def test_every_live_play_is_scored_on_all_its_samples(result, folder):
    sample_counts = Counter(map(play_of, run_reference_sql(folder, "live_samples")))
    assert_rows_equal(
        select_columns(result, *PLAY_KEY, "samples"),
        [(*play, count) for play, count in sample_counts.items()],
    )
    assert_tiers_match_scores(result)


@parametrize_queries("stream_play_scoring", "large")
def test_model_trained_on_history_meets_auc_threshold_on_live_plays(result, folder):
    assert reference_roc_auc(result, folder, "ml_win_probability_pct") >= 0.75


@parametrize_queries("win_model_retraining", "large", "awkward", "empty")
def test_retraining_serves_model_with_lower_holdout_error(result, folder):
    historical_plays = set(
        map(
            play_of,
            query_duckdb(folder, "SELECT game_id, play_id FROM tracking_bronze"),
        )
    )
    labels = {play: row["won"] for play, row in read_play_labels(folder).items()}
    new_plays = (
        set(map(play_of, run_reference_sql(folder, "live_samples"))) - historical_plays
    )
    expected = [
        (*play, labels.get(play), play in labels and is_held_out(play))
        for play in new_plays
    ]
    assert_rows_equal(select_columns(result, *PLAY_KEY, "won", "held_out"), expected)
    squared_errors = {
        name: sum((row[name] - row["won"]) ** 2 for row in result if row["held_out"])
        for name in ("current_probability", "candidate_probability")
    }
    best_column = min(squared_errors, key=squared_errors.get)
    for row in result:
        assert (row["promoted"], row["served_probability"]) == (
            best_column[:9] == "candidate",
            row[best_column],
        )
    assert not result or all(
        reference_roc_auc(result, folder, name) >= 0.75 for name in squared_errors
    )


@parametrize_queries(["similar_plays", "play_win_tier_calibration"], "empty")
def test_empty_input_returns_no_rows(result):
    assert result == []
