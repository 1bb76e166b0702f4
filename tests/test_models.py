from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import bronze, make_df, sample
from tests.support import assert_rows_equal, to_sorted_tuples
from yardlake.jobs import scoring
from yardlake.ml import features, labels, play_types, scouting, validation, win
from yardlake.ml.features import FEATURES
from yardlake.plans import gold, silver
from yardlake.queries.inputs import QueryInputs
from yardlake.schema import PLAY_KEY


@pytest.fixture
def plays(spark):
    return spark.range(60).selectExpr(
        "'g1' AS game_id",
        "concat('play_', id) AS play_id",
        *(
            f"double(id % {61 - 9 * index}) AS {name}"
            for index, name in enumerate(FEATURES)
        ),
    )


def make_labels(plays, win_condition="mean_vel >= 30"):
    return plays.selectExpr(*PLAY_KEY, f"int({win_condition}) AS won")


def test_flat_and_nested_features_match(spark, archives):
    tracking = QueryInputs(spark, archives["awkward"]).silver()
    nested = features.from_trajectories(gold.play_trajectories(tracking))
    assert_rows_equal(features.from_silver(tracking).drop("samples"), nested)


def test_tier_lower_bounds_are_inclusive(spark):
    tiers = {
        None: "Baja Confianza",
        39.99: "Baja Confianza",
        40.0: "50/50 Incertidumbre",
        64.99: "50/50 Incertidumbre",
        65.0: "Alta Confianza",
    }
    scores = make_df(spark, [(percent,) for percent in tiers], "p double")
    assert (
        dict(to_sorted_tuples(scores.withColumn("tier", win.assign_tier(F.col("p")))))
        == tiers
    )


def test_single_class_data_gets_both_labels_in_train_split_only(plays):
    dataset = labels.build_training_set(plays, make_labels(plays, "true"))
    labels_per_play = dataset.groupBy("split", "play_id").agg(
        F.sort_array(F.collect_list("label")).alias("l")
    )
    assert to_sorted_tuples(labels_per_play.select("split", "l").distinct()) == [
        ("test", [1]),
        ("train", [0, 1]),
    ]


def test_model_trained_on_one_labelled_play_scores_all_plays(plays):
    model = win.train(plays, make_labels(plays).filter("play_id = 'play_1'"))
    assert (
        win.score(model, plays)
        .filter(F.col(win.PERCENT_COLUMN).between(0, 100))
        .count()
        == 60
    )


def test_fallback_labels_give_deterministic_scores_without_saving_model(
    warehouse, plays
):
    first = win.load_or_train_model(warehouse, plays, None)
    second = win.load_or_train_model(
        warehouse, plays.repartition(7), make_labels(plays).limit(0)
    )
    assert to_sorted_tuples(win.score(first, plays)) == to_sorted_tuples(
        win.score(second, plays)
    )
    assert first is not None and win.load(warehouse) is None


def test_saved_model_is_reused_without_retraining(warehouse, plays):
    trained = win.load_or_train_model(warehouse, plays, make_labels(plays))
    loaded = win.load_or_train_model(
        warehouse, plays, make_labels(plays, "mean_vel < 30")
    )
    scores = win.score(loaded, plays, "mean_vel")
    assert to_sorted_tuples(scores) == to_sorted_tuples(
        win.score(trained, plays, "mean_vel")
    )
    assert [
        speed >= 30 for (speed,) in to_sorted_tuples(win.preview(scores), "mean_vel")
    ] == [True] * 10


def test_held_out_labels_do_not_leak_into_training(plays):
    labelled = labels.with_outcomes(plays, make_labels(plays))
    flipped_label = F.when(labels.held_out(), 1 - F.col("label")).otherwise(
        F.col("label")
    )
    baseline_predictions, flipped_predictions = (
        validation.predict_holdout(df)
        for df in (labelled, labelled.withColumn("label", flipped_label))
    )
    assert to_sorted_tuples(baseline_predictions.drop("won")) == to_sorted_tuples(
        flipped_predictions.drop("won")
    )


def test_evaluation_gives_tied_scores_half_credit_in_auc(spark):
    values = [(1, 0.9, 1), (1, 0.4, 0), (0, 0.4, 0), (0, 0.1, 0)]
    predictions = make_df(
        spark, values, "won int, win_probability double, predicted int"
    )
    assert_rows_equal(
        to_sorted_tuples(validation.evaluate_predictions(predictions)),
        [(4, 0.75, 0.875)],
    )
    assert to_sorted_tuples(
        validation.evaluate_predictions(predictions.filter("won = 1"))
    ) == [(2, 0.5, None)]


def test_roc_auc_is_exact_on_large_input(spark):
    rng = np.random.default_rng(0)
    probabilities = rng.random(20_000)
    won = rng.random(20_000) < probabilities
    expected = (
        np.sort(probabilities[~won]).searchsorted(probabilities[won]).mean()
        / (~won).sum()
    )
    values = list(zip(won.astype(int).tolist(), probabilities.tolist()))
    auc = validation.area_under_roc(
        make_df(spark, values, "won int, win_probability double")
    )
    assert auc == pytest.approx(expected, abs=1e-12)


def test_predictive_feature_ranks_first_and_constant_feature_has_zero_importance(plays):
    features_df = plays.withColumn("min_acc", F.lit(1.0))
    labelled = labels.with_outcomes(
        features_df, make_labels(features_df, "max_acc > 11")
    )
    ranking = validation.feature_importance(labelled)
    assert to_sorted_tuples(ranking.filter("place = 1"), "feature") == [("max_acc",)]
    assert to_sorted_tuples(
        ranking.filter("feature = 'min_acc'"), "importance", "place"
    ) == [(0.0, 6)]


def test_rare_labels_beyond_max_types_are_never_predicted(plays):
    play_type_sql = "CASE WHEN mean_vel < 15 THEN 'run' WHEN mean_vel < 30 THEN 'pass' ELSE play_id END"
    labels_df = plays.selectExpr(*PLAY_KEY, f"{play_type_sql} AS play_type")
    predictions = play_types.predict_types(plays, labels_df, max_types=2)
    assert set(to_sorted_tuples(predictions, "predicted_type")) == {("run",), ("pass",)}
    assert predictions.filter("predicted_type = play_type").count() >= 28


def test_rarest_of_many_play_types_is_predicted_when_separable(spark):
    plays = spark.range(1300).selectExpr(
        "'g1' AS game_id",
        "concat('play_', id) AS play_id",
        "if(id < 20, 'trick', concat('type_', id % 32)) AS play_type",
        *(f"double(id < 20) AS {name}" for name in FEATURES),
    )
    predictions = play_types.predict_types(plays.drop("play_type"), plays)
    trick_plays = predictions.filter("'trick' IN (play_type, predicted_type)")
    assert (
        to_sorted_tuples(trick_plays, "play_type", "predicted_type")
        == [("trick", "trick")] * 20
    )


@pytest.mark.parametrize("routes", [1, 3])
def test_clustering_handles_fewer_routes_than_clusters(spark, routes):
    ticks = [(n, tick) for n in range(routes) for tick in range(5)]
    samples = [
        sample(f"wr_{n}", 200 * tick, x_coord=1.0 * n * tick) for n, tick in ticks
    ]
    clusters = scouting.cluster_routes(silver.samples(bronze(spark, *samples)))
    assert to_sorted_tuples(clusters, "end_depth") == [
        (4.0 * n,) for n in range(routes)
    ]


def test_challenger_is_promoted_only_if_better_on_held_out_plays(warehouse, plays):
    history = plays.filter("mean_vel < 3").withColumn("game_id", F.lit("old"))
    live = plays
    labels_df = make_labels(history.union(live))
    for promoted, served_column in [
        (True, "candidate_probability"),
        (False, "current_probability"),
    ]:
        trial = scoring.run_champion_challenger(warehouse, history, live, labels_df)
        assert set(to_sorted_tuples(trial, "promoted")) == {(promoted,)}
        assert to_sorted_tuples(
            trial, "play_id", "served_probability"
        ) == to_sorted_tuples(trial, "play_id", served_column)
    assert to_sorted_tuples(warehouse.read(scoring.MODEL_TRIALS), "promoted") == [
        (False,),
        (True,),
    ]
