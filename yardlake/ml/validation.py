"""Win model evaluation: holdout metrics, cross-validation, feature importance and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.ml import forest, labels, win
from yardlake.ml.features import FEATURES
from yardlake.operators.joins import union_all
from yardlake.schema import PLAY_KEY
from yardlake.session import concurrently, create_literal_df
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import TableSpec

HOLDOUT_QUALITY = TableSpec(
    "play_win_holdout_quality",
    "gold",
    "The win model's accuracy and ROC area on held-out plays.",
)

CANDIDATE_DEPTHS = (3, 5, 8)
NUM_FOLDS = 3
_STDDEV_TOLERANCE = 1e-9


def predict_holdout(labelled: DataFrame) -> DataFrame:
    """Score the held-out plays with a forest trained on the remaining plays."""
    labelled = _materialize(labelled)
    is_test = labels.held_out()
    return _predict(forest.fit(labelled.filter(~is_test)), labelled.filter(is_test))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``plays``, the ``accuracy`` and the ROC AUC."""
    return predictions.agg(
        F.count("*").alias("plays"),
        F.expr("avg(double(predicted = won)) AS accuracy"),
        F.lit(area_under_roc(predictions)).cast("double").alias("auc"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact, unbinned ROC AUC, or None if there are no scores or only one class."""
    scored = predictions.filter(F.col("win_probability").isNotNull())
    if not scored.agg(F.min("won") < F.max("won")).first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="win_probability", labelCol="won"
    )
    return evaluator.setNumBins(0).evaluate(scored)


def tier_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual win rates for each confidence tier."""
    percent = F.round(100 * F.col("win_probability"), 2)
    return (
        predictions.filter(percent.isNotNull())
        .groupBy(win.assign_tier(percent).alias(win.TIER_COLUMN))
        .agg(
            F.count("*").alias("plays"),
            F.avg(percent).alias("promised_win_pct"),
            (100 * F.avg("won")).alias("actual_win_pct"),
        )
    )


def select_depth(
    labelled: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return each depth's cross-validated ROC AUC and flag the best; ties go to the smaller depth.

    Folds that lack a class are skipped, whereas MLlib's ``CrossValidator`` fails on them.
    """
    spark = labelled.sparkSession
    labelled = _materialize(labelled.withColumn("fold", labels.assign_fold(num_folds)))

    def evaluate_trial(trial: tuple[int, int]) -> float | None:
        depth, test_fold = trial
        is_test = F.col("fold") == test_fold
        model = forest.fit(labelled.filter(~is_test), depth=depth)
        return area_under_roc(_predict(model, labelled.filter(is_test)))

    trials = list(product(sorted(depths), range(num_folds)))
    aucs_by_depth: dict[int, list[float]] = {}
    for (depth, _), auc in zip(trials, concurrently(spark, evaluate_trial, trials)):
        if auc is not None:
            aucs_by_depth.setdefault(depth, []).append(auc)
    mean_aucs = {depth: fmean(aucs) for depth, aucs in aucs_by_depth.items()}
    best_depth = max(mean_aucs, key=mean_aucs.get, default=min(depths))
    play_count = labelled.count()
    return create_literal_df(
        spark,
        [
            (depth, play_count, mean_aucs.get(depth), depth == best_depth)
            for depth in depths
        ],
        {
            "max_depth": "int",
            "plays": "bigint",
            "mean_auc": "double",
            "chosen": "boolean",
        },
    )


def feature_importance(labelled: DataFrame) -> DataFrame:
    """Rank features by their share of the forest's decrease in Gini impurity, largest first."""
    labelled = _materialize(labelled)
    model = forest.fit(labelled)
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(FEATURES)
    )
    ranking = sorted(
        zip(FEATURES, importances), key=lambda entry: (-entry[1], entry[0])
    )
    play_count = labelled.count()
    return create_literal_df(
        labelled.sparkSession,
        [
            (name, play_count, importance, rank)
            for rank, (name, importance) in enumerate(ranking, 1)
        ],
        {
            "feature": "string",
            "plays": "bigint",
            "importance": "double",
            "place": "int",
        },
    )


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Measure each feature's drift between the historical training plays and live plays.

    ``shift`` is the change in mean in historical standard deviations, or null if the feature was
    historically constant.
    """
    feeds = {"history": history, "live": live}
    plays = union_all(
        labels.filter_identified_plays(df).withColumn("feed", F.lit(name))
        for name, df in feeds.items()
    )
    statistics = {"plays": F.count, "mean": F.avg, "stddev": F.stddev_pop}
    shift = F.expr("(live_mean - history_mean) / history_stddev")
    return (
        plays.unpivot("feed", list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            *(
                statistic(F.when(F.col("feed") == feed, F.col("value"))).alias(
                    f"{feed}_{name}"
                )
                for feed in feeds
                for name, statistic in statistics.items()
            )
        )
        .withColumn("shift", F.when(F.col("history_stddev") > _STDDEV_TOLERANCE, shift))
    )


def _materialize(labelled: DataFrame) -> DataFrame:
    """Rebalance and checkpoint, avoiding small partitions as each task deserialises the forest."""
    return checkpoint(labelled.hint("rebalance"))


def _predict(model: forest.Forest | None, labelled: DataFrame) -> DataFrame:
    probability = F.get("probabilities", 1)
    predictions = forest.with_probabilities(model, labelled).select(
        *PLAY_KEY,
        F.col("label").alias("won"),
        probability.alias("win_probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )
    return checkpoint(predictions)
