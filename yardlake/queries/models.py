"""Feature engineering, model training, validation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlake.functions.keys import all_not_null
from yardlake.jobs import scoring
from yardlake.ml import features, labels, play_types, scouting, validation
from yardlake.plans import bronze, gold, silver
from yardlake.queries.inputs import PLAY_LABELS_TABLE, QueryInputs
from yardlake.schema import PLAY_KEY, RECEIVER
from yardlake.settings import Settings
from yardlake.storage.scratch import checkpoint
from yardlake.storage.warehouse import Warehouse


def play_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six speed and acceleration features per play from the stored trajectories."""
    warehouse = _build_trajectory_warehouse(QueryInputs(spark, data_dir))
    return features.from_trajectories(warehouse.read(gold.PLAY_TRAJECTORY))


def play_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled plays with their features and a deterministic train/test split."""
    inputs = QueryInputs(spark, data_dir)
    return labels.build_training_set(
        inputs.play_features(), inputs.table(PLAY_LABELS_TABLE)
    )


def play_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each play's win probability and confidence tier from the stored trajectories."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.score_plays(
        _build_trajectory_warehouse(inputs), inputs.table(PLAY_LABELS_TABLE)
    ).read()


def win_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion win model, trained on history, with a challenger that adds new live plays.

    Each live play gets the champion's and challenger's probabilities, plus that of the selected model.
    If ``warehouse`` is set, the model in that warehouse is the champion and may be replaced.
    """
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.of(spark, Settings.of(spark))
    messages_df = bronze.decode_records(inputs.records()).filter(
        all_not_null(*PLAY_KEY)
    )
    live_features_df = features.from_silver(silver.clean(checkpoint(messages_df)))
    new_features_df = live_features_df.join(
        inputs.history().select(*PLAY_KEY).distinct(), list(PLAY_KEY), "left_anti"
    )
    return scoring.run_champion_challenger(
        warehouse,
        inputs.play_features(),
        new_features_df,
        inputs.table(PLAY_LABELS_TABLE),
    )


def play_win_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win model's holdout predictions and record their accuracy and ROC AUC."""
    predictions_df = validation.predict_holdout(_labelled(spark, data_dir))
    scoring.record_model_metrics(Warehouse.scratch(spark), predictions_df)
    return predictions_df


def play_win_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates per confidence tier on the holdout set."""
    return validation.tier_calibration(
        validation.predict_holdout(_labelled(spark, data_dir))
    )


def play_win_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree depth of the random forest win model by three-fold cross-validation."""
    return validation.select_depth(_labelled(spark, data_dir))


def play_win_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the motion features by importance in the random forest win model."""
    return validation.feature_importance(_labelled(spark, data_dir))


def play_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between historical and live plays to indicate when to retrain."""
    inputs = QueryInputs(spark, data_dir)
    live_samples_df = silver.samples(
        checkpoint(bronze.decode_records(inputs.records()))
    )
    return validation.feature_drift(
        inputs.play_features(), features.from_silver(live_samples_df)
    )


def play_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each play's type from its motion features and return it with the analysts' label."""
    inputs = QueryInputs(spark, data_dir)
    return play_types.predict_types(
        inputs.play_features(), inputs.table(PLAY_LABELS_TABLE)
    )


def receiver_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group receiver routes into six clusters by shape."""
    return scouting.cluster_routes(
        silver.samples_at(QueryInputs(spark, data_dir).history(), [RECEIVER])
    )


def similar_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each play's five nearest neighbours by motion features across the full history."""
    return scouting.similar_plays(QueryInputs(spark, data_dir).play_features())


def _build_trajectory_warehouse(inputs: QueryInputs) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.table(gold.PLAY_TRAJECTORY).replace(
        gold.play_trajectories(inputs.silver())
    )
    return warehouse


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    return labels.with_outcomes(inputs.play_features(), inputs.table(PLAY_LABELS_TABLE))
