"""The win model: predicts the probability that the offence wins a play from its motion features."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.ml import forest, labels
from yardlake.schema import PLAY_KEY
from yardlake.storage.files import Folder
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import TableSpec
from yardlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

WIN_SCORES = TableSpec(
    "play_win_scores", "gold", "Each play's win probability and its tier."
)

PERCENT_COLUMN = "ml_win_probability_pct"
TIER_COLUMN = "estrategia"

# Confidence tier labels as shown in reports, mapped to their minimum win percentage.
TIER_THRESHOLDS = {"Alta Confianza": 65.0, "50/50 Incertidumbre": 40.0}
LOWEST_TIER = "Baja Confianza"

_DEFAULT_WIN_PROBABILITY = 0.5


def train(features: DataFrame, verdicts: DataFrame) -> forest.Forest | None:
    """Fit a forest on all labelled plays. Return None if there are none."""
    return _fit(labels.with_outcomes(features, verdicts))


def load(warehouse: Warehouse) -> forest.Forest | None:
    """Load the active model, or return None if no model has been promoted."""
    registry = _model_folder(warehouse)
    manifests = registry.names("*.json")
    if not manifests:
        return None
    return forest.Forest.load(
        f"{registry.path}/{registry.read_json(manifests[-1])['folder']}"
    )


def save_model(warehouse: Warehouse, model: forest.Forest) -> str:
    """Save the model as a new version and return its folder name."""
    folder = uuid4().hex
    model.save(f"{_model_folder(warehouse).path}/{folder}")
    return folder


def promote_model(warehouse: Warehouse, folder: str) -> None:
    """Make a saved model the active one. Earlier versions are retained for rollback."""
    registry = _model_folder(warehouse)
    registry.publish_json(
        f"{len(registry.names('*.json')) + 1:06d}.json", {"folder": folder}
    )


def load_or_train_model(
    warehouse: Warehouse, features: DataFrame, verdicts: DataFrame | None
) -> forest.Forest | None:
    """Load the active model, or train, save and promote one if the warehouse has none.

    If no play has a verdict yet, train on placeholder labels. That model is never saved, so it is
    replaced as soon as real verdicts arrive.
    """
    model = load(warehouse)
    if model is not None:
        return model
    model = None if verdicts is None else train(features, verdicts)
    if model is not None:
        promote_model(warehouse, save_model(warehouse, model))
        return model
    log.warning(
        "no play has a verdict: training on random labels, so scores mean nothing"
    )
    return _fit(labels.with_placeholder_labels(features))


def with_win_probability(
    model: forest.Forest | None, features: DataFrame, output_column: str
) -> DataFrame:
    """Add each play's win probability from 0 to 1, defaulting to 0.5 if there is no model."""
    probability = F.coalesce(F.get("probabilities", 1), F.lit(_DEFAULT_WIN_PROBABILITY))
    return forest.with_probabilities(model, features).select(
        *features.columns, probability.alias(output_column)
    )


def score(
    model: forest.Forest | None, features: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each play's win probability as a percentage, with its confidence tier."""
    return (
        with_win_probability(model, features, "chance")
        .select(
            *PLAY_KEY,
            *extra_columns,
            F.round(100 * F.col("chance"), 2).alias(PERCENT_COLUMN),
        )
        .withColumn(TIER_COLUMN, assign_tier(F.col(PERCENT_COLUMN)))
    )


def assign_tier(percent: Column) -> Column:
    tier_exprs = (
        F.when(percent >= threshold, name)
        for name, threshold in TIER_THRESHOLDS.items()
    )
    return F.coalesce(*tier_exprs, F.lit(LOWEST_TIER))


def preview(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` plays by win probability."""
    return scores.orderBy(F.desc(PERCENT_COLUMN), *PLAY_KEY).limit(limit)


def _fit(labelled: DataFrame) -> forest.Forest | None:
    return forest.fit(labels.ensure_both_classes(checkpoint(labelled)))


def _model_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, warehouse.path("models", "play_win"))
