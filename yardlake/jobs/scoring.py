"""Jobs that train the win model on stored plays, score the plays and record model metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.ml import features, labels, validation, win
from yardlake.ml.forest import Forest
from yardlake.plans.gold import PLAY_TRAJECTORY
from yardlake.plans.silver import SILVER_TRACKING
from yardlake.schema import PLAY_KEY
from yardlake.session import create_literal_df
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import Table, TableSpec
from yardlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TRIALS = TableSpec(
    "play_win_model_trials", "gold", "How each candidate win model has fared."
)

_TRIAL_COLUMN_TYPES = {
    "candidate_folder": "string",
    "current_plays": "bigint",
    "candidate_plays": "bigint",
    "held_out_plays": "bigint",
    "current_error": "double",
    "candidate_error": "double",
    "promoted": "boolean",
}


def score_plays(warehouse: Warehouse, outcomes: DataFrame | None = None) -> Table:
    """Score every row of the trajectory table, training a model first if none is stored."""
    plays_df = checkpoint(features.from_trajectories(warehouse.read(PLAY_TRAJECTORY)))
    model = win.load_or_train_model(warehouse, plays_df, outcomes)
    return warehouse.table(win.WIN_SCORES).replace(win.score(model, plays_df))


def retrain(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Train a model on all labeled plays, then save it and promote it for scoring.

    Features come from the flat silver table, so there is no limit on play length.
    """
    model = win.train(features.from_silver(warehouse.read(SILVER_TRACKING)), outcomes)
    if model is None:
        raise ValueError("none of the stored plays has a verdict to learn from")
    win.promote_model(warehouse, win.save_model(warehouse, model))


def run_champion_challenger(
    warehouse: Warehouse, history: DataFrame, live: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Train a candidate on historical and live play features, and promote it only if it is better.

    Models are compared by mean squared error on the held-out ``live`` plays, and the decision is
    appended to ``MODEL_TRIALS``. Returns the live plays scored by the current model, the candidate
    and the model served after the decision.
    """
    history = checkpoint(history.select(*PLAY_KEY, *features.FEATURES))
    live = checkpoint(
        live.join(
            outcomes.select(*PLAY_KEY, "won").distinct(), list(PLAY_KEY), "left"
        ).withColumn("held_out", F.col("won").isNotNull() & labels.held_out())
    )
    train_df = history.unionByName(live.filter("NOT held_out").select(*history.columns))
    # A model trained on proxy labels is not saved, so it cannot be loaded.
    fallback = win.load_or_train_model(warehouse, history, outcomes)
    current = win.load(warehouse) or fallback
    candidate = win.train(train_df, outcomes)
    candidate_dir = win.save_model(warehouse, candidate) if candidate else None

    scored_df = win.with_win_probability(current, live, "current_probability")
    scored_df = checkpoint(
        win.with_win_probability(
            candidate or current, scored_df, "candidate_probability"
        )
    )
    errors = [
        F.expr(f"avg(pow({name}_probability - won, 2))")
        for name in ("current", "candidate")
    ]
    n_held_out, current_mse, candidate_mse = (
        scored_df.filter("held_out").agg(F.count("*"), *errors).first()
    )
    promoted = bool(n_held_out) and candidate_mse < current_mse
    if promoted:
        win.promote_model(warehouse, candidate_dir)
    train_counts = (
        labels.with_outcomes(df, outcomes).count() for df in (history, train_df)
    )
    trial = (
        candidate_dir,
        *train_counts,
        n_held_out,
        current_mse,
        candidate_mse,
        promoted,
    )
    _record_trial(
        warehouse, create_literal_df(warehouse.spark, [trial], _TRIAL_COLUMN_TYPES)
    )

    decision_df = scored_df.withColumn("promoted", F.lit(promoted))
    served_df = win.with_win_probability(
        win.load(warehouse) or fallback, decision_df, "served_probability"
    )
    return served_df.drop(*features.FEATURES, "samples")


def load_stored_model(warehouse: Warehouse) -> Forest:
    model = win.load(warehouse)
    if model is None:
        raise FileNotFoundError(f"{warehouse.root} holds no win model: train one first")
    return model


def record_model_metrics(warehouse: Warehouse, predictions: DataFrame) -> Table:
    """Store and log the accuracy and ROC AUC of hold-out predictions."""
    table = warehouse.table(validation.HOLDOUT_QUALITY).replace(
        validation.evaluate_predictions(predictions)
    )
    log.info("hold-out quality of the win model: %s", table.read().first().asDict())
    return table


def _record_trial(warehouse: Warehouse, trial: DataFrame) -> None:
    table = warehouse.table(MODEL_TRIALS)
    trial = trial.withColumn("decided_at", F.now())
    table.replace(table.read().unionByName(trial) if table.exists() else trial)
