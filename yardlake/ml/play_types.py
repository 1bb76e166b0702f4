"""Classify plays as runs, short passes or deep passes from player motion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.ml import forest, labels
from yardlake.schema import PLAY_KEY
from yardlake.storage.scratch import checkpoint

_TYPES_PER_FOREST = 30


def predict_types(
    features: DataFrame, verdicts: DataFrame, max_types: int | None = None
) -> DataFrame:
    """Predict each play's most likely type, training on labelled plays outside the holdout set.

    Types are free text, and any can be predicted by a cascade of forests. Each forest learns the
    most frequent remaining types plus an "other" class, whose probability the next forest splits.
    The cascade stops once the remaining probability cannot change any prediction. If ``max_types``
    is set, only that many of the most frequent types are candidates.
    """
    plays = checkpoint(
        labels.filter_identified_plays(features)
        .join(
            verdicts.select(*PLAY_KEY, "play_type").distinct(), list(PLAY_KEY), "left"
        )
        .withColumn("held_out", labels.held_out())
    )
    training = plays.filter("play_type IS NOT NULL AND NOT held_out")
    predictions = plays.selectExpr(
        "*",
        "string(NULL) AS predicted_type",
        "double(NULL) AS confidence",
        "1D AS rest",
    )
    top_k = max_types or _TYPES_PER_FOREST
    while True:
        type_counts = (
            training.groupBy("play_type").count().orderBy(F.desc("count"), "play_type")
        )
        top_types = [row.play_type for row in type_counts.limit(top_k + 1).collect()]
        predictions = _update_best_type(
            predictions, training, top_types[:top_k], classes=len(top_types)
        )
        if max_types or len(top_types) <= top_k:
            break
        if (
            (predictions := checkpoint(predictions))
            .filter("rest > confidence")
            .isEmpty()
        ):
            break
        training = checkpoint(
            training.filter(~F.col("play_type").isin(top_types[:top_k]))
        )
    return predictions.select(
        *PLAY_KEY, "play_type", "held_out", "predicted_type", "confidence"
    )


def _update_best_type(
    predictions: DataFrame, training: DataFrame, type_names: list[str], classes: int
) -> DataFrame:
    """Split the remaining probability ``rest`` over ``type_names``; keep each play's best type."""
    types = F.lit(type_names).cast("array<string>")
    position = F.array_position(types, F.col("play_type"))
    label = F.when(position > 0, position - 1).otherwise(len(type_names))
    model = forest.fit(
        training.withColumn("label", label.cast("double")), classes=classes
    )

    max_probability = F.array_max(F.slice("probabilities", 1, len(type_names)))
    candidate_type = F.get(
        types, (F.array_position("probabilities", max_probability) - 1).cast("int")
    )
    candidate_probability = F.col("rest") * max_probability
    retained_type = F.when(
        F.col("confidence") >= candidate_probability, F.col("predicted_type")
    )
    updates = {
        "predicted_type": retained_type.otherwise(candidate_type),
        "confidence": F.greatest("confidence", candidate_probability),
        "rest": F.col("rest") * F.get("probabilities", len(type_names)),
    }
    return (
        forest.with_probabilities(model, predictions)
        .withColumns(updates)
        .drop("probabilities")
    )
