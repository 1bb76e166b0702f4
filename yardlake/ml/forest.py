"""Reproducible random forests trained on the motion features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.ml.features import FEATURES
from yardlake.ml.labels import SEED
from yardlake.schema import PLAY_KEY
from yardlake.session import bind_to_session
from yardlake.storage.scratch import checkpoint

Forest = RandomForestClassificationModel

NUM_TREES = 100
MAX_DEPTH = 5

_ROWS_PER_TASK = 100_000
_MIN_TASKS = 4
# Floating-point means depend on summation order; rounding to this precision keeps them stable.
_FEATURE_DECIMALS = 9


def sort_deterministically(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``key``, then checkpoint, since MLlib samples by row position."""
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    return checkpoint(df.repartition(num_partitions, *key).sortWithinPartitions(*key))


def fit(training: DataFrame, classes: int = 2, depth: int = MAX_DEPTH) -> Forest | None:
    """Fit a forest to predict ``label`` (0 to ``classes - 1``). Return None for empty input."""
    row_count = training.count()
    if not row_count:
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(classes, 2)}}
    ordered = sort_deterministically(
        _with_feature_vector(training), [*PLAY_KEY, "label"], row_count
    )
    estimator = RandomForestClassifier(numTrees=NUM_TREES, maxDepth=depth, seed=SEED)
    # The training session is serialised with the model when it is sent to executors. In Spark 4.1
    # this fails if the session has ever used an Observation, so train in a new session.
    training_session = training.sparkSession.newSession()
    return estimator.fit(
        bind_to_session(training_session, ordered).withMetadata("label", label_metadata)
    )


def with_probabilities(model: Forest | None, plays: DataFrame) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class; null without a model."""
    if model is None:
        return plays.withColumn("probabilities", F.lit(None).cast("array<double>"))
    scored = model.transform(_with_feature_vector(plays))
    return scored.select(
        *plays.columns, vector_to_array("probability").alias("probabilities")
    )


def _with_feature_vector(plays: DataFrame) -> DataFrame:
    rounded_features = F.array(*(F.round(name, _FEATURE_DECIMALS) for name in FEATURES))
    return plays.withColumn("features", array_to_vector(rounded_features))
