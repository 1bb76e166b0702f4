"""Labels and data splits. Splits hash only the play key, so they stay stable as plays are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.keys import all_not_null, key_hash_bucket
from yardlake.ml.features import FEATURES
from yardlake.schema import HUDDLE_PREFIX, PLAY_KEY
from yardlake.storage.scratch import checkpoint

SEED = 7
_HELD_OUT_SIXTEENTHS = 4


def held_out() -> Column:
    return key_hash_bucket(*PLAY_KEY) < _HELD_OUT_SIXTEENTHS


def assign_fold(num_folds: int) -> Column:
    return key_hash_bucket(*PLAY_KEY) % num_folds


def filter_identified_plays(features: DataFrame) -> DataFrame:
    """Keep rows with a complete play key, excluding huddles."""
    return features.filter(
        all_not_null(*PLAY_KEY) & ~F.col("play_id").startswith(HUDDLE_PREFIX)
    )


def with_outcomes(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Inner-join plays to deduplicated analyst verdicts, with ``label`` 1 for a win."""
    return features.join(
        verdicts.selectExpr(*PLAY_KEY, "won AS label").distinct(), list(PLAY_KEY)
    )


def with_placeholder_labels(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Add seeded random 0/1 labels so a job can run before verdicts exist. They carry no signal."""
    return features.withColumn(
        "label", F.pmod(F.xxhash64(*PLAY_KEY, F.lit(seed)), 2).cast("int")
    )


def ensure_both_classes(training: DataFrame) -> DataFrame:
    """Emit each row with both labels if only one class is present. Expects materialized input."""
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        return training
    return training.withColumn("label", F.explode(F.lit([0, 1])))


def build_training_set(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return labelled plays with their ``split``, ensuring the train split has both classes."""
    split = F.when(held_out(), "test").otherwise("train").alias("split")
    plays = checkpoint(
        with_outcomes(features, verdicts).select(*PLAY_KEY, "label", split, *FEATURES)
    )
    training = ensure_both_classes(plays.filter("split = 'train'"))
    return training.unionByName(plays.filter("split = 'test'"))
