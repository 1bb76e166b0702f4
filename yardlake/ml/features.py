"""The six motion features of a play: mean, maximum and minimum of speed and of acceleration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.functions.numeric import array_mean
from yardlake.schema import PLAY_KEY

_MEASURES = {"vel": "speed_mph", "acc": "acceleration_m_s2"}
_ARRAY_STATISTICS = {"mean": array_mean, "max": F.array_max, "min": F.array_min}

FEATURES = tuple(
    f"{statistic}_{suffix}" for suffix in _MEASURES for statistic in _ARRAY_STATISTICS
)


def from_trajectories(trajectories: DataFrame) -> DataFrame:
    """Compute features from the nested play table without a shuffle. Missing features become 0."""
    feature_exprs = [
        statistic(F.col("telemetry_history_array")[measure])
        for measure in _MEASURES.values()
        for statistic in _ARRAY_STATISTICS.values()
    ]
    return _finalize_features(trajectories.select(*PLAY_KEY, *feature_exprs))


def from_silver(silver: DataFrame) -> DataFrame:
    """Compute features from flat samples. No arrays are built, so plays can be of any length."""
    return from_totals(aggregate_totals(silver))


def aggregate_totals(silver: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute count, sum, max and min per play and ``group_columns`` for ``from_totals``."""
    return silver.groupBy(*group_columns, *PLAY_KEY).agg(
        F.count("*").alias("samples"),
        *(
            F.expr(f"{function}({measure}) AS {function}_{suffix}")
            for suffix, measure in _MEASURES.items()
            for function in ("count", "sum", "max", "min")
        ),
    )


def from_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into the features and ``samples`` count of each play."""
    feature_exprs = [
        F.expr(template.format(suffix))
        for suffix in _MEASURES
        for template in (
            "try_divide(sum(sum_{0}), sum(count_{0}))",
            "max(max_{})",
            "min(min_{})",
        )
    ]
    return _finalize_features(
        partial_totals.groupBy(*PLAY_KEY).agg(*feature_exprs, F.sum("samples")),
        "samples",
    )


def _finalize_features(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.toDF(*PLAY_KEY, *FEATURES, *extra_columns).fillna(0.0, list(FEATURES))
