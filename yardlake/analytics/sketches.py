"""Approximate statistics over the full history using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.keys import all_not_null
from yardlake.schema import PLAY_KEY, RAW_SAMPLE_KEY

# A theta sketch of 2**14 entries is exact up to that many distinct values and within 0.8% (one
# standard error) beyond. Its estimate is unaffected by input order or duplicates.
_SKETCH_BITS = 14
_DISTINCT_COUNT_KEYS = {
    "players": ("player_id",),
    "plays": PLAY_KEY,
    "samples": RAW_SAMPLE_KEY,
}

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MEASURES = ("speed_mph", "heart_rate_bpm")


def estimate_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct players, plays and samples per game and overall in a single scan.

    The overall row has a null ``game_id``.
    """
    per_game = (
        bronze.filter(all_not_null(*RAW_SAMPLE_KEY))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(F.xxhash64(*key_cols), _SKETCH_BITS).alias(name)
                for name, key_cols in _DISTINCT_COUNT_KEYS.items()
            ),
        )
    )
    overall = per_game.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        ),
    )
    return per_game.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: F.theta_sketch_estimate(name) for name in _DISTINCT_COUNT_KEYS}
    )


def estimate_vital_quantiles(
    samples: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate speed and heart rate percentiles by position and play status, with exact min/max."""

    def summarize_measure(measure: str) -> Column:
        value = F.col(measure).cast("double")
        estimates = F.percentile_approx(
            value, list(_QUANTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("samples"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )

    group_cols = ("position", "play_status")
    summaries = samples.groupBy(*group_cols).agg(
        F.array(*map(summarize_measure, _MEASURES)).alias("summaries")
    )
    return summaries.select(*group_cols, F.inline("summaries"))
