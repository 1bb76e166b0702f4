"""Opponent-adjusted separation ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.analytics.matchups import (
    DEFENDER_KEY,
    RECEIVER_KEY,
    aggregate_play_matchups,
    filter_known_plays,
)
from yardlake.operators.joins import broadcast_if_small, size_in_bytes, union_all
from yardlake.storage.scratch import checkpoint

NUM_ITERATIONS = 10
# Pseudo-count of average plays per player, which shrinks small-sample ratings toward the mean.
PRIOR_PLAYS = 5


def fit_adjusted_ratings(
    facts: DataFrame, plays: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Fit ``separation = mean + receiver effect + defender effect`` by alternating ridge updates.

    An observation is one pair's mean separation in one play. The updates need only each pair's
    count and sum, so each iteration processes one row per pair regardless of the number of plays.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    pairs = checkpoint(
        filter_known_plays(aggregate_play_matchups(facts), plays)
        .groupBy(
            F.col(RECEIVER_KEY).alias("receiver"), F.col(DEFENDER_KEY).alias("defender")
        )
        .agg(F.count("*").alias("met"), F.expr("sum(yards / fact_rows)").alias("yards"))
    )
    global_mean = pairs.agg(F.sum("yards") / F.sum("met")).first()[0] or 0.0
    # Every player is in at least one pair, so the size of the pairs bounds the size of the effects.
    max_effects_bytes = size_in_bytes(pairs)

    def solve_effects(role: str, pairs_with_opponent_effects: DataFrame) -> DataFrame:
        residual_sum = F.sum(
            F.col("yards") - F.col("met") * (F.col("effect") + global_mean)
        )
        return pairs_with_opponent_effects.groupBy(role).agg(
            (residual_sum / (F.sum("met") + PRIOR_PLAYS)).alias("effect"),
            F.expr("sum(met) AS observations"),
            F.expr("sum(yards) / sum(met) AS raw_separation"),
        )

    def join_effects(role: str, effects: DataFrame) -> DataFrame:
        return pairs.join(
            broadcast_if_small(effects.select(role, "effect"), max_effects_bytes), role
        )

    pairs_with_defender_effects = pairs.withColumn("effect", F.lit(0.0))
    for _ in range(num_iterations):
        receiver_effects = solve_effects("receiver", pairs_with_defender_effects)
        defender_effects = checkpoint(
            solve_effects("defender", join_effects("receiver", receiver_effects))
        )
        pairs_with_defender_effects = join_effects("defender", defender_effects)

    return union_all(
        effects.select(
            F.lit(role).alias("role"),
            F.col(role).alias("player_sk"),
            "observations",
            "raw_separation",
            (F.col("effect") + global_mean).alias("adjusted_separation"),
        )
        for role, effects in (
            ("receiver", receiver_effects),
            ("defender", defender_effects),
        )
    )
