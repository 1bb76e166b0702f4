"""Denormalized play table combining motion, separation, play situation and game conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.schema import PLAY_KEY
from yardlake.storage.tables import TableSpec

WIDE_PLAYS = TableSpec(
    "gold_play_wide", "gold", "One wide row per listed play, tracked or not."
)


def build_wide_plays(
    plays: DataFrame, games: DataFrame, samples: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build one wide row per play, aggregating samples and facts by play before joining."""
    motion_stats = samples.groupBy(*PLAY_KEY).agg(
        F.count("*").alias("samples"),
        F.count_distinct("player_id").alias("players_tracked"),
        F.avg("speed_mph").alias("mean_vel"),
        F.max("speed_mph").alias("max_vel"),
    )
    separation_stats = facts.groupBy(*PLAY_KEY).agg(
        F.avg("separation_yards").alias("mean_separation"),
        F.max("separation_yards").alias("max_separation"),
    )
    wide_df = (
        plays.drop("quarter")
        .join(games.select("game_id", "turf_type", "temperature_f"), "game_id", "left")
        .join(motion_stats, list(PLAY_KEY), "left")
        .join(separation_stats, list(PLAY_KEY), "left")
        .fillna(0, ["samples", "players_tracked"])
    )
    return wide_df.select(
        "play_sk", *(name for name in wide_df.columns if name != "play_sk")
    )
