"""Distances between opponents, and the star schema's separation fact table.

Each distance function first checks for skewed ticks (too many samples for one play and timestamp).
If ``silver`` is not materialized, pass ``at_most``, an upper bound on the samples per tick, so that
the check does not repeat the deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import truncate_to_grain, period_sql
from yardlake.functions.geometry import round_distance
from yardlake.functions.keys import all_not_null, surrogate_key
from yardlake.operators.dedup import first_per_key
from yardlake.operators.nearest import nearest_opponents
from yardlake.plans.silver import has_coordinates, sized_samples
from yardlake.schema import (
    CORNERBACK,
    MS_PER_DAY,
    PLAY_KEY,
    RECEIVER,
    SAMPLE_KEY,
    TICK_KEY,
)
from yardlake.settings import ALL_GAMES
from yardlake.storage.tables import TableSpec

MATCHUP_POSITIONS = (RECEIVER, CORNERBACK)

SEPARATION_FACT = TableSpec(
    "platinum_fact_separation",
    "gold",
    "Each receiver's distance to the nearest cornerback, moment by moment.",
    key=(*PLAY_KEY, "timestamp", "offensive_player_sk"),
    split_by=f"xxhash64(game_id, {period_sql('unix_millis(timestamp)', MS_PER_DAY)})",
)

# A whole number of seconds, short enough that typical matchups stay well below the skew threshold.
_COUNTED_SPAN_MS = 10_000


def matchup_samples(bronze: DataFrame) -> tuple[DataFrame, int]:
    """Return receiver and cornerback samples, and an upper bound on their count per play and second."""
    return sized_samples(bronze, MATCHUP_POSITIONS, _COUNTED_SPAN_MS)


def separation_facts(
    silver: DataFrame,
    grain: str = "second",
    game: str = ALL_GAMES,
    at_most: int | None = None,
) -> DataFrame:
    """Compute the minimum distance to a cornerback per receiver and timestamp, with surrogate keys.

    At "second" grain, all samples within a second are compared; at "millisecond" grain, only
    simultaneous samples are. Passing ``game`` prunes the silver table to that game's partition.
    """
    filtered_df = (
        silver if game == ALL_GAMES else silver.filter(F.col("game_id") == game)
    )
    truncated_df = filtered_df.withColumn(
        "event_ms", truncate_to_grain("event_ms", grain)
    )
    matches = _nearest_cornerbacks(truncated_df, F.lit(0), at_most)
    if grain != "millisecond":
        closest_first = [round_distance(F.col("distance")), "opponent_id", "distance"]
        matches = first_per_key(matches, ["event_ms", "id", *PLAY_KEY], closest_first)
    return matches.select(
        *PLAY_KEY,
        F.timestamp_millis("event_ms").alias("timestamp"),
        F.col("distance").alias("separation_yards"),
        surrogate_key("game_id").alias("game_sk"),
        surrogate_key(*PLAY_KEY).alias("play_sk"),
        surrogate_key("id").alias("offensive_player_sk"),
        surrogate_key("opponent_id").alias("defensive_player_sk"),
    )


def receiver_separations(silver: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return each receiver sample with its ``play_status`` and the nearest cornerback at that tick."""
    return _nearest_cornerbacks(silver, F.col("play_status"), at_most).selectExpr(
        *TICK_KEY,
        "id AS receiver_id",
        "opponent_id AS defender_id",
        "distance AS separation_yards",
        "tag AS play_status",
    )


def nearest_of_other_team(
    silver: DataFrame, position: str | None = None, at_most: int | None = None
) -> DataFrame:
    """Find the nearest opponent for each sample, or only for samples of the given ``position``."""
    is_query_point = F.lit(True) if position is None else F.col("tag") == position
    points = _points(silver, "team", F.col("position"))
    return nearest_opponents(
        points, TICK_KEY, is_query_point, sought=F.lit(True), at_most=at_most
    ).selectExpr(
        *PLAY_KEY,
        "id AS player_id",
        "event_ms",
        "tag AS position",
        "opponent_id",
        "opponent_tag AS opponent_position",
        "distance AS distance_yards",
    )


def _nearest_cornerbacks(
    silver: DataFrame, tag: Column, at_most: int | None
) -> DataFrame:
    side = F.col("side")
    points = _points(silver, "position", tag)
    return nearest_opponents(
        points, TICK_KEY, side == RECEIVER, side == CORNERBACK, at_most
    )


def _points(silver: DataFrame, side_col: str, tag: Column) -> DataFrame:
    return silver.filter(
        all_not_null(*SAMPLE_KEY, side_col) & has_coordinates()
    ).select(
        *TICK_KEY,
        F.col("player_id").alias("id"),
        F.col(side_col).alias("side"),
        F.col("x_coord").alias("x"),
        F.col("y_coord").alias("y"),
        tag.alias("tag"),
    )
