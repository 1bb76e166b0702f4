"""Receiver coverage and quarterback pressure metrics from tick-level tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlake.functions.geometry import round_distance, planar_distance
from yardlake.operators.groups import dispatch_by_group_size
from yardlake.operators.nearest import MAX_PACKED_FRAME
from yardlake.operators.sequences import Runs
from yardlake.plans.separation import MATCHUP_POSITIONS, nearest_of_other_team
from yardlake.plans.silver import is_in_play
from yardlake.schema import (
    MAX_STEP_MS,
    PLAY_KEY,
    QUARTERBACK,
    RECEIVER,
    TICK_KEY,
    TRACK_KEY,
)

ROUTE_KEY = (*PLAY_KEY, "receiver_id")
OPEN_YARDS = 3.0
PRESSURE_YARDS = 2.0


def compute_separation_profile(separations: DataFrame) -> DataFrame:
    """Compute each receiver's start, end, mean and maximum separation per play."""
    event_ms = F.col("event_ms")
    separation = F.col("separation_yards")
    peak_event_ms = F.min_by(event_ms, F.struct(-round_distance(separation), event_ms))
    return (
        separations.filter(is_in_play())
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.min_by(separation, event_ms).alias("start_separation"),
            F.max_by(separation, event_ms).alias("end_separation"),
            F.avg(separation).alias("mean_separation"),
            F.max(separation).alias("max_separation"),
            (peak_event_ms - F.min(event_ms)).alias("ms_to_max"),
        )
    )


def find_open_windows(
    separations: DataFrame, threshold_yards: float = OPEN_YARDS, min_ticks: int = 3
) -> DataFrame:
    """Return contiguous in-play intervals with at least ``threshold_yards`` of separation."""
    open_runs = Runs(
        ROUTE_KEY,
        state="is_open",
        max_gap=MAX_STEP_MS,
        keep=f"state AND samples >= {min_ticks}",
        maxima={"max_separation": "separation_yards"},
    )
    is_open = round_distance(F.col("separation_yards")) >= threshold_yards
    return open_runs.find(
        separations.filter(is_in_play()).withColumn("is_open", is_open)
    ).selectExpr(*ROUTE_KEY, "start_ms", "end_ms", "samples AS ticks", "max_separation")


def infer_coverage_assignments(separations: DataFrame) -> DataFrame:
    """Infer each receiver's primary cornerback per play and count the coverage handoffs."""
    coverage_runs = Runs(ROUTE_KEY, state="defender_id").find(
        separations.filter(is_in_play())
    )
    return (
        coverage_runs.groupBy(*ROUTE_KEY, F.col("state").alias("defender_id"))
        .agg(F.sum("samples").alias("covered"), F.count("*").alias("spells"))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("covered").alias("ticks"),
            F.count("*").alias("defenders"),
            F.expr(
                "min_by(defender_id, struct(-covered, defender_id)) AS primary_defender_id"
            ),
            F.max("covered").alias("primary_ticks"),
            (F.sum("spells") - 1).alias("handoffs"),
        )
    )


def compute_quarterback_pressure(
    samples: DataFrame,
    max_frame_size: int | None = None,
    threshold_yards: float = PRESSURE_YARDS,
) -> DataFrame:
    """Compute each quarterback's time to first pressure and pressured tick count per play.

    A tick counts as pressured when an opponent is within ``threshold_yards``.
    """
    event_ms = F.col("event_ms")
    is_pressured = round_distance(F.col("distance_yards")) <= threshold_yards
    return (
        nearest_of_other_team(samples.filter(is_in_play()), QUARTERBACK, max_frame_size)
        .groupBy(*TRACK_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.min("distance_yards").alias("min_clearance"),
            F.count_if(is_pressured).alias("pressured_ticks"),
            (F.min(F.when(is_pressured, event_ms)) - F.min(event_ms)).alias(
                "ms_to_pressure"
            ),
        )
    )


def rank_cornerbacks_by_distance(
    samples: DataFrame,
    max_frame_size: int | None = None,
    max_packed: int = MAX_PACKED_FRAME,
) -> DataFrame:
    """For each receiver sample, rank the cornerbacks in the same tick by distance.

    The output necessarily has one row per receiver-cornerback pair, and nothing downstream depends
    on it. Skewed ticks are salted to spread their output across tasks: receivers are hashed into
    buckets and the cornerbacks are replicated to every bucket.
    """
    is_receiver = F.col("position") == RECEIVER

    def pair_with_window(df: DataFrame) -> DataFrame:
        cornerbacks = F.collect_list(F.when(~is_receiver, F.col("player")))
        return (
            df.withColumn(
                "corners", cornerbacks.over(Window.partitionBy(*TICK_KEY[::-1]))
            )
            .filter(is_receiver)
            .select(
                *TICK_KEY,
                F.lit(0).alias("lane"),
                "player",
                F.explode("corners").alias("corner"),
            )
        )

    def pair_with_salted_join(df: DataFrame) -> DataFrame:
        salt_counts = df.groupBy(*TICK_KEY).agg(
            F.ceil(F.sqrt(F.count("*"))).alias("lanes")
        )
        with_salt_counts = df.join(salt_counts, list(TICK_KEY))
        receivers = with_salt_counts.filter(is_receiver).selectExpr(
            *TICK_KEY, "pmod(xxhash64(player.id), lanes) AS lane", "player"
        )
        cornerbacks = with_salt_counts.filter(~is_receiver).selectExpr(
            *TICK_KEY, "explode(sequence(0L, lanes - 1)) AS lane", "player AS corner"
        )
        # Salt buckets are small until the join fans out, so AQE must not coalesce their partitions.
        salted_key = [*TICK_KEY, "lane"]
        num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        receivers, cornerbacks = (
            side.repartition(int(num_partitions), *salted_key)
            for side in (receivers, cornerbacks)
        )
        return receivers.join(cornerbacks.hint("merge"), salted_key)

    def rank_pairs(pairs: DataFrame) -> DataFrame:
        distance_window = Window.partitionBy(
            *TICK_KEY[::-1], "lane", "receiver_id"
        ).orderBy(
            round_distance(F.col("distance_yards")).asc_nulls_last(), "defender_id"
        )
        distances = pairs.select(
            *TICK_KEY,
            "lane",
            F.col("player.id").alias("receiver_id"),
            F.col("corner.id").alias("defender_id"),
            planar_distance(F.col("player"), F.col("corner")).alias("distance_yards"),
        )
        return distances.withColumn(
            "closeness", F.row_number().over(distance_window)
        ).drop("lane")

    players = samples.filter(F.col("position").isin(*MATCHUP_POSITIONS)).selectExpr(
        *TICK_KEY,
        "position",
        "struct(player_id AS id, x_coord AS x, y_coord AS y) AS player",
    )
    return dispatch_by_group_size(
        players,
        TICK_KEY,
        max_packed,
        small=lambda df: rank_pairs(pair_with_window(df)),
        large=lambda df: rank_pairs(pair_with_salted_join(df)),
        at_most=max_frame_size,
    )
