"""Quality checks and resampling for the tracking signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from yardlake.analytics.field import is_on_field
from yardlake.functions.geometry import round_distance, vector_norm
from yardlake.operators.quality import Rule, rule_metrics
from yardlake.operators.sequences import filter_with_previous, with_lookback
from yardlake.plans.silver import has_coordinates
from yardlake.schema import (
    CORNERBACK,
    MAX_SPEED_MPH,
    MAX_STEP_MS,
    MS_PER_HOUR,
    PLAY_KEY,
    RECEIVER,
    SAMPLE_KEY,
    TICK_KEY,
    TICK_MS,
    TRACK_KEY,
    YARDS_PER_MILE,
)

MAX_INTERPOLATION_GAP_MS = 1000
_COORDINATES = ("x_coord", "y_coord")

# Faults that the silver rules do not catch. A heart rate strap that loses contact reports 0 or 255,
# and a timestamp in epoch seconds falls in 1970 when read as milliseconds.
SENSOR_RULES = (
    Rule("plausible_heart_rate", "heart_rate_bpm BETWEEN 30 AND 230", "monitor"),
    Rule("clock_in_milliseconds", "event_ms >= 100000000000", "monitor"),
    Rule("has_coordinates", "x_coord IS NOT NULL AND y_coord IS NOT NULL", "monitor"),
    Rule("well_formed_position", r"position RLIKE r'^[A-Z]{1,3}\z'", "monitor"),
)


def find_sensor_faults(samples: DataFrame) -> DataFrame:
    """Return sensor rule failures per player to identify tracking tags that need servicing."""
    return (
        rule_metrics(samples, SENSOR_RULES, by=["player_id"])
        .filter("failed > 0")
        .selectExpr("player_id", "rule_name", "passed + failed AS samples", "failed")
        .withColumn("failed_share", F.col("failed") / F.col("samples"))
    )


def find_dropouts(samples: DataFrame) -> DataFrame:
    """Return the time gaps in each player's track, with the number of missed ticks per gap."""
    gap_ms = _diff_from_previous("event_ms")
    return filter_with_previous(
        samples, TRACK_KEY, "event_ms", gap_ms > MAX_STEP_MS
    ).select(
        *TRACK_KEY,
        F.col("previous.event_ms").alias("last_seen_ms"),
        F.col("event_ms").alias("next_seen_ms"),
        gap_ms.alias("gap_ms"),
        (F.round(gap_ms / TICK_MS).cast("long") - 1).alias("missed_ticks"),
    )


def find_position_jumps(samples: DataFrame) -> DataFrame:
    """Return samples that are off the field or imply an impossible speed since the last sample."""
    distance_miles = (
        vector_norm(map(_diff_from_previous, _COORDINATES)) / YARDS_PER_MILE
    )
    implied_mph = F.try_divide(
        distance_miles, _diff_from_previous("event_ms") / MS_PER_HOUR
    )
    exceeds_max_speed = F.coalesce(
        round_distance(implied_mph) > MAX_SPEED_MPH, F.lit(False)
    )
    is_anomalous = exceeds_max_speed | ~is_on_field()
    return filter_with_previous(
        samples.filter(has_coordinates()),
        TRACK_KEY,
        "event_ms",
        is_anomalous,
        _COORDINATES,
    ).select(
        *SAMPLE_KEY,
        *_COORDINATES,
        implied_mph.alias("implied_mph"),
        exceeds_max_speed.alias("too_fast"),
        (~is_on_field()).alias("off_field"),
    )


def compute_frame_completeness(samples: DataFrame) -> DataFrame:
    """Compute tracking completeness per play, including counts of full and uncovered ticks.

    A full tick has coordinates for every player. An uncovered tick has them for a receiver but
    not for any cornerback.

    Grouping sets count samples per tick and per player in one pass. Only ticks with the play's
    highest count of located players can be full, which avoids a join back to the player count.
    """

    def has_position(position: str) -> Column:
        return F.count_if(has_coordinates() & (F.col("position") == position)) > 0

    is_tick = F.col("event_ms").isNotNull()
    return (
        samples.groupingSets([TICK_KEY, TRACK_KEY], *SAMPLE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_coordinates()).alias("located"),
            (has_position(RECEIVER) & ~has_position(CORNERBACK)).alias("uncovered"),
        )
        .groupBy(*PLAY_KEY, F.when(is_tick, F.col("located")).alias("fullness"))
        .agg(
            F.sum(F.when(is_tick, F.col("n"))).alias("samples"),
            F.count_if(~is_tick).alias("players"),
            F.count_if(is_tick).alias("ticks"),
            F.count_if(is_tick & F.col("uncovered")).alias("uncovered_ticks"),
        )
        .groupBy(*PLAY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("samples", "players", "ticks")),
            F.expr(
                "if(max(fullness) = sum(players), max_by(ticks, fullness), 0) AS full_ticks"
            ),
            F.sum("uncovered_ticks").alias("uncovered_ticks"),
        )
        .withColumn("completeness", F.expr("samples / (double(players) * ticks)"))
    )


def resample(
    samples: DataFrame,
    step_ms: int = TICK_MS,
    max_gap_ms: int = MAX_INTERPOLATION_GAP_MS,
) -> DataFrame:
    """Resample tracks to a regular time grid, interpolating short gaps without extrapolating."""
    value_cols = (*_COORDINATES, "speed_mph")

    def build_lag_columns(track_window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(F.struct("event_ms", *value_cols)).over(track_window)}

    # Each sample emits the grid timestamps in (previous_ms, event_ms]. With no previous sample
    # within max_gap_ms, it emits only its own timestamp, provided that falls on the grid.
    event_ms = F.col("event_ms")
    previous_ms = F.col("previous.event_ms")
    start_ms = F.when(
        _diff_from_previous("event_ms") <= max_gap_ms, previous_ms + 1
    ).otherwise(event_ms)
    first_grid_ms = start_ms + F.pmod(-start_ms, F.lit(step_ms))
    grid = F.when(
        first_grid_ms <= event_ms, F.sequence(first_grid_ms, event_ms, F.lit(step_ms))
    )

    is_interpolated = F.col("grid_ms") != event_ms
    weight = (F.col("grid_ms") - previous_ms) / _diff_from_previous("event_ms")

    def interpolate(name: str) -> Column:
        estimate = F.col(f"previous.{name}") + _diff_from_previous(name) * weight
        return F.when(is_interpolated, estimate).otherwise(F.col(name)).alias(name)

    return (
        with_lookback(
            samples.filter(has_coordinates()),
            TRACK_KEY,
            "event_ms",
            max_gap_ms,
            build_lag_columns,
        )
        .withColumn("grid_ms", F.explode(grid))
        .select(
            *TRACK_KEY,
            "grid_ms",
            *map(interpolate, value_cols),
            is_interpolated.alias("interpolated"),
        )
    )


def _diff_from_previous(name: str) -> Column:
    return F.col(name) - F.col(f"previous.{name}")
