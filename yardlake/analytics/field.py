"""Spatial reports on player locations: heatmaps, formations and pileups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlake.functions.keys import all_not_null
from yardlake.operators.components import cluster_by_distance
from yardlake.operators.dedup import first_per_key, tied_first_per_key
from yardlake.plans.silver import is_in_play, has_coordinates
from yardlake.schema import (
    FIELD_LENGTH_YARDS,
    FIELD_WIDTH_YARDS,
    PLAY_KEY,
    TICK_KEY,
    TRACK_KEY,
)

CELL_YARDS = 5
CONTACT_YARDS = 1.5


def is_on_field() -> Column:
    x_in_bounds = F.col("x_coord").between(0, FIELD_LENGTH_YARDS)
    return x_in_bounds & F.col("y_coord").between(0, FIELD_WIDTH_YARDS)


def build_heatmap(samples: DataFrame, cell_yards: float = CELL_YARDS) -> DataFrame:
    """Compute the share of playing time spent in each grid cell, per team and position."""

    def to_cell_index(col_name: str, extent: float) -> Column:
        max_index = math.ceil(extent / cell_yards) - 1
        return F.least(F.floor(F.col(col_name) / cell_yards), F.lit(max_index)).cast(
            "int"
        )

    group_cols = ("team", "position")
    return (
        samples.filter(is_in_play() & all_not_null(*group_cols) & is_on_field())
        .groupBy(
            *group_cols,
            to_cell_index("x_coord", FIELD_LENGTH_YARDS).alias("cell_x"),
            to_cell_index("y_coord", FIELD_WIDTH_YARDS).alias("cell_y"),
        )
        .agg(F.count("*").alias("samples"), F.avg("speed_mph").alias("mean_speed_mph"))
        .withColumn(
            "share",
            F.col("samples") / F.sum("samples").over(Window.partitionBy(*group_cols)),
        )
    )


def summarize_formations(samples: DataFrame) -> DataFrame:
    """Summarize each team's personnel and spread at the first tick of every play.

    For any player present at the snap, that sample is the first in their track. Each track is
    therefore reduced to its first sample and pre-aggregated by position before the earliest tick
    of the play is selected.
    """
    valid_samples = samples.filter(
        is_in_play() & all_not_null("team") & has_coordinates()
    )
    formation_key = [*PLAY_KEY, "team", "snap_ms"]
    first_sample_stats = (
        first_per_key(valid_samples, TRACK_KEY[::-1], ["event_ms"])
        .withColumnRenamed("event_ms", "snap_ms")
        .groupBy(*formation_key, "position")
        .agg(
            F.count("*").alias("heads"),
            *(
                F.expr(f"{agg_func}({axis}_coord) AS {agg_func}_{axis}")
                for agg_func in ("sum", "min", "max")
                for axis in "xy"
            ),
        )
    )
    snap_stats = tied_first_per_key(first_sample_stats, PLAY_KEY, ["snap_ms"])
    position_arrays = F.transform(
        F.sort_array(F.collect_list(F.struct("position", "heads"))),
        lambda entry: F.array_repeat(entry["position"], entry["heads"].cast("int")),
    )
    return snap_stats.groupBy(*formation_key).agg(
        F.sum("heads").alias("players"),
        F.expr("sum(sum_x) / sum(heads) AS center_x"),
        F.expr("sum(sum_y) / sum(heads) AS center_y"),
        F.expr("max(max_x) - min(min_x) AS depth_yards"),
        F.expr("max(max_y) - min(min_y) AS width_yards"),
        F.array_join(F.flatten(position_arrays), ",").alias("personnel"),
    )


def find_pileups(
    samples: DataFrame,
    max_frame_size: int | None = None,
    contact_yards: float = CONTACT_YARDS,
    min_players: int = 3,
) -> DataFrame:
    """Find clusters (connected components) of players in contact at each tick of a play."""
    points = samples.filter(is_in_play() & has_coordinates()).selectExpr(
        *TICK_KEY, "player_id AS id", "x_coord AS x", "y_coord AS y", "team AS tag"
    )
    return (
        cluster_by_distance(points, TICK_KEY, contact_yards, max_frame_size)
        .groupBy(*TICK_KEY, F.col("cluster").alias("first_player_id"))
        .agg(
            F.count("*").alias("players"),
            F.count_distinct("tag").alias("teams"),
            F.avg("x").alias("center_x"),
            F.avg("y").alias("center_y"),
        )
        .filter(F.col("players") >= min_players)
    )
