"""Find the nearest point on a different side within each frame (the points at one timestamp)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.evaluation import pushdown_barrier
from yardlake.functions.geometry import DISTANCE_SCALE, round_distance, vector_norm
from yardlake.operators.boxes import CELL_SIZE, BoxTree
from yardlake.operators.dedup import first_per_key, top_per_key
from yardlake.operators.groups import dispatch_by_group_size

# Approximate frame size at which the array search and the BoxTree search cost the same per point.
MAX_PACKED_FRAME = 1000

_POINT = ("id", "side", "x", "y", "tag")


def nearest_opponents(
    points_df: DataFrame,
    frame_cols: Sequence[str],
    is_query: Column,
    sought: Column,
    at_most: int | None = None,
    max_packed: int = MAX_PACKED_FRAME,
) -> DataFrame:
    """For each query point, find the nearest target on a different side in the same frame.

    ``is_query`` selects the query points and ``sought`` selects the targets. ``points_df`` has the
    frame columns, ``id``, ``side``, ``x`` and ``y``, all non-null, and a pass-through ``tag``. The
    result has the frame columns, ``id``, ``tag``, ``opponent_id``, ``opponent_tag`` and
    ``distance``. Queries without an opponent are omitted, and identical queries may be
    deduplicated. Distances equal to six decimals are ties, broken by the smallest opponent id.

    Frames of up to ``max_packed`` points are searched in a single array, and larger ones with a
    distributed ``BoxTree``. ``at_most`` is passed to ``dispatch_by_group_size``, which routes them.
    """
    flagged_df = points_df.select(
        *frame_cols, *_POINT, is_query.alias("seeks"), sought.alias("sought")
    )
    return dispatch_by_group_size(
        flagged_df.filter("seeks OR sought"),
        frame_cols,
        max_packed,
        small=lambda df: _compare_in_arrays(df, frame_cols),
        large=lambda df: _search_boxes(df, frame_cols, min(max_packed, CELL_SIZE)),
        at_most=at_most,
    )


def _compare_in_arrays(points_df: DataFrame, frame_cols: Sequence[str]) -> DataFrame:
    """Search each frame within a single row, using one shuffle and without exploding pairs."""

    def distance_to(target: Column) -> Column:
        return vector_norm(F.col(axis) - target[axis] for axis in "xy")

    def distance_to_opponent(target: Column) -> Column:
        return F.when(
            target["side"] != F.col("side"), round_distance(distance_to(target))
        )

    def collect_points(flag_col: str) -> Column:
        return F.collect_list(F.when(F.col(flag_col), F.struct(*_POINT)))

    # Targets are sorted by id, so taking the first minimum breaks ties by the smallest id.
    opponent = F.expr(
        "get(targets, int(array_position(closeness, array_min(closeness))) - 1)"
    )
    return (
        points_df.groupBy(*reversed(frame_cols))
        .agg(
            collect_points("seeks").alias("seekers"),
            F.sort_array(collect_points("sought")).alias("targets"),
        )
        .select(*frame_cols, "targets", F.inline("seekers"))
        .withColumn(
            "closeness", pushdown_barrier(F.transform("targets", distance_to_opponent))
        )
        .filter(opponent.isNotNull())
        .select(
            *frame_cols,
            "id",
            "tag",
            opponent["id"].alias("opponent_id"),
            opponent["tag"].alias("opponent_tag"),
            distance_to(opponent).alias("distance"),
        )
    )


def _search_boxes(
    points_df: DataFrame, frame_cols: Sequence[str], cell_size: int
) -> DataFrame:
    """Find nearest opponents using a ``BoxTree``.

    Only two targets per location can match, so only those are indexed: the first in tie-break
    order, and the first on a different side.
    """
    location_key = ["x", "y", *frame_cols]
    targets_df = points_df.filter("sought").select(*frame_cols, *_POINT)
    deduplicated_df = first_per_key(targets_df, [*location_key, "side"], ["id", "tag"])
    candidates_df = top_per_key(
        deduplicated_df, location_key, ["id", "tag", "side"], 2, "_place"
    ).drop("_place")
    tree = BoxTree(candidates_df, frame_cols, ["x", "y"], "side", cell_size)

    queries_df = points_df.filter("seeks").select(
        *frame_cols, F.struct(*_POINT).alias("seeker")
    )
    pairs_df = tree.candidates(queries_df, slack=2 / DISTANCE_SCALE)
    order_by = [round_distance(F.col("distance")), *_POINT]
    return first_per_key(
        pairs_df, ["seeker_hash", *frame_cols, "seeker"], order_by
    ).selectExpr(
        *frame_cols,
        "seeker.id",
        "seeker.tag",
        "id AS opponent_id",
        "tag AS opponent_tag",
        "distance",
    )
