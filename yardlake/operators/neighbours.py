"""Exact k-nearest-neighbour search for every row in a low-dimensional feature space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.operators.boxes import BoxTree
from yardlake.operators.dedup import top_per_key

# With several dimensions, a cell needs more points to give a tight bound on the search radius.
CELL_SIZE = 200


def nearest_neighbours(
    points_df: DataFrame, axes: Sequence[str], k: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, excluding the point itself.

    The result has ``id``, ``place``, ``neighbour`` and ``distance``. The input ``id`` must be unique
    and breaks ties; the axes must not be null. Queries are deduplicated by coordinates, so identical
    points share one search. ``points_df`` is read more than once: pass a stored table or a checkpoint.
    """
    k_with_self = k + 1
    candidates_df = top_per_key(
        points_df.select("id", *axes), axes, ["id"], k_with_self, "copy"
    )
    # Cells are rarely less than a third full, so one cell is enough to bound the search radius.
    tree = BoxTree(
        candidates_df.drop("copy"), [], axes, cell_size=max(cell_size, 3 * k_with_self)
    )
    queries_df = (
        points_df.select(*axes).distinct().select(F.struct(*axes).alias("seeker"))
    )
    query_key = ["seeker_hash", "seeker"]
    nearest_df = (
        top_per_key(
            tree.candidates(queries_df, k_with_self),
            query_key,
            ["distance", "id"],
            k_with_self,
            "_",
        )
        .groupBy(*query_key)
        .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("nearest"))
        .select("seeker.*", "nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    return (
        points_df.join(nearest_df, list(axes))
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .selectExpr(
            "id", "index + 1 AS place", "other.id AS neighbour", "other.distance"
        )
    )
