"""Connected components for graphs and for distance-based point clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.evaluation import pushdown_barrier
from yardlake.functions.geometry import round_distance, vector_norm, planar_distance
from yardlake.operators.groups import dispatch_by_group_size
from yardlake.operators.joins import broadcast_if_small
from yardlake.operators.nearest import nearest_opponents
from yardlake.storage.scratch import checkpoint

# A packed frame uses one bit of a signed 64-bit integer per point.
MAX_PACKED_FRAME = 63

# Grid cells are two thirds of the radius wide, so all points in a cell are neighbours, and
# neighbours are at most two cells apart. The offsets enumerate each nearby pair of cells once.
_CELLS_PER_RADIUS = 1.5
_NEIGHBOUR_CELL_OFFSETS = ", ".join(
    f"struct({dx} AS dx, {dy} AS dy)"
    for dx in range(3)
    for dy in range(-2, 3)
    if (dx, dy) > (0, 0)
)


def cluster_by_distance(
    points_df: DataFrame,
    frame_cols: Sequence[str],
    radius: float,
    at_most: int | None = None,
    max_packed: int = MAX_PACKED_FRAME,
) -> DataFrame:
    """Return the points within ``radius`` of another in their frame, labelled by ``cluster``.

    A cluster is a connected component of neighbouring points, identified by its smallest id.
    ``points_df`` has the frame columns, an ``id`` unique within the frame, ``x`` and ``y``, all
    non-null, and a pass-through ``tag``. ``at_most`` is passed to ``dispatch_by_group_size``.
    """
    return dispatch_by_group_size(
        points_df.select(*frame_cols, "id", "x", "y", "tag"),
        frame_cols,
        min(max_packed, MAX_PACKED_FRAME),
        small=lambda df: _merge_bit_sets(df, frame_cols, radius),
        large=lambda df: _link_grid_cells(df, frame_cols, radius),
        at_most=at_most,
    )


def connected_components(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has the group columns and the endpoints ``a`` and ``b``. Uses the alternating
    large-star, small-star algorithm of Kiveris et al. (2014), which converges in a logarithmic
    number of iterations even on a long chain.
    """
    node_key = [*group_cols, "node"]

    def with_min_neighbour(links_df: DataFrame) -> DataFrame:
        min_neighbour = F.least("node", F.min("root")).alias("lowest")
        # AQE splits a high-degree node's skewed partition only if neither side is an aggregation.
        return links_df.join(
            checkpoint(links_df.groupBy(*node_key).agg(min_neighbour)), node_key
        )

    def add_reverse_edges(links_df: DataFrame) -> DataFrame:
        return links_df.unionByName(
            links_df.selectExpr(*group_cols, "root AS node", "node AS root")
        )

    links_df = edges_df.filter("a != b").selectExpr(
        *group_cols, "greatest(a, b) node", "least(a, b) root"
    )
    while True:
        links_df = checkpoint(links_df.distinct())
        edges_by_node = add_reverse_edges(links_df).groupBy(*node_key)
        convergence_df = edges_by_node.agg(
            F.expr("count(*) > 1 AND bool_or(root < node) AS unsettled")
        )
        if convergence_df.filter("unsettled").isEmpty():
            return links_df
        large_star_df = (
            with_min_neighbour(add_reverse_edges(links_df))
            .filter("root > node")
            .selectExpr(*group_cols, "root AS node", "lowest AS root")
        )
        links_df = (
            with_min_neighbour(large_star_df)
            .selectExpr(*group_cols, "explode(array(node, root)) AS member", "lowest")
            .filter("member != lowest")
            .selectExpr(*group_cols, "member AS node", "lowest AS root")
        )


def _merge_bit_sets(
    points_df: DataFrame, frame_cols: Sequence[str], radius: float
) -> DataFrame:
    """Encode each point's neighbours as a bitmask and merge overlapping masks into clusters."""

    def build_neighbour_mask(point: Column) -> Column:
        def append_bit(mask: Column, other: Column) -> Column:
            return mask * 2 + (
                round_distance(planar_distance(point, other)) <= radius
            ).cast("long")

        return F.aggregate("points", F.lit(0).cast("long"), append_bit)

    def merge_overlapping(clusters: Column, mask: Column) -> Column:
        disjoint = F.filter(clusters, lambda cluster: cluster.bitwiseAND(mask) == 0)
        overlapping = F.filter(clusters, lambda cluster: cluster.bitwiseAND(mask) != 0)
        return F.array_append(
            disjoint, F.aggregate(overlapping, mask, lambda a, b: a.bitwiseOR(b))
        )

    neighbour_masks = F.filter(
        F.transform("points", build_neighbour_mask), lambda mask: F.bit_count(mask) > 1
    )
    clusters = F.aggregate(
        neighbour_masks, F.array().cast("array<bigint>"), merge_overlapping
    )
    members = F.filter(F.reverse("points"), lambda _, bit: F.bit_get("bits", bit) == 1)
    return (
        points_df.groupBy(*frame_cols)
        .agg(F.collect_list(F.struct("id", "x", "y", "tag")).alias("points"))
        .select(*frame_cols, "points", F.explode(clusters).alias("bits"))
        .select(*frame_cols, pushdown_barrier(members).alias("members"))
        .select(
            *frame_cols, F.array_min("members.id").alias("cluster"), F.inline("members")
        )
    )


def _link_grid_cells(
    points_df: DataFrame, frame_cols: Sequence[str], radius: float
) -> DataFrame:
    """Cluster points by treating grid cells as nodes, linked if they have points within ``radius``.

    In dense data, comparing each cell's most central point finds nearly all connections. The other
    points are checked only for cell pairs that are still in different components.
    """
    cell_width = radius / _CELLS_PER_RADIUS
    cell_key = [*frame_cols, "square_x", "square_y"]
    binned_df = points_df.withColumns(
        {f"square_{axis}": F.rint(F.col(axis) / cell_width) for axis in "xy"}
    )
    centre_distance = vector_norm(
        F.col(axis) - F.col(f"square_{axis}") * cell_width for axis in "xy"
    )
    cells_df = checkpoint(
        binned_df.groupBy(*cell_key).agg(
            F.min("id").alias("node"),
            F.min(F.struct(centre_distance, "x", "y")).alias("central"),
        )
    )
    members_df = binned_df.join(broadcast_if_small(cells_df.drop("central")), cell_key)

    shifted_df = cells_df.selectExpr(
        "*", f"inline(array({_NEIGHBOUR_CELL_OFFSETS}))"
    ).selectExpr(
        *frame_cols,
        "square_x + dx square_x",
        "square_y + dy square_y",
        "node b",
        "central AS other",
    )
    cell_pairs_df = cells_df.withColumnRenamed("node", "a").join(shifted_df, cell_key)
    centres_in_range = (
        round_distance(planar_distance(F.col("central"), F.col("other"))) <= radius
    )
    roots_df = connected_components(cell_pairs_df.filter(centres_in_range), frame_cols)

    unconnected_df = _with_root(
        _with_root(cell_pairs_df, "a", roots_df), "b", roots_df
    ).filter("a_root != b_root")
    edges_df = _filter_pairs_in_range(
        unconnected_df.select(*frame_cols, "a", "b"), members_df, frame_cols, radius
    )
    roots_df = connected_components(
        edges_df.unionByName(roots_df.toDF(*edges_df.columns)), frame_cols
    )

    labelled_df = _with_root(members_df, "node", roots_df).selectExpr(
        *frame_cols, "node_root AS cluster", "id", "x", "y", "tag"
    )
    non_singletons_df = checkpoint(
        labelled_df.filter("id != cluster").select(*frame_cols, "cluster").distinct()
    )
    return labelled_df.join(
        broadcast_if_small(non_singletons_df), [*frame_cols, "cluster"], "left_semi"
    )


def _filter_pairs_in_range(
    pairs_df: DataFrame, members_df: DataFrame, frame_cols: Sequence[str], radius: float
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose closest members are within ``radius``."""
    coords_df = members_df.selectExpr(
        *frame_cols, "node AS side", "node AS id", "x", "y", "0 tag"
    ).distinct()
    pair_points_df = pairs_df.withColumn("side", F.explode(F.array("a", "b"))).join(
        coords_df, [*frame_cols, "side"]
    )
    nearest_df = nearest_opponents(
        checkpoint(pair_points_df),
        pairs_df.columns,
        F.expr("side = a"),
        F.expr("side = b"),
    )
    return nearest_df.filter(round_distance(F.col("distance")) <= radius).select(
        *pairs_df.columns
    )


def _with_root(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Add ``<node_col>_root``, the component root of the node in ``node_col``."""
    lookup_df = roots_df.withColumnRenamed("node", node_col)
    joined_df = df.join(lookup_df, lookup_df.drop("root").columns, "left")
    return joined_df.withColumn(f"{node_col}_root", F.coalesce("root", node_col)).drop(
        "root"
    )
