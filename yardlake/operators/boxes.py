"""Exact, distributed nearest-neighbour search implemented as a series of equi-joins.

Points are recursively split at quantiles into cells, and each cell is summarised by its bounding
box. Each query point first descends greedily to one leaf cell to get an upper bound on its search
radius. A second traversal visits only the boxes within that radius, so the query is compared with
a few small cells instead of every point. No step collects the data on a single machine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlake.functions.evaluation import pushdown_barrier
from yardlake.functions.geometry import vector_norm
from yardlake.operators.joins import broadcast_if_small, size_in_bytes
from yardlake.session import get_default_parallelism
from yardlake.storage.scratch import checkpoint

CELL_SIZE = 64

# Each level bisects a cell up to four times and appends one hex digit to the child cell ids.
_SPLIT_DEPTH = 4
_FAN_OUT = 1 << _SPLIT_DEPTH
_QUANTILE_ACCURACY = 200
_ROWS_PER_TASK = 50_000

# Resolves a box or point field by name, from either a top-level column or a struct.
FieldAccessor = Callable[[str], Column]


class BoxTree:
    """Spatial index that splits each group along ``axes`` into cells of up to ``cell_size`` points.

    If ``side_col`` is given, queries ignore points on their own side. Points must be distinct, and
    the group, axis and side columns must not be null.
    """

    def __init__(
        self,
        points_df: DataFrame,
        group_cols: Sequence[str],
        axes: Sequence[str],
        side_col: str | None = None,
        cell_size: int = CELL_SIZE,
    ):
        self._group = list(group_cols)
        self._axes = list(axes)
        self._side = side_col
        self._cell = [*group_cols, "cell"]
        self._bounded = [*axes, side_col] if side_col else list(axes)
        self._cell_size = cell_size
        self._depth = 0
        self._points = checkpoint(
            points_df.repartition(_task_count(points_df)).withColumn(
                "cell", _root_cell()
            )
        )
        # Size bound: there are never more boxes than points, and each box stores two corners.
        self._most_bytes = 2 * size_in_bytes(self._points)
        while not (oversized_df := checkpoint(self._overfull_cells())).isEmpty():
            self._points = checkpoint(self._split(oversized_df))
            self._depth += 1
        cells_df = checkpoint(self._cells())
        self._levels = [
            self._boxes(cells_df, level) for level in range(1, self._depth + 1)
        ]

    def candidates(
        self, queries_df: DataFrame, k: int = 1, slack: float = 0.0
    ) -> DataFrame:
        """Pair each query with a small candidate set that includes its ``k`` nearest points.

        ``queries_df`` has the group columns and a ``seeker`` struct holding the axes and the side.
        ``slack`` widens the search radius so that the caller can resolve near ties. Each pair
        includes its ``distance`` and the partitioning key ``seeker_hash``.
        """
        if self._side and k > 1:
            raise ValueError("a search by side finds one point per seeker")
        within_radius = F.col("distance") <= F.col("reach") + slack
        query_window = Window.partitionBy("seeker_hash", *self._group, "seeker")

        hashed_df = queries_df.withColumn(
            "seeker_hash", F.xxhash64(*self._group, "seeker")
        )
        frontier_df = self._with_first_reach(
            hashed_df.repartition(_task_count(queries_df), "seeker_hash"), k
        )
        for boxes_df in self._levels:
            nearby_df = (
                frontier_df.withColumnRenamed("cell", "parent")
                .join(self._lookup(boxes_df), [*self._group, "parent"])
                .filter(self._has_other_side(F.col))
                .withColumn("distance", pushdown_barrier(self._to_near_edge(F.col)))
                .filter(within_radius)
            )
            if self._side:
                # The initial radius can be loose if a nearby box has opponents only at its far end.
                # Tighten it: every remaining box has an opponent no farther than its far corner.
                upper_bound = F.min(self._to_far_corner(F.col)).over(query_window)
                nearby_df = nearby_df.withColumn(
                    "reach", F.least("reach", upper_bound)
                ).filter(within_radius)
            frontier_df = nearby_df.select(*frontier_df.columns)
        return (
            frontier_df.join(self._lookup(self._points), self._cell)
            .withColumn("distance", pushdown_barrier(self._to_point(F.col)))
            .filter(within_radius)
            .drop("cell", "reach")
        )

    def _with_first_reach(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return the queries at the root cell, with an initial search radius from a nearby leaf."""

        def score_box(box: Column) -> Column:
            is_eligible = self._has_other_side(box.getField) & (
                box["fullest_cell"] >= k
            )
            sort_key = F.struct(
                self._to_near_edge(box.getField), box["cell"].alias("cell")
            )
            return F.when(is_eligible, sort_key)

        def join_cell_contents(
            assigned_df: DataFrame, children_df: DataFrame, parent_col: str
        ) -> DataFrame:
            contents_df = children_df.groupBy(
                *self._group, F.col(parent_col).alias("cell")
            ).agg(
                F.collect_list(F.struct(*children_df.drop(*self._group).columns)).alias(
                    "contents"
                )
            )
            return assigned_df.join(self._lookup(contents_df), self._cell, "left")

        assigned_df = queries_df.withColumn("cell", _root_cell())
        for boxes_df in self._levels:
            best_cell = pushdown_barrier(
                F.array_min(F.transform("contents", score_box))["cell"]
            ).alias("cell")
            assigned_df = join_cell_contents(assigned_df, boxes_df, "parent").select(
                *queries_df.columns, best_cell
            )
        distances = F.transform(
            "contents", lambda point: self._to_point(point.getField)
        )
        kth_distance = F.get(F.sort_array(F.array_compact(distances)), k - 1)
        radius = pushdown_barrier(F.coalesce(kth_distance, F.lit(float("inf")))).alias(
            "reach"
        )
        coords_df = self._points.select(*self._cell, *self._bounded)
        return join_cell_contents(assigned_df, coords_df, "cell").select(
            *queries_df.columns, _root_cell(), radius
        )

    def _overfull_cells(self) -> DataFrame:
        """Return oversized cells with their per-axis quantiles (``cuts``) and splits (``halvings``).

        Each split bisects the currently widest axis, since compact cells have the fewest
        neighbours. A split corresponds to one ``bit`` of a point's quantile index on that ``axis``.
        """
        percentiles_sql = ", ".join(
            f"{index / _FAN_OUT}D" for index in range(1, _FAN_OUT)
        )
        quantiles_sql = ", ".join(
            f"percentile_approx(`{axis}`, array({percentiles_sql}), {_QUANTILE_ACCURACY})"
            for axis in self._axes
        )
        sorted_splits_sql = f"""sort_array(flatten(transform(cuts, (along, axis) ->
            transform(sequence(0, {_SPLIT_DEPTH - 1}), bit -> named_struct(
                'width', (array_max(along) - array_min(along)) * pow(2, bit),
                'bit', bit,
                'axis', axis
            ))
        )), false)"""
        num_splits_sql = (
            f"least({_SPLIT_DEPTH}, int(ceil(log2(1.5 * members / {self._cell_size}))))"
        )
        return (
            self._points.groupBy(*reversed(self._cell))
            .agg(
                F.count("*").alias("members"), F.expr(f"array({quantiles_sql}) AS cuts")
            )
            .filter(F.col("members") > self._cell_size)
            .withColumn(
                "halvings", F.expr(f"slice({sorted_splits_sql}, 1, {num_splits_sql})")
            )
        )

    def _split(self, oversized_df: DataFrame) -> DataFrame:
        """Assign every point to a child cell, splitting by hash where no axis separates them."""
        row_hash = F.xxhash64(*self._points.columns)

        def append_split_bit(acc: Column, split: Column) -> Column:
            axis = split["axis"]
            value = F.col("spot")[axis]
            # A quantile boundary equal to the value contributes 0.5 to the rank.
            quantile_rank = F.aggregate(
                F.col("cuts")[axis],
                F.lit(0.0),
                lambda rank, boundary: rank + (F.signum(value - boundary) + 1) / 2,
            )
            split_bit = F.when(
                split["width"] > 0, F.bit_get(quantile_rank.cast("int"), split["bit"])
            )
            return acc * 2 + split_bit.otherwise(F.bit_get(row_hash, axis))

        child_index = F.zeroifnull(F.aggregate("halvings", F.lit(0), append_split_bit))
        return (
            self._points.withColumn("spot", F.array(*self._axes))
            .join(self._lookup(oversized_df), self._cell, "left")
            .withColumn("cell", F.concat("cell", F.hex(child_index)))
            .select(*self._points.columns)
            .sortWithinPartitions(*reversed(self._cell))
        )

    def _cells(self) -> DataFrame:
        return self._points.groupBy(*self._cell).agg(
            F.count("*").alias("members"),
            *(F.min(name).alias(f"low_{name}") for name in self._bounded),
            *(F.max(name).alias(f"high_{name}") for name in self._bounded),
        )

    def _boxes(self, cells_df: DataFrame, level: int) -> DataFrame:
        return (
            cells_df.groupBy(*self._group, F.substring("cell", 1, level).alias("cell"))
            .agg(
                F.max("members").alias("fullest_cell"),
                *(F.min(f"low_{name}").alias(f"low_{name}") for name in self._bounded),
                *(
                    F.max(f"high_{name}").alias(f"high_{name}")
                    for name in self._bounded
                ),
            )
            .withColumn("parent", F.substring("cell", 1, level - 1))
        )

    def _lookup(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, at_most=self._most_bytes)

    def _has_other_side(self, box: FieldAccessor) -> Column:
        if not self._side:
            return F.lit(True)
        query_side = _query_field(self._side)
        return (box(f"low_{self._side}") != query_side) | (
            box(f"high_{self._side}") != query_side
        )

    def _to_point(self, point: FieldAccessor) -> Column:
        """Return the distance from the query to the point, or null if they are on the same side."""
        distance = vector_norm(_query_field(axis) - point(axis) for axis in self._axes)
        if not self._side:
            return distance
        return F.when(point(self._side) != _query_field(self._side), distance)

    def _to_near_edge(self, box: FieldAccessor) -> Column:
        return vector_norm(
            F.greatest(below, above, F.lit(0.0))
            for below, above in self._overhangs(box)
        )

    def _to_far_corner(self, box: FieldAccessor) -> Column:
        return vector_norm(
            F.least(below, above) for below, above in self._overhangs(box)
        )

    def _overhangs(self, box: FieldAccessor) -> list[tuple[Column, Column]]:
        """Return the query's offsets below and above the box per axis, negative within a bound."""
        return [
            (
                box(f"low_{axis}") - _query_field(axis),
                _query_field(axis) - box(f"high_{axis}"),
            )
            for axis in self._axes
        ]


def _task_count(df: DataFrame) -> int:
    """Derive the task count from rows rather than bytes, as rows are small but compute-heavy."""
    return max(
        get_default_parallelism(df.sparkSession), -(-df.count() // _ROWS_PER_TASK)
    )


def _root_cell() -> Column:
    return F.lit("").alias("cell")


def _query_field(field: str) -> Column:
    return F.col(f"seeker.{field}")
