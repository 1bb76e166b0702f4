"""Skew-resistant window operations on ordered sequences of any length.

A window over a whole sequence sorts it in one task, which stalls when one sensor or one broker
partition holds a large share of the rows. These operators split every sequence into slices, process
each slice independently, and then reconcile the boundaries using at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardlake.functions.clock import period_number
from yardlake.operators.joins import join_null_safe
from yardlake.storage.scratch import checkpoint

SLICE = "time_slice"
SLICE_LENGTH = 300_000


def with_time_slice(
    df: DataFrame, order_col: str = "event_ms", length: int = SLICE_LENGTH
) -> DataFrame:
    """Add each row's time slice number. Slices are five minutes long by default."""
    return df.withColumn(SLICE, period_number(order_col, length))


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Add window columns that need at most ``lookback`` of history along ``order_col``.

    The trailing rows of a slice are replicated into the next one, so a single shuffle is enough.
    The window is guaranteed to include preceding rows within ``lookback``; it may include older ones.
    """
    slices_sql = f"sequence(`{order_col}` div {slice_length}, (`{order_col}` + {lookback}) div {slice_length})"
    return (
        df.withColumn(SLICE, F.explode(F.expr(slices_sql)))
        .withColumns(
            dict(build_columns(Window.partitionBy(SLICE, *keys).orderBy(order_col)))
        )
        .filter(F.col(SLICE) == period_number(order_col, slice_length))
        .drop(SLICE)
    )


def filter_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    condition: Column,
    lag_cols: Sequence[str] = (),
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Filter rows by a ``condition`` on the current and previous row, with no lookback limit.

    The previous row is exposed as the struct ``previous``, which holds ``order_col`` and ``lag_cols``
    and is null for the first row of a sequence. ``order_col`` must be unique within a sequence.
    """
    current = F.struct(order_col, *lag_cols)
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(order_col)
    candidates = (
        with_time_slice(df, order_col, slice_length)
        .withColumns(
            {
                "previous": F.lag(current).over(slice_window),
                "_next": F.lead(order_col).over(slice_window),
            }
        )
        .withColumn("at_border", F.col("previous").isNull() | F.col("_next").isNull())
        .filter(F.col("at_border") | condition)
    )
    boundary_window = Window.partitionBy("_lane", *keys).orderBy(order_col)
    return (
        _with_boundary_partition(candidates)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .filter(condition)
        .select(*df.columns, "previous")
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_col: str, slice_length: int = SLICE_LENGTH
) -> DataFrame:
    """Add the 1-based row ``number``, sequence ``length`` and ``following`` value of ``order_col``."""
    sliced_df = checkpoint(with_time_slice(df, order_col, slice_length))
    sequence_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_offsets = (
        sliced_df.groupBy(SLICE, *keys)
        .agg(F.count("*").alias("_rows"), F.min(order_col).alias("_start"))
        .select(
            SLICE,
            *keys,
            (F.sum("_rows").over(sequence_window) - F.col("_rows")).alias("_before"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("length"),
            F.lead("_start").over(sequence_window).alias("_next_start"),
        )
    )
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(order_col)
    return join_null_safe(sliced_df, slice_offsets, [SLICE, *keys]).select(
        *df.columns,
        (F.col("_before") + F.row_number().over(slice_window)).alias("number"),
        "length",
        F.coalesce(F.lead(order_col).over(slice_window), "_next_start").alias(
            "following"
        ),
    )


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_length: int = SLICE_LENGTH,
) -> DataFrame:
    """Add the struct ``state``: the latest of ``states`` at or before each row, or null if none exists.

    The inputs are unioned and sorted instead of joined, which avoids a many-to-many row explosion
    on hot keys. ``order_col`` must be unique among the states of a sequence.
    """
    state = F.struct(order_col, *states.drop(*keys, order_col).columns).alias("state")
    combined_df = df.withColumn("_asks", F.lit(True)).unionByName(
        states.select(*keys, order_col, state), allowMissingColumns=True
    )
    timeline = checkpoint(with_time_slice(combined_df, order_col, slice_length))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_states = (
        timeline.groupBy(SLICE, *keys)
        .agg(F.max("state").alias("state"))
        .select(SLICE, *keys, F.max("state").over(preceding_window).alias("_inherited"))
    )
    running_window = Window.partitionBy(SLICE, *keys).orderBy(
        order_col, F.asc_nulls_first("_asks")
    )
    filled_df = timeline.withColumn(
        "state", F.max("state").over(running_window)
    ).filter("_asks")
    return join_null_safe(filled_df, prior_states, [SLICE, *keys]).select(
        *df.columns, F.coalesce("state", "_inherited").alias("state")
    )


@dataclass(frozen=True)
class Runs:
    """Find maximal runs of consecutive rows that share a ``state`` and are at most ``max_gap`` apart.

    This is a gaps-and-islands query. Each run has the ``by`` columns, ``state``, ``start_ms``,
    ``end_ms``, ``samples`` and one column for each entry of ``sums`` and ``maxima``. The values of
    those mappings, ``state`` and ``keep`` (a filter on completed runs) are SQL expressions.
    """

    by: Sequence[str]
    state: str = "true"
    max_gap: int | None = None
    keep: str = "true"
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    order: str = "event_ms"
    slice_length: int = SLICE_LENGTH

    def find(self, df: DataFrame) -> DataFrame:
        return self.stitch(self.fragments(df))

    def fragments(self, df: DataFrame) -> DataFrame:
        """Return the runs within each slice. They depend only on that slice, so streams persist them."""
        time = F.col(self.order)
        slice_window = Window.partitionBy(SLICE, *self.by).orderBy(time)
        flagged_df = df.withColumns(
            {
                SLICE: period_number(self.order, self.slice_length),
                "state": F.expr(self.state),
            }
        ).withColumns(
            {
                "_first": F.lag(time).over(slice_window).isNull(),
                "_last": F.lead(time).over(slice_window).isNull(),
                "_continues": self._continues(slice_window, time, time),
            }
        )
        return (
            flagged_df.withColumn("start_ms", _run_start(slice_window, time))
            .groupBy(SLICE, *self.by, "start_ms", "state")
            .agg(
                F.max(time).alias("end_ms"),
                F.count("*").alias("samples"),
                *(
                    F.sum(F.expr(value)).alias(name)
                    for name, value in self.sums.items()
                ),
                *(
                    F.max(F.expr(value)).alias(name)
                    for name, value in self.maxima.items()
                ),
                F.bool_or("_first").alias("opens_slice"),
                F.bool_or(F.col("_first") | F.col("_last")).alias("at_border"),
            )
            .filter(F.col("at_border") | F.expr(self.keep))
        )

    def stitch(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments of the same run across slice boundaries."""
        start = F.col("start_ms")
        boundary_window = Window.partitionBy("_lane", *self.by).orderBy(start)
        continues_run = F.col("opens_slice") & self._continues(
            boundary_window, start, F.col("end_ms")
        )
        return (
            _with_boundary_partition(fragments)
            .withColumn("_continues", continues_run)
            .withColumn("start_ms", _run_start(boundary_window, start))
            .groupBy(*self.by, "state", "start_ms")
            .agg(
                *(F.max(name).alias(name) for name in ("end_ms", *self.maxima)),
                *(F.sum(name).alias(name) for name in ("samples", *self.sums)),
            )
            .filter(self.keep)
        )

    def _continues(self, window: WindowSpec, start: Column, end: Column) -> Column:
        gap = start - F.lag(end).over(window)
        within_max_gap = (
            gap.isNotNull() if self.max_gap is None else gap <= self.max_gap
        )
        same_state = F.col("state").eqNullSafe(F.lag("state").over(window))
        return F.coalesce(within_max_gap & same_state, F.lit(False))


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], counter_col: str, slice_length: int = 1 << 24
) -> DataFrame:
    """Return the gaps in a counter as ``first_missing`` to ``last_missing``. Duplicates are allowed.

    Values are packed into 64-bit bitmaps before the shuffle, and only those that begin or end
    a contiguous range within their bitmap are sorted.
    """
    bitmaps = df.groupBy(*keys, F.expr(f"shiftright(`{counter_col}`, 6) AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int(`{counter_col}` & 63))) AS bits")
    )
    endpoints = (
        bitmaps.withColumn(
            "inner_bits", F.expr("shiftleft(bits, 1) & shiftrightunsigned(bits, 1)")
        )
        .withColumn("bit", F.explode(F.expr("sequence(0, 63)")))
        .filter("bit_get(bits & ~inner_bits, bit) = 1")
        .select(
            *keys,
            F.expr("word * 64 + bit AS present"),
            F.expr("bit_get(shiftleft(bits, 1), bit) = 0 AS begins"),
        )
    )
    after_gap = F.expr("begins AND previous.present + 1 < present")
    return filter_with_previous(
        endpoints, keys, "present", after_gap, slice_length=slice_length
    ).select(
        *keys,
        F.expr("previous.present + 1 AS first_missing"),
        F.expr("present - 1 AS last_missing"),
    )


def _with_boundary_partition(df: DataFrame) -> DataFrame:
    """Add the window partition key ``_lane``: null for boundary rows, otherwise the slice number."""
    return df.withColumn("_lane", F.when(~F.col("at_border"), F.col(SLICE)))


def _run_start(window: WindowSpec, time: Column) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(F.when(~F.col("_continues"), time)).over(running_window)
