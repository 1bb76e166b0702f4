"""Exact ranks, medians and percentiles without sorting a whole group in one task.

Values are counted and then assigned to narrow logarithmic bins. Cumulative counts over a group's
bins give each bin's rank offset, so only the distinct values of one bin are ever sorted together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlake.operators.joins import join_null_safe

_BANDS_PER_LOG_UNIT = 1024


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``frequency``) of each non-null value per group."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("frequency")
    )


def values_at_ranks(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_exprs: Mapping[str, str],
) -> DataFrame:
    """Return the values at the given ascending ranks for each group of a histogram.

    ``rank_exprs`` maps output columns to SQL expressions for 1-based ranks in terms of the group
    size ``total``; for example, ``(total + 1) div 2`` is the lower median.
    """

    def contains_rank(rank_expr: str) -> Column:
        return F.expr(f"({rank_expr}) BETWEEN below + 1 AND below + frequency")

    bin_filter = reduce(or_, map(contains_rank, rank_exprs.values()))
    cumulative_df = _with_cumulative_counts(
        histogram_df, group_cols, value_col, bin_filter
    )
    return cumulative_df.groupBy(*group_cols).agg(
        *(
            F.max(F.when(contains_rank(rank_expr), F.col(value_col))).alias(name)
            for name, rank_expr in rank_exprs.items()
        )
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's 1-based ascending rank within its group. Ties share a rank and leave gaps."""
    cumulative_df = _with_cumulative_counts(
        histogram(df, group_cols, value_col), group_cols, value_col, F.lit(True)
    )
    ranks_df = cumulative_df.select(
        *group_cols, value_col, (F.col("below") + 1).cast("int").alias(output_col)
    )
    return join_null_safe(df, ranks_df, [*group_cols, value_col], "left")


def _with_cumulative_counts(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bin_filter: Column,
) -> DataFrame:
    """Return the histogram rows in matching bins, with the count ``below`` and group ``total``."""
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    )
    binned_df = histogram_df.withColumn("band", bin_index)
    bins_df = (
        binned_df.groupBy(*group_cols, "band")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("below", _frequency_before(group_cols, "band"))
        .withColumn("total", F.sum("frequency").over(Window.partitionBy(*group_cols)))
        .filter(bin_filter)
        .drop("frequency")
    )
    return join_null_safe(binned_df, bins_df, [*group_cols, "band"]).withColumn(
        "below", F.col("below") + _frequency_before([*group_cols, "band"], value_col)
    )


def _frequency_before(group_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("frequency").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("frequency")
