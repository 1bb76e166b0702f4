"""Detect and handle data skew before shuffling a whole group into one task.

Most groups are small and cheapest to process in a single task, but a stuck clock or a shared id
can produce an arbitrarily large one. Groups are therefore counted first, which reads only the key
columns and shuffles only counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.operators.joins import broadcast_if_small, join_null_safe
from yardlake.session import get_default_parallelism
from yardlake.storage.scratch import checkpoint

GroupJob = Callable[[DataFrame], DataFrame]

# The hot-key threshold is a quarter of the rows per core, clamped to these bounds.
NEVER_HOT_ROWS = 10_000
ALWAYS_HOT_ROWS = 2_000_000
_GROUPS_PER_CORE = 4

# Number of samples that one task can sort several times without spilling.
TASK_ROWS = 500_000

_SALT_BUCKETS = 32
_MAX_COUNTED_VALUES = 4096


def repartition_unless_skewed(
    df: DataFrame, key: Sequence[str], sizes: tuple[int, int] | None = None
) -> DataFrame:
    """Repartition by ``key`` unless there is a hot key.

    Later windows and aggregations within the key then need no further shuffle. Skewed data is
    returned unchanged, so each step shuffles on its own, finer key. ``sizes`` holds the row counts
    of the largest group and of the whole DataFrame, and is computed if omitted.
    """
    max_group_size, total = sizes or _group_sizes(df, key)
    return (
        df
        if is_hot(df.sparkSession, max_group_size, total)
        else repartition_by_row_count(df, key, total)
    )


def is_hot(spark: SparkSession, size: int, total: int) -> bool:
    """Return whether a group with ``size`` of the ``total`` rows is too large for one task."""
    threshold = total / (get_default_parallelism(spark) * _GROUPS_PER_CORE)
    return size > min(max(threshold, NEVER_HOT_ROWS), ALWAYS_HOT_ROWS)


def repartition_by_row_count(
    df: DataFrame, key: Sequence[str], total: int
) -> DataFrame:
    """Repartition up to ``total`` rows by ``key``, with about ``TASK_ROWS`` or fewer per task.

    AQE would size the partitions by compressed bytes, which are a poor proxy for memory use.
    """
    if total <= TASK_ROWS:
        return df.repartition(*key)
    parallelism = get_default_parallelism(df.sparkSession)
    return df.repartition(
        parallelism * math.ceil(total / (parallelism * TASK_ROWS)), *key
    )


def count_top_values(df: DataFrame, column: str) -> dict:
    """Return row counts for the most frequent values of a column, computed in one pass."""
    counts_df = df.groupBy(column).count().orderBy(F.desc("count"), column)
    return dict(counts_df.limit(_MAX_COUNTED_VALUES).collect())


def salt(sizes: Mapping, column: str, row_key: Sequence[str]) -> Column:
    """Return a salt that spreads hot values of ``column`` across buckets and is 0 for the rest.

    ``sizes`` comes from ``count_top_values``. A hot value has over 1/32 of the rows, so few qualify.
    """
    bucket_size = max(sum(sizes.values()) / _SALT_BUCKETS, NEVER_HOT_ROWS)
    bucket_counts = (
        F.when(F.col(column).eqNullSafe(value), math.ceil(size / bucket_size))
        for value, size in sizes.items()
        if size > bucket_size
    )
    return F.pmod(F.xxhash64(*row_key), F.coalesce(*bucket_counts, F.lit(1)))


def dispatch_by_group_size(
    df: DataFrame,
    key: Sequence[str],
    limit: int,
    small: GroupJob,
    large: GroupJob,
    at_most: int | None = None,
) -> DataFrame:
    """Apply ``small`` to groups of at most ``limit`` rows and ``large`` to the rest.

    The ``large`` branch is left out of the plan if no group needs it. If ``df`` is expensive to
    compute, pass ``at_most``, a known upper bound on group size: ``df`` is then checkpointed and
    counted only if that bound exceeds ``limit``. When groups are counted, the input to ``small``
    is repartitioned by key into partitions of bounded size.
    """
    if at_most is not None:
        if at_most <= limit:
            return small(df)
        df = checkpoint(df)
    max_group_size, total = _group_sizes(df, key)
    if max_group_size <= limit:
        return small(repartition_by_row_count(df, key, total))
    oversized_keys_df = (
        df.groupBy(*key).count().filter(F.col("count") > limit).drop("count")
    )
    hot_keys_df = broadcast_if_small(checkpoint(oversized_keys_df))
    large_groups_df = checkpoint(join_null_safe(df, hot_keys_df, key, "left_semi"))
    small_groups_df = repartition_by_row_count(
        join_null_safe(df, hot_keys_df, key, "left_anti"), key, total
    )
    return small(small_groups_df).unionByName(large(large_groups_df))


def _group_sizes(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the largest group size, which hash collisions can only inflate, and the row count."""
    counts_df = df.groupBy(F.xxhash64(*key)).count()
    max_group_size, total = counts_df.agg(F.max("count"), F.sum("count")).first()
    return max_group_size or 0, total or 0
