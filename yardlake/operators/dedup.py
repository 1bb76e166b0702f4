"""Deduplication and top-N selection per key.

Spark applies a filter on a window rank both before and after the shuffle, so a key with millions
of duplicates shuffles only its top rows from each task. Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` so reruns are deterministic."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def tied_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows per key by ``order_by``, including ties."""
    ranked_df = df.withColumn(
        "_place", F.rank().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("_place") == 1).drop("_place")


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]
