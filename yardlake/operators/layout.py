"""Z-order sort keys for clustering rows on multiple columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANK_BITS = 12
_SPARE_RANK_BITS = 2
_SAMPLES_PER_RANK = 32


def with_z_order(
    df: DataFrame, columns: Sequence[str], num_files: int, output_col: str
) -> DataFrame:
    """Add a Z-order value with enough precision to sort the rows into ``num_files`` files.

    The value interleaves the bits of each column's quantile rank, so data types and skew do not
    matter. Quantiles are estimated from a sample of bounded size; they only affect where a row is
    stored.
    """
    target_bits = math.ceil(math.log2(num_files) / len(columns)) + _SPARE_RANK_BITS
    num_bits = min(target_bits, MAX_RANK_BITS, 62 // len(columns))
    sample_size = _SAMPLES_PER_RANK << num_bits
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample = (
        df.select(*columns).sample(fraction, seed=0).limit(2 * sample_size).collect()
    )

    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    for column, rank_col in zip(columns, rank_cols):
        values = sorted(row[column] for row in sample if row[column] is not None)
        df = _with_rank(df, column, values, num_bits, rank_col)
    interleaved_bits = (
        F.expr(
            f"shiftleft(bigint(bit_get({rank_col}, {bit})), {bit * len(rank_cols) + index})"
        )
        for index, rank_col in enumerate(rank_cols)
        for bit in range(num_bits)
    )
    return df.withColumn(output_col, reduce(add, interleaved_bits)).drop(*rank_cols)


def _with_rank(
    df: DataFrame, column: str, values: list, num_bits: int, rank_col: str
) -> DataFrame:
    """Rank by binary search on the quantiles of ``values``, one projection per bit. Nulls get 0."""
    df = df.withColumn(rank_col, F.lit(0))
    if not values:
        return df
    quantiles = F.lit(
        [values[(index * len(values)) >> num_bits] for index in range(1 << num_bits)]
    )
    for bit in reversed(range(num_bits)):
        candidate_rank = F.col(rank_col) + (1 << bit)
        in_upper_half = F.col(column) >= F.get(quantiles, candidate_rank)
        df = df.withColumn(
            rank_col, F.when(in_upper_half, candidate_rank).otherwise(F.col(rank_col))
        )
    return df
