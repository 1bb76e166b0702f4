"""Null-safe joins and lookups with file pruning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import floor_to
from yardlake.functions.quoting import sql_name
from yardlake.storage.scratch import checkpoint

MAX_PRUNING_VALUES = 2000
MAX_PRUNING_RANGES = 40
MAX_BROADCAST_BYTES = 64 << 20
_SIEVE_WORDS = 1 << 20
_BYTES_PER_FIELD = 24
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "timestamp")


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    keys_match = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialised, possibly skewed ``df`` to a ``table`` of any size using salting.

    Rows are salted by ``row_key``, and table rows are replicated only for the salts that occur.
    A rare key therefore costs one copy, and no task receives all rows of a hot key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*row_key), F.lit(num_partitions))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def prune(
    df: DataFrame, keys_df: DataFrame, column: str, limit: int = MAX_PRUNING_VALUES
) -> DataFrame:
    """Return a superset of the rows whose ``column`` value occurs in ``keys_df``.

    Up to ``limit`` values are pushed down as a literal filter, pruning partitions and row groups.
    With more values ``df`` is returned unchanged, so callers must not rely on this to filter.
    """
    values = _collect_distinct_values(keys_df, F.col(column), limit)
    if values is None:
        return df
    predicate = F.col(column).isin(sorted(values - {None}))
    return df.filter(
        predicate | F.col(column).isNull() if None in values else predicate
    )


def prune_periods(
    df: DataFrame, keys_df: DataFrame, column: str, length: int
) -> DataFrame:
    """Like ``prune``, but filter a high-cardinality time column by periods of ``length``."""
    period_starts = _collect_distinct_values(
        keys_df, floor_to(column, length), MAX_PRUNING_RANGES
    )
    if period_starts is None:
        return df
    ranges = (
        f"BETWEEN {start} AND {start + length - 1}"
        for start in sorted(period_starts - {None})
    )
    return df.filter(
        " OR ".join(f"`{column}` {predicate}" for predicate in ("IS NULL", *ranges))
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return an upper estimate of the in-memory size of ``df``. Triggers one scan."""
    string_cols = [
        F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Add a broadcast hint to a materialised ``df`` if it is small; larger ones use a shuffle join.

    The size scan is skipped if ``at_most``, a known upper bound in bytes, is already small enough.
    """
    can_broadcast = (
        at_most <= MAX_BROADCAST_BYTES or size_in_bytes(df) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(df) if can_broadcast else df


def semi_join(
    df: DataFrame, keys_df: DataFrame, prune_on: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the rows that have a match in the materialised ``keys_df``.

    Small key sets are broadcast. Otherwise, at most the rows that pass a Bloom filter are shuffled.
    """
    for column in prune_on:
        df = prune(df, keys_df, column)
    if size_in_bytes(keys_df) <= MAX_BROADCAST_BYTES:
        return join_null_safe(df, F.broadcast(keys_df), keys_df.columns, "left_semi")
    return _join_false_positives(
        _bloom_filter_join(df, keys_df, "left_semi"), keys_df, "left_anti"
    )


def anti_join_parts(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``semi_join`` excludes: those found without a shuffle, and the few others."""
    if size_in_bytes(keys_df) <= MAX_BROADCAST_BYTES:
        return join_null_safe(
            df, F.broadcast(keys_df), keys_df.columns, "left_anti"
        ), df.limit(0)
    false_positives_df = _join_false_positives(
        _bloom_filter_join(df, keys_df, "left_semi"), keys_df, "left_semi"
    )
    return _bloom_filter_join(df, keys_df, "left_anti"), false_positives_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _bloom_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against a Bloom filter in which each key sets four bits of one word.

    The filter size is bounded. Saturation adds false positives, but never false negatives.
    """
    hash_sql = f"xxhash64({', '.join(map(sql_name, keys_df.columns))})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 24), {_SIEVE_WORDS})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in range(0, 24, 6)
    )
    mask = F.expr(" | ".join(bit_exprs))
    # Cast the keys to match df, since equal values of different types hash differently.
    key_casts = {
        name: F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    }
    bloom_df = (
        keys_df.withColumns(key_casts)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _join_false_positives(passed: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against the Bloom filter's false-positive keys, which are usually few."""
    candidate_keys_df = passed.select(*keys_df.columns).distinct()
    false_positives_df = checkpoint(
        join_null_safe(candidate_keys_df, keys_df, keys_df.columns, "left_anti")
    )
    return join_null_safe(
        passed, broadcast_if_small(false_positives_df), keys_df.columns, how
    )


def _collect_distinct_values(df: DataFrame, value: Column, limit: int) -> set | None:
    """Return all distinct values, or None if there are more than ``limit``."""
    values = {row[0] for row in df.select(value).distinct().limit(limit + 1).collect()}
    return values if len(values) <= limit else None
