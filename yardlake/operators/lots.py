"""Bucketing that lets per-key processing and the subsequent write share one shuffle.

Avoiding small files requires co-locating the rows of each table partition. A bucket holds one table
partition, or a subset of a large partition's keys. Operations that also group by the bucket column
need no further shuffle, and tables write rows that still have that column without repartitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.operators.groups import TASK_ROWS, repartition_by_row_count, is_hot

BUCKET_COLUMN = "_lot"
LOT_ROWS = TASK_ROWS // 2


def repartition_into_buckets(
    df: DataFrame,
    folder: Sequence[Column | str],
    key: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and repartition by it.

    ``folder`` identifies the table partition and must be determined by ``key``. One scan of a few
    columns counts the rows by key, or by the coarser ``group_cols``. If any group is hot, ``df`` is
    returned unchanged so that downstream steps can reduce it before any shuffle.
    """
    hashed_df = df.withColumn("_folder", F.xxhash64(*folder))
    bucket_spec = F.struct("_folder", F.ceil(F.col("size") / LOT_ROWS).alias("_lots"))
    large_partition_specs = F.to_json(
        F.collect_list(F.when(F.col("size") > LOT_ROWS, bucket_spec))
    )
    max_group_size, total, specs_json = (
        hashed_df.groupBy("_folder", F.xxhash64(*(group_cols or key)))
        .count()
        .groupBy("_folder")
        .agg(F.max("count").alias("largest"), F.sum("count").alias("size"))
        .agg(
            F.zeroifnull(F.max("largest")),
            F.zeroifnull(F.sum("size")),
            large_partition_specs,
        )
        .first()
    )
    if is_hot(df.sparkSession, max_group_size, total):
        return df
    bucket_id = F.col("_folder")
    if specs_json != "[]":
        parsed_specs = F.from_json(
            F.lit(specs_json), "array<struct<_folder: long, _lots: long>>"
        )
        hashed_df = hashed_df.join(
            F.broadcast(df.sparkSession.tvf.inline(parsed_specs)), "_folder", "left"
        )
        bucket_id = F.xxhash64(bucket_id, F.pmod(F.xxhash64(*key), "_lots"))
    return repartition_by_row_count(
        hashed_df.withColumn(BUCKET_COLUMN, bucket_id).drop("_folder", "_lots"),
        [BUCKET_COLUMN],
        total,
    )


def get_bucket_columns(df: DataFrame) -> list[str]:
    """Return the columns to add to a grouping key so that bucketed rows are not shuffled again."""
    return [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []
