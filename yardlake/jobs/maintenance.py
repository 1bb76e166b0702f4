"""Table maintenance: compaction, clustering and statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.operators.groups import TASK_ROWS
from yardlake.operators.layout import with_z_order
from yardlake.session import get_default_parallelism
from yardlake.storage.partitions import HIVE_DEFAULT_PARTITION
from yardlake.storage.tables import Table

TARGET_FILE_BYTES = 256 << 20
# One task sorts each file, and highly compressible rows would overload it well below the byte target.
TARGET_FILE_ROWS = 2 * TASK_ROWS


def list_data_files(table: Table) -> DataFrame:
    """List each data file's ``path``, ``length`` and partition ``folder`` without decoding rows."""
    metadata_exprs = ("_metadata.file_path AS path", "_metadata.file_size AS length")
    return (
        table.spark.table(table.files().name)
        .selectExpr(*metadata_exprs, _folder(table))
        .distinct()
    )


def compact(
    table: Table,
    cluster_by: Sequence[str],
    target: Table | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    file_rows: int = TARGET_FILE_ROWS,
) -> Table:
    """Compact a table, in place or into ``target``, sorting its files by ``cluster_by``.

    Multiple columns are Z-ordered. Parts and micro-batches are merged, and readers see the old
    files until the new ones are complete. A partition that fits in one file is written as one;
    larger ones are range-partitioned, and a single value too large for one file is split as well.
    """
    partition_col = (target or table).spec.partition_by
    if partition_col not in (None, table.spec.partition_by):
        raise ValueError(
            "compaction keeps or removes a partitioning, but does not change it"
        )
    row_weights = table.spark.table(table.files().name).selectExpr(
        _folder(table), "1 AS length"
    )
    files_by_bytes, oversized_by_bytes = _estimate_file_count(
        list_data_files(table), file_bytes
    )
    files_by_rows, oversized_by_rows = _estimate_file_count(row_weights, file_rows)
    num_ranges, oversized_partitions = max(
        files_by_bytes, files_by_rows, min_files
    ), sorted({*oversized_by_bytes, *oversized_by_rows})
    if partition_col and not oversized_partitions:
        num_ranges = max(num_ranges, get_default_parallelism(table.spark))

    def cluster_rows(df: DataFrame) -> DataFrame:
        tiebreaker = F.xxhash64(*df.columns)
        if len(cluster_by) > 1:
            df = with_z_order(df, cluster_by, num_ranges, "_order")
        else:
            df = df.withColumn("_order", F.col(cluster_by[0]))
        range_keys, sort_cols = [F.col("_order"), tiebreaker], ["_order"]
        if partition_col:
            is_oversized = F.coalesce(
                partition_col, F.lit(HIVE_DEFAULT_PARTITION)
            ).isin(oversized_partitions)
            range_keys = [
                F.col(partition_col),
                *(F.when(is_oversized, key) for key in range_keys),
            ]
            sort_cols = [partition_col, *sort_cols]
        return (
            df.repartitionByRange(num_ranges, *range_keys)
            .sortWithinPartitions(*sort_cols)
            .drop("_order")
        )

    return (
        target.replace(table.read(), layout=cluster_rows)
        if target
        else table.rewrite(cluster_rows)
    )


def analyze(table: Table) -> DataFrame:
    """Compute the table's row count and size, store them in the catalog and return them."""
    table_name = table.files().name
    table.spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS")
    description = table.spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")
    return description.filter("col_name = 'Statistics'").select(
        F.lit(table.spec.name).alias("table_name"),
        F.regexp_extract("data_type", "([0-9]+) rows", 1)
        .cast("long")
        .alias("row_count"),
        F.regexp_extract("data_type", "([0-9]+) bytes", 1)
        .cast("long")
        .alias("size_bytes"),
    )


def _folder(table: Table) -> str:
    return f"nvl({table.spec.partition_by or 'NULL'}, '{HIVE_DEFAULT_PARTITION}') AS folder"


def _estimate_file_count(df: DataFrame, size_per_file: int) -> tuple[int, list[str]]:
    """Return the file count for the total ``length`` and the partitions that exceed one file."""
    total_size, oversized_partitions = (
        df.groupBy("folder")
        .agg(F.sum("length").alias("size"))
        .agg(
            F.sum("size"),
            F.collect_list(F.when(F.col("size") > size_per_file, F.col("folder"))),
        )
        .first()
    )
    return math.ceil((total_size or 0) / size_per_file), oversized_partitions
