"""Replay archived rows, unchanged, in their original source format.

This lets backfills and test runs use the same readers and jobs as live data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.session import read_with_small_splits
from yardlake.sources.archive import MAX_BATCH_BYTES
from yardlake.sources.catalogs import CSV_OPTIONS

# Each replay batch becomes one micro-batch, which is reprocessed in full after a failure.
MAX_BATCH_ROWS = 500_000_000


def split_into_batches(
    df: DataFrame, arrival_column: str, min_batches: int = 2
) -> list[DataFrame]:
    """Split the rows into similarly sized batches, ordered by a non-null timestamp column."""
    return _split_by_arrival_time(
        df, arrival_column, max(min_batches, math.ceil(df.count() / MAX_BATCH_ROWS))
    )


def split_in_half(df: DataFrame, arrival_column: str) -> list[DataFrame]:
    """Split the rows into earlier and later halves by a non-null timestamp column."""
    return _split_by_arrival_time(df, arrival_column, 2)


def _split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(
        F.percentile_approx(
            F.unix_micros(arrival_column), probabilities, 50 * num_batches
        )
    )
    cutoffs = quantiles.first()[0] or [0] * num_batches
    cutoff_filters = [
        F.col(arrival_column) <= F.timestamp_micros(F.lit(cutoff))
        for cutoff in cutoffs[:-1]
    ]
    filter_pairs = zip([F.lit(False), *cutoff_filters], [*cutoff_filters, F.lit(True)])
    return [
        df.filter(~previous_filter & current_filter)
        for previous_filter, current_filter in filter_pairs
    ]


def publish_records(records: DataFrame, staging_dir: str) -> DataFrame:
    """Append records to a staging directory and return a stream of all records written there."""

    def read_stream(spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.schema(records.schema).parquet(staging_dir)

    records.write.mode("append").parquet(staging_dir)
    return read_with_small_splits(records.sparkSession, read_stream)


def write_landing_files(lines: DataFrame, landing_dir: str) -> str:
    """Write archived lines to a landing directory by source file name, splitting large files."""
    if lines.isEmpty():
        # Write one empty file, because a stream with no input files never creates its tables.
        lines.select("line").write.mode("append").text(landing_dir)
    else:
        rebalanced_df = lines.select("source_file", "line").hint(
            "rebalance", "source_file"
        )
        rebalanced_df.write.mode("append").partitionBy("source_file").text(landing_dir)
    return landing_dir


def export_catalog(df: DataFrame, path: str) -> str:
    """Write an archived catalog as CSV. The path must not already exist."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
    return path
