"""Readers for the landing directory, where the backup ingestion path delivers JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.session import get_default_parallelism, clone_session
from yardlake.sources.archive import MAX_BATCH_BYTES

# Spark would otherwise skip a file that is moved in with a modification time over a week old.
_MAX_FILE_AGE = "36500d"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all files currently in the landing directory into a single ``line`` column."""
    return spark.read.text(landing_dir, recursiveFileLookup=True).toDF("line")


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream each ``line`` once, with its ``source_file`` name and full ``source_path``.

    A large file may be delivered as part files in a directory named ``source_file=<name>``.
    """
    # Cap listing parallelism: by default Spark runs one task per directory on every micro-batch.
    listing_session = clone_session(
        spark, {_LISTING_PARALLELISM_SETTING: get_default_parallelism(spark)}
    )
    text_df = listing_session.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
    ).text(landing_dir)
    return text_df.select(
        F.col("value").alias("line"),
        _extract_source_file_name(F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_path").alias("source_path"),
    )


def _extract_source_file_name(uri: Column) -> Column:
    partition_value = F.nullif(
        F.regexp_extract(uri, "/source_file=([^/]+)/[^/]+$", 1), F.lit("")
    )
    # Decode directory names twice: they are escaped once by the writer and again in the URI.
    return F.coalesce(
        _url_decode(_url_decode(partition_value)),
        _url_decode(F.substring_index(uri, "/", -1)),
    )


def _url_decode(encoded: Column) -> Column:
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
