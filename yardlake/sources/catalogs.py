"""Reader for the manually maintained CSV catalogs of games, plays and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 with a header row; leading and trailing whitespace in fields is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with a header row as string columns. Empty fields are null."""
    return spark.read.options(**CSV_OPTIONS).csv(path)
