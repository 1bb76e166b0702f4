"""Reader for archived inputs, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from yardlake.session import read_with_small_splits

# Caps the micro-batch size so that a large backlog is spread across several batches.
MAX_BATCH_BYTES = 256 << 30


class Archive:
    """Reads archived tables, opening each only once so that a run sees a consistent snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str, dense: bool = False) -> DataFrame:
        """Read a table, using small input splits if it is ``dense`` (highly compressed)."""
        if name not in self._opened:
            read = partial(_read_as_utc, path=f"{self.folder}/{name}.parquet")
            self._opened[name] = (
                read_with_small_splits(self.spark, read) if dense else read(self.spark)
            )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        # The braces make the path a glob, which unlike a plain path may name a single file.
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )


def _read_as_utc(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, treating TIMESTAMP_NTZ columns as UTC since some writers omit the time zone."""
    df = spark.read.parquet(path)
    utc_fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    if utc_fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(utc_fields)).parquet(path)
