"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory that executors share. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="yardlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/yardlake-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that plans that reuse or iterate on them don't recompute."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but for large data: write Parquet for compression and scan pruning."""
    return _materialize_to_parquet(new_scratch_path(rows.sparkSession), rows)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but delete the scratch directory when the ``with`` block exits."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(rows.sparkSession)
    materialized_df = _materialize_to_parquet(scratch_dir, rows)
    try:
        yield materialized_df
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
