"""Helpers for running vectorized code on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.session import get_default_parallelism
from yardlake.storage.files import Folder
from yardlake.storage.scratch import new_scratch_path

BLOCK_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_to:
            folder = Folder(spark, new_scratch_path(spark))
            folder.publish("yardlake-tasks.zip", _zip_library())
            sc.addPyFile(f"{folder.path}/yardlake-tasks.zip")
            _shipped_to.add(sc.applicationId)


def batched_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to batches of a few megabytes."""
    prepare_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, blocks(batch))

    # Mark as nondeterministic so the optimizer cannot duplicate the call wherever it is referenced.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting input batches to a few megabytes."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(block for batch in batches for block in blocks(batch)),
        schema,
    )


def blocks(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = 2 * BLOCK_BYTES
) -> Iterator:
    """Yield non-empty slices of at most ``max_bytes``. A single row may exceed the limit."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from blocks(batch[: len(batch) // 2], max_bytes)
        yield from blocks(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def merge_batches(
    batches: Iterator[pa.RecordBatch], max_batches: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate up to ``max_batches`` at a time, flushing early above 1.5 x ``BLOCK_BYTES``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            len(buffer) == max_batches
            or sum(b.nbytes for b in buffer) > 1.5 * BLOCK_BYTES
        ):
            merged, buffer = pa.concat_batches(buffer), []
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def choose_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that bounds partition size, increased to make use of idle cores."""
    min_partitions = total_size / max_partition_size
    return int(
        max(
            np.ceil(min_partitions),
            min(get_default_parallelism(spark), np.ceil(16 * min_partitions)),
            1,
        )
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` has fewer partitions than the default parallelism."""
    parallelism = get_default_parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def _zip_library() -> bytes:
    package = Path(__file__).resolve().parents[1]
    if zipfile.is_zipfile(package.parent):
        return package.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
