"""Spark session utilities."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
# During a sort, samples expand to roughly 20x their Parquet size.
SMALL_SPLIT_BYTES = 16 << 20

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default, this type has the statistics that scans need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches repeat the same plans, so reuse generated code across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "yardlake") -> SparkSession.Builder:
    """Return a session builder with the recommended options, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_OPTIONS)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def clone_session(spark: SparkSession, options: Mapping[str, object]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides. ``spark`` is unchanged."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **options}.items():
        # Copy non-Spark options too, since they may hold file system credentials.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Return the DataFrame bound to another session in the same Spark application."""
    view_name = f"yardlake_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with input splits small enough for a task to sort without spilling.

    Split size comes from the session that opens the scan, so the caller's config is not modified.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SMALL_SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SMALL_SPLIT_BYTES // 16,
    }
    options = {
        name: min(limit, _parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    return bind_to_session(spark, read(clone_session(spark, options)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], types: Mapping[str, str]
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(types[name]).alias(name)
                for name, value in zip(types, row)
            )
        )
        for row in rows
    ]
    return spark.tvf.inline(F.array(*structs))


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
