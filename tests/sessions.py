"""Helpers for creating the test SparkSession and running queries concurrently in one session."""

from __future__ import annotations

import threading
import traceback
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import SparkSession

from yardlake.queries import entry_points
from yardlake.session import session_builder

# Thousands of tiny jobs run faster with the optimising (C2) JIT compiler disabled.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
)

# These queries publish the same table names to one database, so they must run serially.
_PUBLISH_LOCKS = dict.fromkeys(
    ["star_schema_refresh", "star_schema_catalog"], threading.Lock()
)


def start_session(catalog_folder: str) -> SparkSession:
    spark = (
        session_builder("yardlake-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "5g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", catalog_folder)
        # Use a time zone with DST and a half-hour offset to catch results that depend on it.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_queries(runs: list[tuple[str, str]], catalog_folder: str) -> dict:
    """Run each (query, data directory) pair and map it to its Arrow result, or a traceback on failure."""
    with start_session(catalog_folder) as spark, ThreadPoolExecutor(5) as pool:

        def run_query(query: str, data_dir: str) -> pa.Table | str:
            try:
                with _PUBLISH_LOCKS.get(query, nullcontext()):
                    return entry_points()[query](spark, data_dir).toArrow()
            except Exception:
                return traceback.format_exc()

        return dict(zip(runs, pool.map(run_query, *zip(*runs))))
