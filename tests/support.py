"""Helpers for locating test data, querying DuckDB and comparing results."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from itertools import product, zip_longest
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from yardlake.queries.sql import statement

_COMPOUND_TYPES = (dict, list, tuple, datetime)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parametrize_queries(queries: str | list[str], *archives: str):
    """Parametrize a test to run on the ``result`` of every (query, archive) combination."""
    names = [queries] if isinstance(queries, str) else queries
    return pytest.mark.parametrize(("query", "archive"), list(product(names, archives)))


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return query_duckdb(data_dir, statement(name))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def select_columns(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Count the rows all tasks read from storage while ``job`` runs, including eager scans."""
    return _sum_stage_metric(spark, job, lambda stage: stage.inputRecords())


def count_rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Count the shuffle records written by all tasks while ``job`` runs."""
    return _sum_stage_metric(spark, job, lambda stage: stage.shuffleWriteRecords())


def _sum_stage_metric(
    spark: SparkSession, job: Callable[[], object], get_metric: Callable
) -> int:
    sc = spark.sparkContext._jsc.sc()

    def collect_stage_metrics() -> dict[int, int]:
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        metrics = {}
        while stages.hasNext() and (stage := stages.next()).stageId() > last_stage_id:
            metrics[stage.stageId()] = get_metric(stage)
        return metrics

    last_stage_id = -1
    last_stage_id = max(collect_stage_metrics(), default=-1)
    job()
    return sum(collect_stage_metrics().values())


def assert_rows_subset(actual: list, allowed: list) -> None:
    assert set(map(_to_hashable, actual)) <= set(map(_to_hashable, allowed))


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        Counter(
            map(_to_hashable, records(side) if isinstance(side, DataFrame) else side)
        )
        for side in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key) for diff in (left - right, right - left)
    )
    for actual_row, expected_row in zip_longest(unexpected, missing):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row!r:.900}\nwanted {expected_row!r:.900}"


def _to_hashable(value):
    """Convert a row to a hashable form, keeping field names and converting timestamps to UTC."""
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    if isinstance(value, dict):
        return (_to_hashable(value.values()), ",".join(value))
    return tuple(
        [
            _to_hashable(item) if isinstance(item, _COMPOUND_TYPES) else item
            for item in value
        ]
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if value is None:
        return (0,)
    return (1, round(value, 7) if isinstance(value, float) else value)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return a == b
