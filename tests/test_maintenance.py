from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from yardlake.jobs import maintenance
from yardlake.storage.tables import TableSpec

SPEC = TableSpec("tracks", "silver", "It's a table for tests.", "game", key=("id",))


@pytest.fixture
def table(spark, warehouse):
    """Create a skewed table with a small game and a large one; one player has a third of the rows."""
    df = spark.range(30_000).selectExpr(
        "if(id < 300, 'small', 'hot') AS game",
        "if(id % 3 = 0, 50, pmod(hash(id), 100)) AS player",
        "xxhash64(id) AS id",
    )
    return warehouse.table(SPEC).replace(df, rows_per_file=2000)


def test_compaction_splits_skewed_partition_into_balanced_disjoint_ranges(table):
    before = to_sorted_tuples(table.read())
    file_stats = (
        maintenance.compact(table, ["player"], file_bytes=40_000)
        .read("file")
        .groupBy("game", "file")
        .agg(
            F.min("player").alias("low"),
            F.max("player").alias("high"),
            F.count("*").alias("n"),
        )
    )
    hot_ranges = to_sorted_tuples(file_stats.filter("game = 'hot'"), "low", "high", "n")
    assert 4 < len(hot_ranges) < 15 and file_stats.filter("game = 'small'").count() == 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(hot_ranges))
    assert max(row_count for _, _, row_count in hot_ranges) < 7000
    assert to_sorted_tuples(table.read()) == before


def test_statistics_reflect_upsert_and_refresh(table):
    table.upsert(table.read().limit(0), replacing=table.read().filter("game = 'small'"))
    assert to_sorted_tuples(maintenance.analyze(table), "table_name", "row_count") == [
        ("tracks", 29_700)
    ]
    table.replace(table.read().limit(300))
    assert to_sorted_tuples(maintenance.analyze(table), "row_count") == [(300,)]


def test_compaction_preserves_last_batch_id(spark, warehouse):
    log = warehouse.table(
        TableSpec("log", "bronze", "A table for tests.", split_by="id % 2")
    )
    for batch_id in range(3):
        log.append(spark.range(4), batch_id)
    maintenance.compact(log, ["id"]).append(spark.range(4), 2)
    assert (log.read().count(), maintenance.list_data_files(log).count()) == (12, 1)
    assert log.append(spark.range(4), 3).read_near(spark.range(1)).count() == 14


def test_compaction_sorts_highly_compressible_rows_in_parallel(table):
    before = to_sorted_tuples(table.read())
    clustered = maintenance.compact(table, ["player", "id"], file_rows=5000).read(
        "file"
    )
    assert (
        max(
            row_count
            for _, row_count in to_sorted_tuples(clustered.groupBy("file").count())
        )
        < 7500
    )
    assert to_sorted_tuples(table.read()) == before
