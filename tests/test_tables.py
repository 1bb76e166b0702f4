from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.awkward import GAME_IDS
from tests.rows import make_df
from tests.support import (
    assert_rows_equal,
    physical_plan,
    count_rows_read,
    to_sorted_tuples,
)
from yardlake.operators.quality import Rule
from yardlake.storage import scratch
from yardlake.storage.catalog import ExternalTable
from yardlake.storage.tables import TableSpec

RULES = (Rule("positive", "v > 0"),)
SPEC = TableSpec(
    "scores", "silver", "A table for tests.", "game", ("game", "k"), RULES, "k div 10"
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, list(values), "game string, k int, v int")


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    snapshot_df = table.replace(rows(("a", 1, 1))).read()
    assert to_sorted_tuples(table.replace(rows(("b", 2, 2))).read()) == [("b", 2, 2)]
    assert to_sorted_tuples(snapshot_df) == [("a", 1, 1)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1, 1)))
    failing_df = (
        rows(("b", 2, 2))
        .repartition(2)
        .withColumn("v", F.expr("int(raise_error('lost'))"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert to_sorted_tuples(table.read()) == [("a", 1, 1)]
    assert to_sorted_tuples(table.append(rows(("c", 3, 3)), 0).read()) == [
        ("a", 1, 1),
        ("c", 3, 3),
    ]


def test_empty_table_preserves_schema(table, rows):
    assert table.replace(rows()).read().dtypes == rows().dtypes


def test_reading_unwritten_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_arbitrary_strings_round_trip_as_partition_values(table, rows):
    values = [
        (game, 1, 1)
        for game in [*GAME_IDS, "__HIVE_DEFAULT_PARTITION__", "~", "a", "A"]
    ]
    stored_df = table.replace(rows(*values)).read()
    assert_rows_equal(to_sorted_tuples(stored_df), values)
    assert to_sorted_tuples(stored_df.filter("game = ''")) == [("", 1, 1)]


def test_append_is_idempotent_for_replayed_batch(table, rows):
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.append(rows(("a", batch_id, 1)), batch_id)
    assert to_sorted_tuples(table.read(), "k") == [(k,) for k in range(5)]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 5
    assert to_sorted_tuples(table.read_batch(4)) == [("a", 4, 1)]
    with pytest.raises(ValueError, match="ahead"):
        table.append(rows(), 0)


def test_upsert_keeps_latest_row_per_key(table, rows):
    table.replace(rows(("a", 1, 1), ("a", 2, 1), (None, None, 1), ("", 1, 1)))
    table.upsert(rows(("a", 1, 2), (None, None, 2), ("b", 1, 2)))
    table.upsert(rows(("a", 1, 3), ("", 1, 3)))
    expected = [(None, None, 2), ("", 1, 3), ("a", 1, 3), ("a", 2, 1), ("b", 1, 2)]
    assert to_sorted_tuples(table.read()) == expected


def test_upserts_can_delete_and_reinsert_keys(table, rows):
    table.replace(rows(("a", 1, 1), ("a", 2, 1), ("a", 3, 1)))
    table.upsert(rows(("a", 1, -1)), replacing=rows(("a", 1, 0), ("a", 2, 0)))
    assert to_sorted_tuples(table.read()) == [("a", 3, 1)]
    assert to_sorted_tuples(table.upsert(rows(("a", 2, 9))).read()) == [
        ("a", 2, 9),
        ("a", 3, 1),
    ]


def test_upsert_requires_key(warehouse, rows):
    with pytest.raises(ValueError, match="key"):
        warehouse.table(replace(SPEC, key=())).upsert(rows())


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(rows(("a", 1, 1), ("a", 2, 1), ("a", 11, 1), ("b", 1, 1)), split=True)
    before = set(to_sorted_tuples(table.read("file"), "game", "k", "file"))
    after = set(
        to_sorted_tuples(
            table.upsert(rows(("a", 1, 2))).read("file"), "game", "k", "file"
        )
    )
    assert sorted(row[:2] for row in before & after) == [("a", 11), ("b", 1)]


def test_single_game_read_is_a_pruned_scan_after_repeated_upserts(spark, table, rows):
    table.replace(rows(*((game, k, 1) for game in "abc" for k in range(30))))
    for key in range(20):
        table.upsert(rows(("a", key, 2), ("b", key, 2)))
    game_df = table.read().filter("game = 'a'")
    assert not any(
        operator in physical_plan(game_df) for operator in ("Join", "Exchange")
    )
    assert count_rows_read(spark, game_df.collect) == 30
    assert to_sorted_tuples(game_df) == [
        ("a", k, 2 if k < 20 else 1) for k in range(30)
    ]


def test_upsert_interrupted_between_partitions_completes_on_retry(
    table, rows, monkeypatch
):
    table.replace(rows(("a", 1, 1), ("a", 11, 1), ("b", 1, 1)))
    updates_df = rows(("a", 1, 2), ("c", 1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ExternalTable, "repoint", Mock(side_effect=OSError("power cut")))
        table.upsert(updates_df)
    expected = [("a", 1, 2), ("a", 11, 1), ("b", 1, 1), ("c", 1, 2)]
    assert to_sorted_tuples(table.upsert(updates_df).read()) == expected


def test_table_is_recovered_after_catalog_entries_are_dropped(table, rows):
    table.replace(rows(("a", 1, 1), ("a", 11, 1), ("é", 1, 1), (None, 1, 1)))
    table.upsert(rows(("a", 1, 2)), replacing=rows(("a", 1, 0), (None, 1, 0)))
    table.append(rows(("b", 1, 1)), 7)
    while generations := table._generations():
        generations[0].drop()
    table.append(rows(("b", 1, 1)), 7)
    assert to_sorted_tuples(table.read()) == [
        ("a", 1, 2),
        ("a", 11, 1),
        ("b", 1, 1),
        ("é", 1, 1),
    ]


def test_published_view_preserves_ids_and_reflects_every_write(spark, warehouse, rows):
    table = replace(warehouse, database="published").table(SPEC)
    table.replace(rows(("gone", 1, 1))).replace(
        rows(*((game, 1, 1) for game in GAME_IDS))
    )
    table.upsert(rows(("one game é", 1, 2), ("", 1, 2)))
    assert_rows_equal(spark.table("published.scores"), table.read())
    actual_df = spark.sql(
        "SELECT v FROM published.scores WHERE game IN ('one game é', '', 'gone')"
    )
    assert to_sorted_tuples(actual_df) == [(2,), (2,)]
    assert spark.catalog.getTable("published.scores").description == SPEC.comment


def test_publishing_never_drops_unrelated_table_with_same_name(spark, warehouse, rows):
    spark.sql("CREATE DATABASE occupied")
    spark.range(1).write.saveAsTable("occupied.scores")
    with pytest.raises(AnalysisException, match="VIEW"):
        replace(warehouse, database="occupied").table(SPEC).replace(rows())
    assert spark.table("occupied.scores").count() == 1


def test_every_write_records_data_quality_results(warehouse, table, rows):
    table.replace(rows(("a", 1, 1), ("a", 2, None))).append(rows(("a", 3, -1)), 0)
    assert to_sorted_tuples(table.read()) == [("a", 1, 1)]
    assert to_sorted_tuples(warehouse.rule_history()) == [
        ("scores", 1, "positive", "drop", 1, 1),
        ("scores", 2, "positive", "drop", 0, 1),
    ]


def test_stored_table_is_found_by_name(warehouse, table, rows):
    table.replace(rows())
    assert warehouse.stored("scores").spec == SPEC
    with pytest.raises(FileNotFoundError, match="other"):
        warehouse.stored("other")


def mock_session(master, settings):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_directory():
    session = mock_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert scratch.new_scratch_path(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_directory():
    assert Path(scratch.shared_folder(mock_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(mock_session("yarn", {}))
