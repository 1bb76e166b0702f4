"""Tests for the write scope, idempotency and order independence of merges."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests import rows
from tests.rows import cornerback_sample, sample
from tests.support import assert_rows_equal, run_reference_sql, to_sorted_tuples
from yardlake.jobs import merges
from yardlake.plans import bronze, gold, separation, silver
from yardlake.queries.inputs import PLAYER_UPDATES_TABLE, QueryInputs


def test_silver_merge_writes_only_affected_game_partitions(spark, warehouse):
    initial_batch = rows.bronze(spark, sample(), sample(game_id="g2"), first_offset=10)
    late_invalid_duplicate = rows.bronze(spark, sample(speed_mph=99.0))
    table = merges.merge_silver(
        warehouse.table(silver.SILVER_TRACKING), initial_batch, initial_batch
    )
    merges.merge_silver(
        table, initial_batch.union(late_invalid_duplicate), late_invalid_duplicate
    )
    assert to_sorted_tuples(table.read(), "game_id") == [("g2",)]
    written_partitions = max(Path(table.path).glob("*-some")).glob("game_id=*")
    assert [partition.name for partition in written_partitions] == ["game_id=g1"]


def test_fact_merge_inserts_updates_and_deletes(spark, warehouse):
    times_ms = range(0, 4000, 1000)
    initial_batch = rows.bronze(
        spark,
        *(sample(at=at) for at in times_ms),
        *(cornerback_sample("cb", 5.0, at=at) for at in times_ms[:3]),
        first_offset=10,
    )
    late_batch = rows.bronze(
        spark,
        cornerback_sample("nearer", 1.0, at=1000),
        cornerback_sample("cb", 5.0, at=2000, heart_rate_bpm=None),
        cornerback_sample("cb", 7.0, at=3000),
    )
    table = merges.merge_facts(
        warehouse.table(separation.SEPARATION_FACT), initial_batch, initial_batch
    )
    merged = merges.merge_facts(
        table, initial_batch.union(late_batch), late_batch
    ).read()
    expected = [(1.0, "updated"), (5.0, "unchanged"), (7.0, "inserted")]
    assert to_sorted_tuples(merged, "separation_yards", "outcome") == expected


def test_fact_merge_stores_new_distance_but_reports_unchanged_within_tolerance(
    spark, warehouse
):
    initial_batch = rows.bronze(
        spark, sample(), cornerback_sample("cb", 5.0000004), first_offset=10
    )
    late_batch = rows.bronze(spark, cornerback_sample("cb", 5.0, at=200))
    table = merges.merge_facts(
        warehouse.table(separation.SEPARATION_FACT), initial_batch, initial_batch
    )
    merged = merges.merge_facts(
        table, initial_batch.union(late_batch), late_batch
    ).read()
    assert to_sorted_tuples(merged, "separation_yards", "outcome") == [
        (5.0, "unchanged")
    ]


def test_replay_repairs_recovers_updates_and_deletes_idempotently(spark, warehouse):
    samples = [
        sample("recovered", speed_mph="12.4"),
        sample("changed", x_coord="7"),
        sample("unchanged", x_coord="7,9"),
        sample("lost", heart_rate_bpm="151.5"),
        sample("removed"),
        sample("removed", speed_mph="-1"),
    ]
    landed = bronze.decode_lines(rows.lines(spark, *map(json.dumps, samples)))
    table = warehouse.table(silver.SILVER_TRACKING)
    merges.merge_silver(table, landed, landed, silver.FILE_ORDER)
    expected_ids = ("changed", "recovered", "unchanged")
    for outcomes in (expected_ids, ["unchanged"] * 3):
        replayed = merges.replay_repairs(table, landed)
        assert to_sorted_tuples(replayed, "player_id", "outcome") == list(
            zip(expected_ids, outcomes)
        )


def test_player_updates_are_order_independent(spark, warehouse, archives):
    inputs = QueryInputs(spark, archives["awkward"])
    for batch_filter in ("update_id >= 80", "update_id < 80", "update_id < 40"):
        updates = inputs.table(PLAYER_UPDATES_TABLE).filter(batch_filter)
        table = merges.apply_player_updates(warehouse, inputs.players(), updates)
    assert_rows_equal(
        table.read(), run_reference_sql(archives["awkward"], "dim_player_upsert")
    )
