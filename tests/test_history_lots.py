"""Nested gold tables need one shuffle for both full refreshes and incremental updates."""

from __future__ import annotations

import pytest

from tests import rows
from tests.support import assert_rows_equal, count_rows_shuffled
from yardlake.jobs import merges, refresh
from yardlake.plans import gold
from yardlake.queries.inputs import RUN_METADATA_COLUMNS
from yardlake.schema import MS_PER_HOUR


def test_split_trajectory_write_adds_no_shuffle(spark, warehouse):
    history = rows.bronze(spark, *(rows.sample(play_id=f"play_{n}") for n in range(20)))
    silver_df = refresh.refresh_silver(warehouse, history).read()

    def measure_shuffle(split):
        return count_rows_shuffled(
            spark, lambda: refresh.refresh_trajectories(warehouse, silver_df, split)
        )

    assert measure_shuffle(split=True) == measure_shuffle(split=False)


@pytest.mark.parametrize(
    ("spec", "nest"),
    [
        (gold.PLAYER_FEATURES, gold.player_features),
        (gold.PLAY_TRAJECTORY, gold.play_trajectories),
    ],
    ids=["features", "trajectories"],
)
def test_incremental_update_uses_one_shuffle(spark, warehouse, spec, nest):
    history = rows.bronze(spark, *(rows.sample(at=n * MS_PER_HOUR) for n in range(200)))
    tracking = refresh.refresh_silver(warehouse, history)
    table = warehouse.table(spec).replace(nest(tracking.read().limit(1)), split=True)
    update_table = merges.INCREMENTAL_UPDATERS[spec]
    assert (
        count_rows_shuffled(
            spark, lambda: update_table(table, tracking, history.filter("offset = 1"))
        )
        < 300
    )
    assert_rows_equal(
        table.read().drop(*RUN_METADATA_COLUMNS),
        nest(tracking.read()).drop(*RUN_METADATA_COLUMNS),
    )
