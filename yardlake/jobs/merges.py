"""Incrementally merge late-arriving or redelivered rows into stored tables.

``history`` is the full bronze data and ``tracking`` the full silver table; both include ``load``,
the incoming bronze rows. Affected rows are recomputed from them, so every merge is idempotent and
produces the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import truncate_to_grain
from yardlake.functions.geometry import round_distance
from yardlake.functions.keys import all_not_null
from yardlake.operators.joins import join_null_safe, prune_periods, semi_join
from yardlake.plans import bronze, gold, player_versions, separation, silver
from yardlake.schema import (
    MS_PER_DAY,
    PLAY_KEY,
    RAW_SAMPLE_KEY,
    VALUE_COLUMNS,
    SAMPLE_KEY,
)
from yardlake.session import concurrently
from yardlake.storage.incremental import rebuild_touched
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import Table
from yardlake.storage.warehouse import Warehouse


def merge_silver(
    table: Table,
    history: DataFrame,
    load: DataFrame,
    order: Sequence[str] = silver.TOPIC_ORDER,
) -> Table:
    """Recompute only the silver samples whose keys appear in the load.

    Duplicates share a timestamp, so only the days present in the load are read.
    """
    if not table.exists():
        initial_samples = silver.candidates(silver.in_lots(history, split=True), order)
        return table.replace(initial_samples, split=True)
    history = prune_periods(history, load, "timestamp", MS_PER_DAY)
    history, load = map(_with_event_ms, (history, load))
    return rebuild_touched(
        table, lambda copies: silver.candidates(copies, order), history, load
    )


def follow_with_features(table: Table, tracking: Table, load: DataFrame) -> Table:
    """Recompute features for each player and game present in the load."""
    return _update_history_table(table, gold.player_features, tracking, load)


def follow_with_trajectories(table: Table, tracking: Table, load: DataFrame) -> Table:
    """Rebuild trajectories for the plays present in the load."""
    return _update_history_table(table, gold.play_trajectories, tracking, load)


def follow_with_facts(table: Table, tracking: Table, load: DataFrame) -> Table:
    """Recompute separation facts for each play and second in the load, reading only affected days."""
    keyed_rows = _with_event_ms(load.filter(all_not_null(*RAW_SAMPLE_KEY)))
    samples = tracking.read_near(keyed_rows) if table.exists() else tracking.read()
    event_second = F.timestamp_millis(truncate_to_grain("event_ms", "second")).alias(
        "timestamp"
    )
    affected_keys = keyed_rows.select(*PLAY_KEY, event_second)
    return rebuild_touched(table, separation.separation_facts, samples, affected_keys)


# Maps each table derived from silver to its incremental update function.
INCREMENTAL_UPDATERS = {
    gold.PLAYER_FEATURES: follow_with_features,
    gold.PLAY_TRAJECTORY: follow_with_trajectories,
    separation.SEPARATION_FACT: follow_with_facts,
}


def merge_star_schema(
    warehouse: Warehouse,
    history: DataFrame,
    load: DataFrame,
    order: Sequence[str] = silver.TOPIC_ORDER,
) -> None:
    """Merge a load into silver, both gold tables and the separation fact table."""
    tracking = merge_silver(
        warehouse.table(silver.SILVER_TRACKING), history, load, order
    )

    def update_derived_table(spec) -> Table:
        return INCREMENTAL_UPDATERS[spec](warehouse.table(spec), tracking, load)

    concurrently(warehouse.spark, update_derived_table, INCREMENTAL_UPDATERS)


def merge_trajectories(
    table: Table, history: DataFrame, load: DataFrame, **counted: Column
) -> Table:
    """Rebuild trajectories for the plays in the load, with sample counts defined by ``counted``."""
    return rebuild_touched(
        table,
        lambda df: gold.play_trajectories(silver.clean(df), **counted),
        history,
        load,
    )


def merge_facts(
    table: Table, history: DataFrame, load: DataFrame, grain: str = "second"
) -> Table:
    """Recompute facts for the plays present in the load and write only those that changed.

    ``outcome`` records how a merge last changed a fact: 'inserted' or 'updated'. It is
    'unchanged' for facts that still match the initial build to six decimal places.
    """

    def build_facts(copies: DataFrame) -> DataFrame:
        samples, upper_bound = separation.matchup_samples(copies)
        return separation.separation_facts(samples, grain, at_most=upper_bound)

    if not table.exists():
        initial_facts = build_facts(history).withColumn("outcome", F.lit("unchanged"))
        return table.replace(initial_facts, split=True)

    affected_plays = checkpoint(load.select(*PLAY_KEY).distinct())
    new_facts = build_facts(semi_join(history, affected_plays, ["game_id"]))
    join_keys = list(table.spec.key)
    existing_facts = semi_join(table.read(), affected_plays, ["game_id"]).selectExpr(
        *join_keys,
        "defensive_player_sk AS old_defender",
        "separation_yards AS old_yards",
        "outcome",
    )
    separation_changed = round_distance(F.col("separation_yards")) != round_distance(
        F.col("old_yards")
    )
    outcome = (
        F.when(F.col("old_defender").isNull(), "inserted")
        .when(F.col("defensive_player_sk").isNull(), "removed")
        .when(
            separation_changed | F.expr("defensive_player_sk != old_defender"),
            "updated",
        )
        .when(F.expr("separation_yards != old_yards"), F.col("outcome"))
    )
    compared = new_facts.join(existing_facts, join_keys, "full").select(
        *new_facts.columns, outcome.alias("outcome")
    )
    changes = checkpoint(compared.filter("outcome IS NOT NULL"))
    return table.upsert(changes.filter("outcome != 'removed'"), replacing=changes)


def replay_repairs(table: Table, landed_bronze: DataFrame) -> DataFrame:
    """Repair quoted numbers in ``landed_bronze`` and merge them into the file route's silver table.

    Returns silver with this replay's ``outcome``: 'recovered', 'changed' or 'unchanged'.
    Bronze is not modified, so replay again if a redelivery causes a repaired sample to be recomputed.
    """
    rescued = checkpoint(
        landed_bronze.filter("rescued_fields IS NOT NULL").filter(
            bronze.is_repairable()
        )
    )
    # Repairing a timestamp changes the row's sample key, so recompute both the old and new keys.
    load = rescued.unionByName(bronze.repair_quoted_numbers(rescued))
    affected_keys = checkpoint(_with_event_ms(load).select(*SAMPLE_KEY).distinct())
    row_values = F.struct(*VALUE_COLUMNS, "source_file")
    previous_values = semi_join(table.read_near(affected_keys), affected_keys).select(
        *SAMPLE_KEY, row_values.alias("earlier")
    )
    flagged_keys = affected_keys.withColumn("judged", F.lit(True))
    before = checkpoint(
        join_null_safe(flagged_keys, previous_values, SAMPLE_KEY, "left")
    )

    after = merge_silver(
        table, bronze.repair_quoted_numbers(landed_bronze), load, silver.FILE_ORDER
    ).read()
    outcome = (
        F.when(
            F.col("judged").isNull() | row_values.eqNullSafe(F.col("earlier")),
            "unchanged",
        )
        .when(F.col("earlier").isNull(), "recovered")
        .otherwise("changed")
    )
    compared = join_null_safe(after, before, SAMPLE_KEY, "left")
    return compared.select(*after.columns, outcome.alias("outcome"))


def apply_player_updates(
    warehouse: Warehouse, players: DataFrame, updates: DataFrame
) -> Table:
    """Upsert catalog updates into the current players table, seeded from the ``players`` dimension.

    Existing rows are ranked alongside the updates, so a stale, late update cannot overwrite them.
    """
    table = warehouse.table(player_versions.CURRENT_PLAYERS)
    if not table.exists():
        table.replace(player_versions.dimension_to_states(players))
    valid_updates = checkpoint(player_versions.clean_updates(updates))
    existing_players = semi_join(
        table.read(), valid_updates.select(*table.spec.key).distinct()
    )
    return table.upsert(
        player_versions.get_latest_states(existing_players.unionByName(valid_updates))
    )


def _update_history_table(
    table: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    tracking: Table,
    load: DataFrame,
) -> Table:
    return rebuild_touched(
        table,
        lambda samples: aggregate_fn(gold.repartition_for_write(samples, table.spec)),
        tracking.read(),
        load,
    )


def _with_event_ms(copies: DataFrame) -> DataFrame:
    return copies.withColumn("event_ms", F.col("timestamp"))
