"""Full refresh of the batch tables, each rebuilt from its stored upstream table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.analytics import matchups
from yardlake.operators.groups import count_top_values
from yardlake.operators.joins import union_all
from yardlake.operators.lots import get_bucket_columns
from yardlake.plans import drift, gold, player_versions, separation, silver
from yardlake.plans.dimensions import DIMENSIONS, PLAYERS, PLAYS, Dimension
from yardlake.session import concurrently
from yardlake.settings import Settings
from yardlake.storage.tables import Table
from yardlake.storage.warehouse import Warehouse


def refresh_dimension(
    warehouse: Warehouse, dimension: Dimension, catalog: DataFrame
) -> list[Table]:
    """Load a text catalog into bronze, silver and gold, and return the three tables."""
    bronze_table = warehouse.table(dimension.bronze).replace(dimension.as_text(catalog))
    bronze_df = bronze_table.read()
    silver_table = warehouse.table(dimension.silver).replace(
        dimension.build(bronze_df).withColumn(
            "ingestion_timestamp", F.current_timestamp()
        ),
        audited=dimension.typed(bronze_df),
    )
    conformed_df = silver_table.read().select(dimension.key, *dimension.attributes)
    return [
        bronze_table,
        silver_table,
        warehouse.table(dimension.gold).replace(conformed_df),
    ]


def refresh_player_history(
    warehouse: Warehouse, players: DataFrame, updates: DataFrame
) -> Table:
    versions_df = player_versions.build_version_history(players, updates)
    return warehouse.table(player_versions.PLAYER_HISTORY).replace(versions_df)


def refresh_landed_schema(warehouse: Warehouse, lines: DataFrame) -> Table:
    return warehouse.table(drift.LANDED_SCHEMA).replace(drift.infer_fields(lines))


def refresh_silver(
    warehouse: Warehouse, bronze: DataFrame, split: bool = False, rows_per_file: int = 0
) -> Table:
    """Rebuild silver from the stored bronze rows of the topic, or the union of both routes."""
    order = silver.TWO_ROUTE_ORDER if "route" in bronze.columns else silver.TOPIC_ORDER
    candidates_df = silver.candidates(silver.in_lots(bronze, split), order)
    game_counts = (
        None
        if get_bucket_columns(candidates_df)
        else count_top_values(bronze, "game_id")
    )
    table = warehouse.table(silver.SILVER_TRACKING)
    return table.replace(
        candidates_df, split=split, sizes=game_counts, rows_per_file=rows_per_file
    )


def refresh_player_features(
    warehouse: Warehouse, tracking: DataFrame, split: bool = False
) -> Table:
    """Rebuild player features from stored silver, in one shuffle unless a player key is skewed."""
    features_df = gold.player_features(
        gold.repartition_for_write(tracking, gold.PLAYER_FEATURES)
    )
    return warehouse.table(gold.PLAYER_FEATURES).replace(features_df, split=split)


def refresh_trajectories(
    warehouse: Warehouse, tracking: DataFrame, split: bool = False
) -> Table:
    """Rebuild trajectories from stored silver, in one shuffle unless a play key is skewed."""
    trajectories_df = gold.play_trajectories(
        gold.repartition_for_write(tracking, gold.PLAY_TRAJECTORY)
    )
    return warehouse.table(gold.PLAY_TRAJECTORY).replace(trajectories_df, split=split)


def refresh_facts(
    warehouse: Warehouse,
    tracking: DataFrame,
    settings: Settings,
    at_most: int | None = None,
    split: bool = False,
) -> Table:
    facts_df = separation.separation_facts(
        tracking, settings.grain, settings.game_id, at_most
    )
    return warehouse.table(separation.SEPARATION_FACT).replace(facts_df, split=split)


def refresh_matchups(warehouse: Warehouse) -> Table:
    """Rebuild the matchup report from the stored fact and dimension tables."""
    inputs = map(warehouse.read, (separation.SEPARATION_FACT, PLAYERS.gold, PLAYS.gold))
    return warehouse.table(matchups.MATCHUP_REPORT).replace(
        matchups.build_matchup_report(*inputs)
    )


def refresh_star_schema(
    warehouse: Warehouse,
    bronze: DataFrame,
    catalogs: Mapping[str, DataFrame],
    settings: Settings,
) -> list[Table]:
    """Rebuild all thirteen tables, split for later merges. Independent jobs run concurrently."""

    def run_concurrently(*jobs: Callable) -> list:
        return concurrently(warehouse.spark, lambda job: job(), jobs)

    def refresh_tracking_tables() -> list[Table]:
        silver_table = refresh_silver(warehouse, bronze, split=True)
        tracking_df = silver_table.read()
        derived_tables = run_concurrently(
            partial(refresh_player_features, warehouse, tracking_df, split=True),
            partial(refresh_trajectories, warehouse, tracking_df, split=True),
            partial(refresh_facts, warehouse, tracking_df, settings, split=True),
        )
        return [silver_table, *derived_tables]

    table_groups = run_concurrently(
        refresh_tracking_tables,
        *(
            partial(refresh_dimension, warehouse, dim, catalogs[dim.name])
            for dim in DIMENSIONS
        ),
    )
    return [table for group in table_groups for table in group]


def summarize_tables(tables: list[Table]) -> DataFrame:
    """Return each table's name, layer and stored row count."""
    return union_all(
        table.read().agg(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(table.spec.layer).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for table in tables
    )
