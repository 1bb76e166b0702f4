"""Table maintenance queries: late-arriving data, catalog updates, compaction and statistics."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.analytics import audits
from yardlake.functions.clock import arrival_delay_ms
from yardlake.jobs import maintenance, merges, refresh
from yardlake.operators.groups import count_top_values
from yardlake.operators.joins import join_null_safe
from yardlake.operators.lots import LOT_ROWS
from yardlake.plans import gold, separation, silver
from yardlake.plans.dimensions import PLAYERS
from yardlake.queries.inputs import (
    RUN_METADATA_COLUMNS,
    PLAYER_UPDATES_TABLE,
    QueryInputs,
)
from yardlake.schema import PLAYER_GAME_KEY
from yardlake.settings import Settings
from yardlake.storage.tables import Table, TableSpec
from yardlake.storage.warehouse import Warehouse

# Rows that reach the broker within this delay go in the initial load; all others go in the second.
MAX_ON_TIME_DELAY_MS = 1000

_FILES_PER_GAME = 3
_CATALOG_FILES = 6
_MIN_Z_ORDER_FILES = 32


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from on-time rows, then merge late rows; ``load_no`` identifies the load."""
    return _run_incremental_load(
        spark, data_dir, silver.SILVER_TRACKING, merges.merge_silver
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build play trajectories from on-time rows, then refresh the plays affected by late rows."""
    merge = partial(merges.merge_trajectories, late_samples=F.col("load_no") == 2)
    return _run_incremental_load(spark, data_dir, gold.PLAY_TRAJECTORY, merge)


def fact_separation_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the separation fact from on-time rows, merge late rows and report per-row outcomes."""
    return _run_incremental_load(
        spark, data_dir, separation.SEPARATION_FACT, merges.merge_facts
    )


def dim_player_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all catalog updates into the player dimension, keeping each player's latest change."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return merges.apply_player_updates(
        warehouse, inputs.players(), inputs.table(PLAYER_UPDATES_TABLE)
    ).read()


def dim_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each player with its validity period (SCD Type 2)."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return refresh.refresh_player_history(
        warehouse, inputs.players(), inputs.table(PLAYER_UPDATES_TABLE)
    ).read()


def silver_compact_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as small files, cluster it by player, and count each player's files."""
    history = QueryInputs(spark, data_dir).history()
    game_row_counts = count_top_values(history, "game_id")
    rows_per_file = math.ceil(
        sum(game_row_counts.values()) / (max(len(game_row_counts), 1) * _FILES_PER_GAME)
    )
    warehouse = Warehouse.scratch(spark)
    table = refresh.refresh_silver(
        warehouse, history, rows_per_file=min(rows_per_file, LOT_ROWS)
    )
    uncompacted_df = table.read("file")
    compacted_df = maintenance.compact(table, ["player_id"]).read("file")

    file_count = F.count_distinct("file")
    stats_after = compacted_df.groupBy(*PLAYER_GAME_KEY).agg(
        F.count("*").alias("samples"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        file_count.alias("files_after"),
    )
    stats_before = uncompacted_df.groupBy(*PLAYER_GAME_KEY).agg(
        file_count.alias("files_before")
    )
    return join_null_safe(stats_after, stats_before, PLAYER_GAME_KEY).select(
        *PLAYER_GAME_KEY,
        "samples",
        "first_ms",
        "last_ms",
        "files_before",
        "files_after",
    )


def silver_cluster_player_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver Z-ordered on player and time, and return each file's min/max ranges.

    A filter on either column reads only the files whose range includes its value.
    """
    warehouse = Warehouse.scratch(spark)
    silver_table = refresh.refresh_silver(
        warehouse, QueryInputs(spark, data_dir).history()
    )
    spec = replace(
        silver_table.spec,
        name=f"{silver_table.spec.name}_clustered",
        partition_by=None,
        rules=(),
    )
    clustered_table = maintenance.compact(
        silver_table,
        ["player_id", "event_ms"],
        warehouse.table(spec),
        min_files=_MIN_Z_ORDER_FILES,
    )
    return (
        clustered_table.read("data_file")
        .groupBy("data_file")
        .agg(
            F.count("*").alias("samples"),
            F.min("player_id").alias("first_player_id"),
            F.max("player_id").alias("last_player_id"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
        )
    )


def player_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw player catalog as small files, compact it, and show each row's new file."""
    settings = Settings.of(spark, table=PLAYERS.bronze.name, cluster_by=PLAYERS.key)
    warehouse = Warehouse.scratch(spark)
    catalog_df = PLAYERS.as_text(QueryInputs(spark, data_dir).table(PLAYERS.source))
    rows_per_file = math.ceil(catalog_df.count() / _CATALOG_FILES)
    warehouse.table(PLAYERS.bronze).replace(catalog_df, rows_per_file=rows_per_file)
    table = warehouse.stored(settings.table)
    return maintenance.compact(table, settings.cluster_columns).read("data_file")


def silver_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as a catalog table, and record its row count and size."""
    history = QueryInputs(spark, data_dir).history()
    return maintenance.analyze(
        refresh.refresh_silver(Warehouse.scratch(spark), history)
    )


def star_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from on-time rows, merge late rows, and summarize each game in SQL.

    The thirteen tables are registered by name in the configured ``database``.
    """
    inputs = QueryInputs(spark, data_dir)
    settings = Settings.of(spark)
    warehouse = Warehouse.of(spark, settings).published_in(settings.database)
    history = inputs.history()
    on_time_df = history.filter(_load_number() == 1)
    late_df = history.filter(_load_number() == 2)
    refresh.refresh_star_schema(warehouse, on_time_df, inputs.catalogs(), Settings())
    merges.merge_star_schema(warehouse, history, late_df)
    return audits.summarize_games(spark, warehouse.database)


def _load_number() -> Column:
    return F.when(arrival_delay_ms() <= MAX_ON_TIME_DELAY_MS, 1).otherwise(2)


def _run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    merge: Callable[[Table, DataFrame, DataFrame], Table],
) -> DataFrame:
    history = (
        QueryInputs(spark, data_dir).history().withColumn("load_no", _load_number())
    )
    on_time_df = history.filter("load_no = 1")
    late_df = history.filter("load_no = 2")
    table = merge(Warehouse.scratch(spark).table(spec), on_time_df, on_time_df)
    return merge(table, history, late_df).read().drop(*RUN_METADATA_COLUMNS)
