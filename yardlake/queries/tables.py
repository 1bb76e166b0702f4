"""Entry points that build the silver, gold and star-schema tables and return the rows written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yardlake.jobs import refresh
from yardlake.plans import bronze, gold, separation, silver, wide
from yardlake.plans.dimensions import GAMES, PLAYERS, PLAYS, Dimension
from yardlake.queries.inputs import RUN_METADATA_COLUMNS, QueryInputs
from yardlake.schema import SAMPLE_KEY
from yardlake.settings import ALL_GAMES, Settings
from yardlake.sources import catalogs, replay
from yardlake.storage.scratch import checkpoint
from yardlake.storage.warehouse import Warehouse

# Game ID shared by all practice sessions throughout the year.
PRACTICE_GAME_ID = "2025_00_OXV_TZR"


def silver_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast and validate the bronze history, and write it to silver by game."""
    _, tracking_df = _build_silver_warehouse(spark, data_dir)
    return tracking_df.drop(*RUN_METADATA_COLUMNS)


def silver_landed_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the landing files, retaining each sample's source file."""
    return _build_silver(
        bronze.decode_lines(QueryInputs(spark, data_dir).lines()), silver.FILE_ORDER
    )


def silver_combined_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from both sources, preferring topic records and filling gaps from landing files."""
    combined_df = silver.union_routes(*QueryInputs(spark, data_dir).both_routes())
    return _build_silver(combined_df, silver.TWO_ROUTE_ORDER).drop("source_file")


def gold_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's speed, heart rate and acceleration history per game from the silver table."""
    table = refresh.refresh_player_features(*_build_silver_warehouse(spark, data_dir))
    return table.read().drop(*RUN_METADATA_COLUMNS)


def gold_play_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver table into one row per play with its full telemetry history."""
    table = refresh.refresh_trajectories(*_build_silver_warehouse(spark, data_dir))
    return table.read().drop(*RUN_METADATA_COLUMNS)


def play_trajectory_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split play trajectories into five-second buckets to avoid oversized rows for long plays."""
    return gold.trajectory_buckets(QueryInputs(spark, data_dir).samples())


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the game dimension from CSV through bronze and silver."""
    return _load_dimension(spark, data_dir, GAMES)


def dim_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the play dimension from CSV through bronze and silver."""
    return _load_dimension(spark, data_dir, PLAYS)


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player dimension from CSV through bronze and silver."""
    return _load_dimension(spark, data_dir, PLAYERS)


def fact_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's distance to the nearest cornerback per second from the silver table."""
    return refresh.refresh_facts(
        *_build_silver_warehouse(spark, data_dir), Settings.of(spark)
    ).read()


def fact_separation_one_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the separation fact table for the configured game, defaulting to the practice game.

    Reads that game's rows from the silver table in ``warehouse``. If the table is missing, silver is
    built for that game only, which is equivalent because duplicates of a sample share a game ID.
    """
    settings = Settings.of(spark, game_id=PRACTICE_GAME_ID)
    scratch_warehouse = Warehouse.scratch(spark)
    tracking_table = Warehouse.of(spark, settings).table(silver.SILVER_TRACKING)
    if not tracking_table.exists():
        history_df = QueryInputs(spark, data_dir).history()
        if settings.game_id != ALL_GAMES:
            history_df = history_df.filter(history_df.game_id == settings.game_id)
        tracking_table = refresh.refresh_silver(scratch_warehouse, history_df)
    return refresh.refresh_facts(
        scratch_warehouse, tracking_table.read(), settings
    ).read()


def fact_separation_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the separation fact table at the full sampling rate, unless ``grain`` overrides it."""
    settings = Settings.of(spark, grain="millisecond")
    samples_df, max_samples_per_tick = QueryInputs(spark, data_dir).matchup_samples()
    return refresh.refresh_facts(
        Warehouse.scratch(spark), samples_df, settings, max_samples_per_tick
    ).read()


def play_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized row per catalog play with situation, conditions, motion and separation."""
    inputs = QueryInputs(spark, data_dir)
    required_columns = (*SAMPLE_KEY, "position", "x_coord", "y_coord", "speed_mph")
    samples_df = checkpoint(inputs.samples().select(*required_columns))
    facts_df = separation.separation_facts(samples_df)
    wide_df = wide.build_wide_plays(
        inputs.plays(), inputs.games(), samples_df, facts_df
    )
    return Warehouse.scratch(spark).table(wide.WIDE_PLAYS).replace(wide_df).read()


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all thirteen batch tables, register them in the catalog and return their row counts.

    The ``source``, ``warehouse`` and ``database`` settings control the input and output locations.
    """
    settings = Settings.of(spark, source=data_dir)
    inputs = QueryInputs(spark, settings.source)
    warehouse = Warehouse.of(spark, settings).published_in(settings.database)
    tables = refresh.refresh_star_schema(
        warehouse, inputs.history(), inputs.catalogs(), settings
    )
    return refresh.summarize_tables(tables)


def _build_silver(bronze_df: DataFrame, order: Sequence[str]) -> DataFrame:
    table = Warehouse.scratch(bronze_df.sparkSession).table(silver.SILVER_TRACKING)
    return (
        table.replace(silver.candidates(bronze_df, order))
        .read()
        .drop(*RUN_METADATA_COLUMNS)
    )


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    return (
        warehouse,
        refresh.refresh_silver(
            warehouse, QueryInputs(spark, data_dir).history()
        ).read(),
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    source_df = QueryInputs(spark, data_dir).table(dimension.source)
    path = replay.export_catalog(source_df, warehouse.path("catalogs", dimension.name))
    *_, table = refresh.refresh_dimension(
        warehouse, dimension, catalogs.read_catalog(spark, path)
    )
    return table.read()
