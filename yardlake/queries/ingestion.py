"""Telemetry ingestion from the topic and landing files into bronze and downstream layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.jobs import medallion, merges, refresh
from yardlake.jobs.medallion import FACT_ROUTE, LANDED_ROUTE, TOPIC_ROUTE
from yardlake.plans import bronze, drift, gold, separation, silver
from yardlake.plans.dimensions import PLAYERS, PLAYS
from yardlake.queries.inputs import (
    LANDED_LINES_TABLE,
    RUN_METADATA_COLUMNS,
    TOPIC_TABLE,
    QueryInputs,
)
from yardlake.schema import PLAY_KEY, TELEMETRY_FIELDS
from yardlake.settings import Settings
from yardlake.sources import broker, landing, replay
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import ingest

log = logging.getLogger(__name__)


def ingest_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic into the append-only bronze table: one row per message."""
    warehouse = Warehouse.scratch(spark)
    ingest.start_topic_ingest(
        QueryInputs(spark, data_dir).live_records(), warehouse
    ).awaitTermination()
    return warehouse.read(bronze.TOPIC_BRONZE).drop(*RUN_METADATA_COLUMNS)


def broker_live_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the configured broker into bronze and report counts and offsets per partition.

    The first call subscribes at the latest offsets, and later calls resume from the checkpoint
    in ``warehouse``. If ``every`` is set, the call blocks until the stream is stopped. Falls back
    to the archived topic records when no broker is configured.
    """
    settings = Settings.of(spark)
    if settings.broker_servers:
        settings.require("warehouse")
        records_df = broker.subscribe(spark, settings)
    else:
        log.warning("no broker is set: reading the topic's archive instead")
        records_df = QueryInputs(spark, data_dir).live_records()
    warehouse = Warehouse.of(spark, settings)
    ingest.start_topic_ingest(records_df, warehouse, settings.every).awaitTermination()
    table = warehouse.table(bronze.TOPIC_BRONZE)
    messages_df = (
        table.read() if table.exists() else spark.createDataFrame([], records_df.schema)
    )
    return (
        messages_df.groupBy("topic", "partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .withColumn(
            "lost_messages", F.expr("last_offset - first_offset + 1 - messages")
        )
    )


def bronze_landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON landing files into bronze, rescuing data that does not match the schema."""
    return _build_landing_bronze(
        QueryInputs(spark, data_dir), Warehouse.scratch(spark)
    ).drop(*RUN_METADATA_COLUMNS)


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the landing file schema, with supporting evidence for each field."""
    lines_df = QueryInputs(spark, data_dir).lines()
    return refresh.refresh_landed_schema(Warehouse.scratch(spark), lines_df).read()


def landed_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files in two runs with schema evolution and return one row per field.

    Each row has the column type, whether evolution added the column, and the populated and rescued
    row counts. A field whose name is not a valid column name has no type and is always rescued.
    """
    warehouse = Warehouse.scratch(spark)
    for batch_df in replay.split_into_batches(
        QueryInputs(spark, data_dir).table(LANDED_LINES_TABLE), "landed_at"
    ):
        lines_df = _write_and_stream_lines(batch_df, warehouse)
        ingest.start_landed_ingest(lines_df, warehouse, evolve=True).awaitTermination()
    payload_types = ingest.get_payload_types(warehouse)
    usage_df = drift.column_usage(warehouse.read(bronze.LANDED_BRONZE), payload_types)
    is_added = F.col("data_type").isNotNull() & ~F.col("field_name").isin(
        *TELEMETRY_FIELDS
    )
    return usage_df.withColumn("added", is_added)


def run_topic_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic pipeline to gold, restarting halfway, and return the player features."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in replay.split_into_batches(
        QueryInputs(spark, data_dir).table(TOPIC_TABLE), "timestamp"
    ):
        records_df = replay.publish_records(batch_df, warehouse.path("inbox"))
        TOPIC_ROUTE.start(records_df, warehouse).awaitTermination()
    return (
        TOPIC_ROUTE.table(warehouse, gold.PLAYER_FEATURES)
        .read()
        .drop(*RUN_METADATA_COLUMNS)
    )


def run_landing_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing file pipeline to gold, restarting halfway, and return the play trajectories."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in replay.split_into_batches(
        QueryInputs(spark, data_dir).table(LANDED_LINES_TABLE), "landed_at"
    ):
        LANDED_ROUTE.start(
            _write_and_stream_lines(batch_df, warehouse), warehouse
        ).awaitTermination()
    return (
        LANDED_ROUTE.table(warehouse, gold.PLAY_TRAJECTORY)
        .read()
        .drop(*RUN_METADATA_COLUMNS)
    )


def run_combined_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both pipelines as one job, restarting halfway, and return the stored matchups.

    The later half of the messages and files, and about half the plays, arrive only after the restart.
    """
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    topic_df, landing_df, plays_df = map(
        inputs.table, (TOPIC_TABLE, LANDED_LINES_TABLE, PLAYS.source)
    )
    refresh.refresh_dimension(warehouse, PLAYERS, inputs.table(PLAYERS.source))
    batches = zip(
        replay.split_in_half(topic_df, "timestamp"),
        replay.split_in_half(landing_df, "landed_at"),
        (plays_df.filter(F.hash(*PLAY_KEY) % 2 == 0), plays_df),
    )
    for messages_df, lines_df, plays_snapshot_df in batches:
        refresh.refresh_dimension(warehouse, PLAYS, plays_snapshot_df)
        records_df = replay.publish_records(messages_df, warehouse.path("inbox"))
        report_table = medallion.run_both_routes(
            records_df, _write_and_stream_lines(lines_df, warehouse), warehouse
        )
    return report_table.read()


def history_live_fact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the separation fact table from history, then update it from the topic across a restart."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    FACT_ROUTE.backfill(inputs.history(), warehouse)
    for batch_df in replay.split_into_batches(inputs.table(TOPIC_TABLE), "timestamp"):
        records_df = replay.publish_records(batch_df, warehouse.path("inbox"))
        FACT_ROUTE.start(records_df, warehouse).awaitTermination()
    return warehouse.read(separation.SEPARATION_FACT)


def reprocess_rescued_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quoted numbers from the landing files and return silver with each row's outcome."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = _build_landing_bronze(QueryInputs(spark, data_dir), warehouse)
    table = LANDED_ROUTE.table(warehouse, silver.SILVER_TRACKING)
    merges.merge_silver(table, bronze_df, bronze_df, silver.FILE_ORDER)
    return merges.replay_repairs(table, bronze_df).drop(*RUN_METADATA_COLUMNS)


def _build_landing_bronze(inputs: QueryInputs, warehouse: Warehouse) -> DataFrame:
    ingest.start_landed_ingest(
        _write_and_stream_lines(inputs.table(LANDED_LINES_TABLE), warehouse), warehouse
    ).awaitTermination()
    return warehouse.read(bronze.LANDED_BRONZE)


def _write_and_stream_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    landing_dir = replay.write_landing_files(lines_df, warehouse.path("landing"))
    return landing.stream_lines(warehouse.spark, landing_dir)
