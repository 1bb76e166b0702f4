"""Streaming jobs that run over an archived feed until all available data is processed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from yardlake.ml import win
from yardlake.queries.inputs import (
    HISTORY_TABLE,
    RUN_METADATA_COLUMNS,
    PLAY_LABELS_TABLE,
    QueryInputs,
)
from yardlake.sources import replay
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import cleaning, monitoring, views
from yardlake.streaming.live_view import LiveView

log = logging.getLogger(__name__)


def stream_silver_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the history as a stream with bounded state, across a restart."""
    inputs, warehouse = _init_run(spark, data_dir)
    for batch_df in replay.split_into_batches(inputs.history(), "ingested_at"):
        bronze_df = replay.publish_records(batch_df, warehouse.path("inbox"))
        cleaning.start_live_silver(bronze_df, warehouse).awaitTermination()
    log.info("refused as too late: %d rows", cleaning.count_late_rows(warehouse))
    return warehouse.read(cleaning.LIVE_SILVER).drop(*RUN_METADATA_COLUMNS)


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live feed's volume and rule failures per minute."""
    inputs, warehouse = _init_run(spark, data_dir)
    monitoring.start_feed_health(inputs.live_messages(), warehouse).awaitTermination()
    return warehouse.read(monitoring.FEED_HEALTH)


def stream_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's speed and heart rate features per game."""
    inputs, warehouse = _init_run(spark, data_dir)
    return _refresh_and_read_view(
        views.player_features(warehouse), inputs.stream(HISTORY_TABLE)
    )


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's speed and heart rate over ten-second windows with a five-second slide."""
    inputs, warehouse = _init_run(spark, data_dir)
    return _refresh_and_read_view(
        views.speed_windows(warehouse), inputs.stream(HISTORY_TABLE)
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's samples by continuous transmission; late data may merge two sessions."""
    inputs, warehouse = _init_run(spark, data_dir)
    return _refresh_and_read_view(
        views.activity_sessions(warehouse), inputs.stream(HISTORY_TABLE)
    )


def stream_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each receiver's nearest cornerback per tick, regardless of when their messages arrive."""
    inputs, warehouse = _init_run(spark, data_dir)
    return _refresh_and_read_view(
        views.receiver_separation(warehouse), inputs.live_messages()
    )


def stream_heart_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with the player's name for each sustained episode at or above 180 bpm."""
    inputs, warehouse = _init_run(spark, data_dir)
    view = views.heart_rate_alerts(
        warehouse, lambda: QueryInputs(spark, data_dir).players()
    )
    return _refresh_and_read_view(view, inputs.live_messages())


def stream_player_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each player's last known position and vital signs."""
    inputs, warehouse = _init_run(spark, data_dir)
    return _refresh_and_read_view(views.latest_state(warehouse), inputs.live_messages())


def stream_matchup_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top ten matchups by separation from raw messages."""
    inputs, warehouse = _init_run(spark, data_dir)
    view = views.matchup_leaderboard(
        warehouse,
        players=lambda: QueryInputs(spark, data_dir).players(),
        plays=lambda: QueryInputs(spark, data_dir).plays(),
    )
    view.start(inputs.live_messages()).awaitTermination()
    return warehouse.read(views.LEADERBOARD)


def stream_play_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live plays as they arrive, using a saved win model trained on historical data."""
    inputs, warehouse = _init_run(spark, data_dir)
    trained_model = win.load_or_train_model(
        warehouse, inputs.play_features(), inputs.table(PLAY_LABELS_TABLE)
    )
    # A model trained on placeholder labels is not saved, so fall back to the in-memory model.
    model = win.load(warehouse) or trained_model
    return _refresh_and_read_view(
        views.play_scores(warehouse, model), inputs.live_messages()
    )


def _init_run(spark: SparkSession, data_dir: str) -> tuple[QueryInputs, Warehouse]:
    return QueryInputs(spark, data_dir), Warehouse.scratch(spark)


def _refresh_and_read_view(view: LiveView, bronze_df: DataFrame) -> DataFrame:
    view.start(bronze_df).awaitTermination()
    return view.read()
