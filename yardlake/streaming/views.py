"""Live view definitions. Each consumes decoded bronze rows and matches its batch counterpart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.analytics import matchups
from yardlake.functions.clock import floor_to
from yardlake.functions.keys import surrogate_key
from yardlake.ml import features, win
from yardlake.ml.forest import Forest
from yardlake.operators.dedup import first_per_key
from yardlake.operators.sequences import SLICE, Runs, with_time_slice
from yardlake.plans import gold, separation
from yardlake.schema import (
    PLAYER_GAME_KEY,
    ACTIVE_PLAY_STATUS,
    MAX_STEP_MS,
    MESSAGE_KEY,
    PLAY_KEY,
    TRACK_KEY,
)
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import TableSpec
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming.live_view import LiveView

LEADERBOARD = TableSpec(
    "live_matchup_leaderboard", "gold", "The ten widest matchups so far."
)

ALERT_THRESHOLD_BPM = 180
SESSION_GAP_MS = 5000
_POSITION_COLUMNS = ("position", "x_coord", "y_coord")

# Dimension tables grow while a stream runs, so views take a loader function instead of a DataFrame.
DimensionLoader = Callable[[], DataFrame]


def player_features(warehouse: Warehouse) -> LiveView:
    return LiveView(
        warehouse,
        "live_player_features",
        "Each player's speed and heart rate features per game.",
        summarise=lambda samples_df: gold.aggregate_player_totals(samples_df, [SLICE]),
        combine=gold.player_vitals,
        key=PLAYER_GAME_KEY,
    )


def latest_state(warehouse: Warehouse) -> LiveView:
    state_cols = (
        "play_status",
        "x_coord",
        "y_coord",
        "speed_mph",
        "heart_rate_bpm",
        "stamina_pct",
    )
    columns = ("player_id", "event_ms", *PLAY_KEY, *state_cols)
    order_cols = ("event_ms", *MESSAGE_KEY)

    def get_latest_records(df: DataFrame, *key: str) -> DataFrame:
        return first_per_key(df, key, [F.desc(name) for name in order_cols])

    return LiveView(
        warehouse,
        "live_player_state",
        "Each player's last known position and vital signs.",
        summarise=lambda df: get_latest_records(
            df.select(*columns, SLICE, *MESSAGE_KEY), SLICE, *PLAYER_GAME_KEY
        ),
        combine=lambda summaries_df: get_latest_records(summaries_df, "player_id"),
        readings=("play_status", "x_coord", "y_coord", "stamina_pct"),
        key=("player_id",),
        ranked_by=order_cols,
        present=lambda states_df: states_df.select(*columns),
    )


def speed_windows(
    warehouse: Warehouse, slide_ms: int = 5000, panes: int = 2
) -> LiveView:
    """Build sliding windows of ``panes`` slides. Samples are aggregated per pane, not per window."""

    def aggregate_panes(samples_df: DataFrame) -> DataFrame:
        pane_start = floor_to("event_ms", slide_ms).alias("pane_ms")
        return samples_df.groupBy(SLICE, *PLAYER_GAME_KEY, pane_start).agg(
            F.count("*").alias("n"),
            F.sum("speed_mph").alias("speed_sum"),
            F.max("speed_mph").alias("max_speed_mph"),
            F.max("heart_rate_bpm").alias("peak_heart_rate"),
        )

    def aggregate_windows(summaries_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.col("pane_ms") - offset * slide_ms for offset in range(panes))
        )
        return (
            summaries_df.withColumn("window_start_ms", F.explode(window_starts))
            .groupBy(*PLAYER_GAME_KEY, "window_start_ms")
            .agg(
                F.sum("n").alias("samples"),
                F.expr("sum(speed_sum) / sum(n) AS mean_speed_mph"),
                *(
                    F.max(name).alias(name)
                    for name in ("max_speed_mph", "peak_heart_rate")
                ),
            )
        )

    comment = "Speed and heart rate per player over sliding windows."
    return LiveView(
        warehouse, "live_speed_windows", comment, aggregate_panes, aggregate_windows
    )


def activity_sessions(warehouse: Warehouse, gap_ms: int = SESSION_GAP_MS) -> LiveView:
    sessions = Runs(
        PLAYER_GAME_KEY,
        max_gap=gap_ms,
        sums={"active_samples": f"if(play_status = '{ACTIVE_PLAY_STATUS}', 1, 0)"},
        maxima={"max_speed_mph": "speed_mph"},
    )
    columns = (
        *PLAYER_GAME_KEY,
        "start_ms",
        "end_ms",
        "samples",
        "active_samples",
        "max_speed_mph",
    )
    return LiveView(
        warehouse,
        "live_activity_sessions",
        "Each player's spells of continuous transmission.",
        summarise=sessions.fragments,
        combine=lambda fragments_df: sessions.stitch(fragments_df).select(*columns),
        readings=("play_status",),
    )


def heart_rate_alerts(
    warehouse: Warehouse,
    players: DimensionLoader,
    threshold_bpm: int = ALERT_THRESHOLD_BPM,
    min_samples: int = 3,
) -> LiveView:
    episodes = Runs(
        TRACK_KEY,
        state=f"heart_rate_bpm >= {threshold_bpm}",
        max_gap=MAX_STEP_MS,
        keep=f"state AND samples >= {min_samples}",
        maxima={"peak_bpm": "heart_rate_bpm"},
    )

    def add_player_names(alerts_df: DataFrame) -> DataFrame:
        return (
            alerts_df.withColumn("player_sk", surrogate_key("player_id"))
            .join(players(), "player_sk", "left")
            .select(
                *TRACK_KEY, "full_name", "start_ms", "end_ms", "samples", "peak_bpm"
            )
        )

    return LiveView(
        warehouse,
        "live_heart_rate_alerts",
        "Episodes of a dangerously high heart rate, with the player's name at the time.",
        summarise=episodes.fragments,
        combine=lambda fragments_df: add_player_names(episodes.stitch(fragments_df)),
        key=TRACK_KEY,
        present=lambda alerts_df: add_player_names(alerts_df.drop("full_name")),
    )


def receiver_separation(warehouse: Warehouse) -> LiveView:
    return LiveView(
        warehouse,
        "live_separation",
        "Each receiver's nearest cornerback at every tick.",
        summarise=lambda samples_df: with_time_slice(
            separation.receiver_separations(_materialize_matchup_samples(samples_df))
        ),
        combine=lambda summaries_df: summaries_df.drop(SLICE, "play_status"),
        readings=("play_status", *_POSITION_COLUMNS),
    )


def matchup_leaderboard(
    warehouse: Warehouse, players: DimensionLoader, plays: DimensionLoader
) -> LiveView:
    """Maintain totals by surrogate key, rejoining the dimensions on each ``LEADERBOARD`` refresh."""

    def aggregate_matchups(samples_df: DataFrame) -> DataFrame:
        facts_df = separation.separation_facts(_materialize_matchup_samples(samples_df))
        events_df = facts_df.withColumn("event_ms", F.unix_millis("timestamp"))
        return matchups.aggregate_play_matchups(
            with_time_slice(events_df), ["game_id", SLICE]
        )

    return LiveView(
        warehouse,
        "live_matchup_totals",
        "Summed separation per play, receiver and cornerback.",
        summarise=aggregate_matchups,
        combine=lambda summaries_df: matchups.aggregate_matchup_totals(
            summaries_df, players(), plays()
        ),
        readings=_POSITION_COLUMNS,
        present=matchups.leaderboard,
        publish=LEADERBOARD,
    )


def play_scores(warehouse: Warehouse, model: Forest | None) -> LiveView:
    return LiveView(
        warehouse,
        "live_play_scores",
        "Each play's win probability on the samples received so far.",
        summarise=lambda samples_df: features.aggregate_totals(samples_df, [SLICE]),
        combine=lambda totals_df: win.score(
            model, features.from_totals(totals_df), "samples"
        ),
        readings=("acceleration_m_s2",),
        key=PLAY_KEY,
    )


def _materialize_matchup_samples(samples_df: DataFrame) -> DataFrame:
    """Checkpoint receiver and cornerback samples, as the nearest-neighbor search reads them twice."""
    return checkpoint(
        samples_df.filter(F.col("position").isin(*separation.MATCHUP_POSITIONS))
    )
