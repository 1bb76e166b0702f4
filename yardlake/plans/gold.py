"""Gold feature tables: silver aggregated per player and nested per play.

Histories are collected and sorted per time slice, then concatenated in slice order. Samples
colocated by ``repartition_unless_skewed`` need no further shuffle for this, and the slices of a hot
key are sorted in parallel. By definition, the two history tables still hold a full history in one
row, which is subject to Spark's 2 GB row limit. ``trajectory_buckets`` returns the same samples in
rows that do not grow with a play's length, and ``player_vitals`` returns only the scalar features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import floor_to
from yardlake.functions.numeric import exact_sum, rounded_mean
from yardlake.operators.lots import repartition_into_buckets, get_bucket_columns
from yardlake.operators.sequences import SLICE, with_time_slice
from yardlake.schema import PLAYER_GAME_KEY, PLAY_KEY
from yardlake.storage.tables import TableSpec

# Readers decode thousands of rows per batch. Small row groups cap the batch size for history rows.
_NESTED_ROW_GROUP_BYTES = 8 << 20

PLAYER_FEATURES = TableSpec(
    "gold_player_realtime_features",
    "gold",
    "Speed, heart rate and acceleration history per player and game.",
    key=PLAYER_GAME_KEY,
    split_by="xxhash64(game_id)",
    row_group_bytes=_NESTED_ROW_GROUP_BYTES,
)
PLAY_TRAJECTORY = TableSpec(
    "gold_play_trajectory",
    "gold",
    "Each play's whole telemetry history in one row.",
    key=PLAY_KEY,
    # A typical game has one split; an unusually long game gets one per thousand plays.
    split_by="xxhash64(game_id, nvl(regexp_extract(play_id, '([0-9]+)[0-9]{3}$'), ''))",
    row_group_bytes=_NESTED_ROW_GROUP_BYTES,
)

BUCKET_MS = 5000


def repartition_for_write(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition materialized samples so that history aggregation and the write share one shuffle."""
    return repartition_into_buckets(silver, [F.expr(spec.split_by)], spec.key)


def player_features(silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Compute mean and peak speed and heart rate, and acceleration history, per player and game."""
    sample = F.struct("event_ms", "play_id", "acceleration_m_s2")
    sorted_samples = F.sort_array(
        F.collect_list(F.when(F.col("acceleration_m_s2").isNotNull(), sample))
    )
    return (
        with_time_slice(silver)
        .groupBy(SLICE, "player_id", "game_id", *get_bucket_columns(silver))
        .agg(*_total_aggregates(), sorted_samples["acceleration_m_s2"].alias("piece"))
        .groupBy("player_id", "game_id", *get_bucket_columns(silver))
        .agg(
            *_vital_aggregates(),
            _concat_slices("piece").alias("acceleration_history_array"),
        )
        .select("*", _feature_timestamp(now))
    )


def aggregate_player_totals(
    silver: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates for ``player_vitals`` per player, game and ``extra_keys``."""
    return silver.groupBy(*extra_keys, *PLAYER_GAME_KEY).agg(*_total_aggregates())


def player_vitals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into the scalar columns of ``player_features`` and a sample count."""
    return totals.groupBy("player_id", "game_id").agg(
        *_vital_aggregates(), F.sum("samples").alias("samples")
    )


def play_trajectories(
    silver: DataFrame, now: Column | None = None, **counted: Column
) -> DataFrame:
    """Return each play's time-ordered samples, top speed and player count.

    Each condition in ``counted`` adds a column with the number of samples that meet it.
    """
    slices = (
        with_time_slice(silver)
        .groupBy(SLICE, *PLAY_KEY, *get_bucket_columns(silver))
        .agg(
            _history("timestamp").alias("piece"),
            F.max("speed_mph").alias("top_speed"),
            *(F.count_if(condition).alias(name) for name, condition in counted.items()),
        )
        .withColumn("players", F.array_distinct("piece.player_id"))
    )
    plays = slices.groupBy(*PLAY_KEY, *get_bucket_columns(silver)).agg(
        _concat_slices("piece").alias("telemetry_history_array"),
        F.round(F.max("top_speed"), 2).alias("max_speed_in_play"),
        _players_tracked(F.flatten(F.collect_list("players"))),
        *(F.sum(name).alias(name) for name in counted),
    )
    return plays.select("*", _feature_timestamp(now))


def trajectory_buckets(samples: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Aggregate play histories into fixed-duration time buckets."""
    player_count = _players_tracked(F.col("history.player_id"))
    return (
        samples.groupBy(
            floor_to("event_ms", bucket_ms).alias("bucket_start_ms"), *PLAY_KEY
        )
        .agg(
            _history("event_ms").alias("history"),
            F.max("speed_mph").alias("max_speed_mph"),
        )
        .select(*PLAY_KEY, "bucket_start_ms", "history", "max_speed_mph", player_count)
    )


def _history(time_col: str) -> Column:
    output_fields = ("player_id", time_col, "speed_mph", "acceleration_m_s2")
    sortable_sample = F.struct(*dict.fromkeys(("event_ms", *output_fields)))
    return F.transform(
        F.sort_array(F.collect_list(sortable_sample)),
        lambda sample: F.struct(*(sample[name].alias(name) for name in output_fields)),
    )


def _concat_slices(array_col: str) -> Column:
    return F.flatten(
        F.sort_array(F.collect_list(F.struct(SLICE, array_col)))[array_col]
    )


def _players_tracked(player_ids: Column) -> Column:
    distinct_ids = F.array_compact(F.array_distinct(player_ids))
    return F.size(distinct_ids).cast("long").alias("players_tracked")


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("samples"),
        exact_sum("speed_mph").alias("speed_sum"),
        F.sum("heart_rate_bpm").alias("heart_rate_sum"),
        F.max("speed_mph").alias("max_speed_today"),
        F.max("heart_rate_bpm").alias("peak_heart_rate"),
    ]


def _vital_aggregates() -> list[Column]:
    return [
        rounded_mean(F.sum("speed_sum"), F.sum("samples"), 2).alias("avg_speed_mph"),
        F.max("max_speed_today").alias("max_speed_today"),
        rounded_mean(F.sum("heart_rate_sum"), F.sum("samples"), 0).alias(
            "avg_heart_rate"
        ),
        F.max("peak_heart_rate").alias("peak_heart_rate"),
    ]


def _feature_timestamp(now: Column | None) -> Column:
    return (F.current_timestamp() if now is None else now).alias("feature_timestamp")
