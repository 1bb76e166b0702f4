"""Silver: one typed, valid row per sample.

Deduplication runs before the data quality rules. If a sample's first record is invalid, the sample
is dropped even if a resend is valid, so silver never depends on how often a sensor retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import truncate_to_grain, floor_to, period_sql
from yardlake.functions.keys import all_not_null
from yardlake.functions.numeric import fast_round
from yardlake.operators.dedup import first_per_key, nulls_last
from yardlake.operators.groups import repartition_unless_skewed
from yardlake.operators.joins import MAX_PRUNING_VALUES, union_all
from yardlake.operators.lots import repartition_into_buckets, get_bucket_columns
from yardlake.operators.quality import Rule, enforce_rules
from yardlake.schema import (
    ACTIVE_PLAY_STATUS,
    MAX_SPEED_MPH,
    MESSAGE_KEY,
    MS_PER_DAY,
    PLAY_KEY,
    RAW_SAMPLE_KEY,
    VALUE_COLUMNS,
    SAMPLE_KEY,
    TELEMETRY_TYPES,
)
from yardlake.storage.tables import TableSpec

# Data quality rules for tracking samples. Dashboards depend on the rule names.
VALID_SPEED = Rule("velocidad_valida", f"speed_mph BETWEEN 0 AND {MAX_SPEED_MPH}")
VALID_HEART_RATE = Rule("ritmo_cardiaco_valido", "heart_rate_bpm IS NOT NULL")
TRACKING_RULES = (VALID_SPEED, VALID_HEART_RATE)

SILVER_TRACKING = TableSpec(
    "silver_player_tracking",
    "silver",
    "One deduplicated, typed and validated row per player and instant.",
    partition_by="game_id",
    key=SAMPLE_KEY,
    rules=TRACKING_RULES,
    split_by=period_sql("event_ms", MS_PER_DAY),
)
QUARANTINE = TableSpec(
    "tracking_quarantine", "silver", "The samples that the rules dropped."
)

# Sort orders that determine which duplicate is kept for each ingestion route.
TOPIC_ORDER = MESSAGE_KEY
FILE_ORDER = ("source_file", *VALUE_COLUMNS)
TWO_ROUTE_ORDER = (*TOPIC_ORDER, *FILE_ORDER)

# The only non-telemetry bronze columns that are propagated to silver.
LINEAGE = ("ingested_at", "source_file", "route", "load_no")


def deduplicate_samples(
    bronze: DataFrame, order_cols: Sequence[str] = TOPIC_ORDER
) -> DataFrame:
    """Keep the first bronze row per sample, ordered by ``order_cols``."""
    # Put the timestamp first so that most sort comparisons are resolved on that column alone.
    return first_per_key(
        bronze,
        [*RAW_SAMPLE_KEY[::-1], *get_bucket_columns(bronze)],
        nulls_last(order_cols),
    )


def conform(
    df: DataFrame,
    keep: Sequence[str] = LINEAGE,
    grain: str = "second",
    now: Column | None = None,
) -> DataFrame:
    """Conform bronze rows to the silver schema, dropping broker columns, unknown fields and rescued data.

    ``event_ms`` keeps the exact event time and ``timestamp`` is truncated to the given grain.
    Telemetry columns missing from the input are omitted.
    """
    input_cols = set(df.columns)
    columns = {
        name: F.expr(f"try_cast(`{name}` AS {data_type})")
        for name, data_type in TELEMETRY_TYPES.items()
    }
    columns["acceleration_m_s2"] = fast_round(columns["acceleration_m_s2"], 2)
    columns["timestamp"] = F.timestamp_millis(truncate_to_grain("timestamp", grain))
    return df.select(
        *(value.alias(name) for name, value in columns.items() if name in input_cols),
        F.col("timestamp").alias("event_ms"),
        *(name for name in keep if name in input_cols),
        (F.current_timestamp() if now is None else now).alias("silver_processed_at"),
    )


def candidates(bronze: DataFrame, order_cols: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Deduplicate and conform bronze rows. The silver table enforces its rules and counts violations."""
    return conform(
        deduplicate_samples(bronze, order_cols), [*LINEAGE, *get_bucket_columns(bronze)]
    )


def in_lots(bronze: DataFrame, split: bool) -> DataFrame:
    """Repartition materialized bronze rows so that ``candidates`` and the write share one shuffle."""
    day_cols = [F.expr(period_sql("timestamp", MS_PER_DAY))] if split else []
    return repartition_into_buckets(
        bronze, ["game_id", *day_cols], RAW_SAMPLE_KEY, PLAY_KEY
    )


def clean(bronze: DataFrame, order_cols: Sequence[str] = TOPIC_ORDER) -> DataFrame:
    """Compute the silver rows without writing them.

    Unless a play is skewed, the deduplication shuffle also partitions by play, so downstream
    per-play operations need no further shuffle. The skew check scans two columns, so ``bronze``
    should be materialized.
    """
    return enforce_rules(
        candidates(repartition_unless_skewed(bronze, PLAY_KEY), order_cols),
        TRACKING_RULES,
    )


def samples(bronze: DataFrame) -> DataFrame:
    """Return the silver rows with a non-null game, play, player and timestamp."""
    return clean(bronze.filter(all_not_null(*RAW_SAMPLE_KEY)))


def sized_samples(
    bronze: DataFrame, positions: Sequence[str] = (), span_ms: int = 1
) -> tuple[DataFrame, int]:
    """Return the ``samples`` and an upper bound on their count per play and ``span_ms`` interval.

    If given, ``positions`` filters the samples. Duplicates may disagree on the position, so that
    filter must run after deduplication. They do share a player, so players who never held one of
    the positions are pruned first. A single scan of a few bronze columns finds the players to
    keep, detects skewed plays and computes the bound.
    """
    keyed_df = bronze.filter(all_not_null(*RAW_SAMPLE_KEY))
    matches_position = F.col("position").isin(*positions) if positions else F.lit(True)
    counts = keyed_df.groupBy(
        F.xxhash64(*PLAY_KEY).alias("play"),
        F.when(
            matches_position, F.xxhash64(*PLAY_KEY, floor_to("timestamp", span_ms))
        ).alias("span"),
        F.when(matches_position & F.lit(bool(positions)), F.col("player_id")).alias(
            "player"
        ),
    ).count()
    measure = F.expr(
        "CASE WHEN play IS NOT NULL THEN 'play' WHEN span IS NOT NULL THEN 'span' END"
    )
    stats = (
        counts.groupingSets([["play"], ["span"], ["player"]], "play", "span", "player")
        .agg(F.sum("count").alias("size"))
        .groupBy(measure.alias("measure"), "player")
        .agg(F.max("size").alias("largest"), F.sum("size").alias("total"))
        .orderBy(F.asc_nulls_last("measure"))
        .limit(MAX_PRUNING_VALUES)
        .collect()
    )
    sizes = {row.measure: (row.largest, row.total) for row in stats}
    if positions and len(stats) < MAX_PRUNING_VALUES:
        player_ids = sorted({row.player for row in stats} - {None})
        keyed_df = keyed_df.filter(F.col("player_id").isin(player_ids))
    candidate_df = candidates(
        repartition_unless_skewed(keyed_df, PLAY_KEY, sizes.get("play", (0, 0)))
    )
    return (
        enforce_rules(candidate_df, TRACKING_RULES).filter(matches_position),
        sizes.get("span", (0, 0))[0],
    )


def samples_at(bronze: DataFrame, positions: Sequence[str]) -> DataFrame:
    """Return the ``samples`` for the given positions, pruning other players before deduplication."""
    return sized_samples(bronze, positions, MS_PER_DAY)[0]


def union_routes(topic_bronze: DataFrame, landed_bronze: DataFrame) -> DataFrame:
    """Union both bronze sources, tagged by ``route``. Deduplicate the result with ``TWO_ROUTE_ORDER``."""
    routes = {"topic": topic_bronze, "files": landed_bronze}
    return union_all(df.withColumn("route", F.lit(name)) for name, df in routes.items())


def is_in_play() -> Column:
    return F.col("play_status") == ACTIVE_PLAY_STATUS


def has_coordinates() -> Column:
    return all_not_null("x_coord", "y_coord")
