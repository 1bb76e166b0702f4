"""Audits of the feeds and the star schema for missing, late, duplicate and unmatched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.functions.keys import all_not_null, surrogate_key
from yardlake.functions.quoting import sql_name
from yardlake.operators.joins import union_all
from yardlake.operators.quality import passes_drop_rules
from yardlake.operators.ranks import histogram, values_at_ranks
from yardlake.operators.sequences import find_missing_ranges
from yardlake.plans.silver import TRACKING_RULES, union_routes
from yardlake.schema import MESSAGE_KEY, PLAY_KEY, RAW_SAMPLE_KEY, VALUE_COLUMNS
from yardlake.storage.scratch import checkpoint

DELAY_PERCENTILES = (50, 95, 99)
DELAY_THRESHOLDS_MS = {"over_10_seconds": 10_000, "over_10_minutes": 600_000}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges for each Kafka partition."""
    gaps = find_missing_ranges(messages, ["partition"], "offset")
    return gaps.withColumn("missing", F.expr("last_missing - first_missing + 1"))


def compute_arrival_delays(bronze: DataFrame) -> DataFrame:
    """Compute exact sensor-to-broker latency percentiles per game over deduplicated messages."""
    delays = (
        bronze.filter(all_not_null("game_id", "timestamp"))
        .selectExpr(
            *MESSAGE_KEY, "game_id", "unix_millis(kafka_timestamp) - timestamp AS delay"
        )
        .distinct()
    )
    delay_counts = checkpoint(histogram(delays, ["game_id"], "delay"))
    rank_exprs = {f"p{p}_ms": f"(total * {p} + 99) div 100" for p in DELAY_PERCENTILES}
    totals = delay_counts.groupBy("game_id").agg(
        F.sum("frequency").alias("messages"),
        F.max("delay").alias("max_ms"),
        *(
            F.expr(f"sum(if(delay > {threshold_ms}, frequency, 0))").alias(name)
            for name, threshold_ms in DELAY_THRESHOLDS_MS.items()
        ),
    )
    return totals.join(
        values_at_ranks(delay_counts, ["game_id"], "delay", rank_exprs), "game_id"
    ).select("game_id", "messages", *rank_exprs, "max_ms", *DELAY_THRESHOLDS_MS)


def summarize_duplicates(bronze: DataFrame) -> DataFrame:
    """Summarize, per game, what deduplication removes and how many keys have conflicting values.

    Duplicates are compared by a 64-bit hash of their value columns to reduce shuffle size.
    """
    null_flags = (F.isnull(name) for name in VALUE_COLUMNS)
    return (
        bronze.filter(all_not_null(*RAW_SAMPLE_KEY))
        .groupBy(*RAW_SAMPLE_KEY, *MESSAGE_KEY)
        .agg(
            F.count("*").alias("stored"),
            F.min(F.xxhash64(*VALUE_COLUMNS, *null_flags)).alias("readings"),
            F.bool_and(passes_drop_rules(TRACKING_RULES)).alias("valid"),
        )
        .groupBy(*RAW_SAMPLE_KEY[::-1])
        .agg(
            F.sum("stored").alias("stored"),
            F.count("*").alias("sent"),
            (F.min("readings") != F.max("readings")).alias("conflicting"),
            (F.bool_or("valid") & ~F.min_by("valid", F.struct(*MESSAGE_KEY))).alias(
                "lost"
            ),
        )
        .groupBy("game_id")
        .agg(
            F.sum("stored").alias("row_count"),
            F.sum("sent").alias("messages"),
            F.count("*").alias("sample_keys"),
            F.count_if(F.col("sent") > 1).alias("resent_keys"),
            F.count_if("conflicting").alias("conflicting_keys"),
            F.count_if("lost").alias("lost_keys"),
        )
    )


def reconcile_routes(topic_bronze: DataFrame, file_bronze: DataFrame) -> DataFrame:
    """Count samples per play that are in both ingestion sources, in only one, or mismatched."""
    return (
        union_routes(topic_bronze, file_bronze)
        .filter(all_not_null(*RAW_SAMPLE_KEY))
        .groupBy(*RAW_SAMPLE_KEY, "speed_mph", "heart_rate_bpm")
        .agg(
            *(
                F.bool_or(F.col("route") == source).alias(source)
                for source in ("topic", "files")
            )
        )
        .groupBy(*RAW_SAMPLE_KEY)
        .agg(
            F.bool_or("topic").alias("topic"),
            F.bool_or("files").alias("files"),
            F.expr("bool_or(topic AND files) AS agreed"),
        )
        .groupBy(*PLAY_KEY)
        .agg(
            F.expr("count_if(topic AND files) AS in_both"),
            F.expr("count_if(NOT files) AS topic_only"),
            F.expr("count_if(NOT topic) AS files_only"),
            F.expr("count_if(topic AND files AND NOT agreed) AS differing"),
        )
    )


def find_orphan_keys(
    facts: DataFrame, games: DataFrame, plays: DataFrame, players: DataFrame
) -> DataFrame:
    """Return fact foreign keys with no dimension row, which inner joins would silently drop."""
    foreign_keys = {
        "game": ("game_sk", games.select("game_sk")),
        "play": ("play_sk", plays.select("play_sk")),
        "receiver": ("offensive_player_sk", players.select("player_sk")),
        "defender": ("defensive_player_sk", players.select("player_sk")),
    }
    dimension_keys = union_all(
        keys.toDF("missing_sk").withColumn("role", F.lit(role))
        for role, (_, keys) in foreign_keys.items()
    )
    foreign_key_cols = [
        F.col(column).alias(role) for role, (column, _) in foreign_keys.items()
    ]
    return (
        facts.unpivot("timestamp", foreign_key_cols, "role", "missing_sk")
        .groupBy("role", "missing_sk")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .join(dimension_keys, ["role", "missing_sk"], "left_anti")
    )


def find_roster_mismatches(samples: DataFrame, players: DataFrame) -> DataFrame:
    """Return telemetry names, teams and positions that differ from the player dimension."""
    roster = players.selectExpr(
        "player_sk", "struct(full_name, team, position) AS listed"
    )
    unpivot_expr = """stack(3,
        'name', player_name, listed.full_name,
        'team', team, listed.team,
        'position', position, listed.position
    ) AS (attribute, telemetry_value, dimension_value)"""
    return (
        samples.groupBy("player_id", "game_id", "player_name", "team", "position")
        .count()
        .withColumn("player_sk", surrogate_key("player_id"))
        .join(roster, "player_sk")
        .selectExpr("player_id", "game_id", "count", unpivot_expr)
        .filter(
            "telemetry_value IS NOT NULL AND NOT telemetry_value <=> dimension_value"
        )
        .groupBy("player_id", "attribute", "telemetry_value", "dimension_value")
        .agg(
            F.sum("count").alias("samples"), F.count_distinct("game_id").alias("games")
        )
    )


def summarize_games(spark: SparkSession, database: str) -> DataFrame:
    """Summarize the published star schema per game, querying its tables by name in Spark SQL."""
    quoted_db = sql_name(database)
    return spark.sql(f"""WITH reported AS (
            SELECT game_id, separation_yards FROM {quoted_db}.platinum_fact_separation
            WHERE play_sk IN (SELECT play_sk FROM {quoted_db}.gold_dim_play)
                AND offensive_player_sk IN (SELECT player_sk FROM {quoted_db}.gold_dim_player)
                AND defensive_player_sk IN (SELECT player_sk FROM {quoted_db}.gold_dim_player)
        ), entries (game_id, kind, value) AS (
            SELECT game_id, 'reported', separation_yards FROM reported
            UNION ALL SELECT game_id, 'game', season FROM {quoted_db}.gold_dim_game
            UNION ALL SELECT game_id, 'play', NULL FROM {quoted_db}.gold_dim_play
            UNION ALL SELECT game_id, 'sample', NULL FROM {quoted_db}.silver_player_tracking
            UNION ALL SELECT game_id, 'features', NULL FROM {quoted_db}.gold_player_realtime_features
            UNION ALL SELECT game_id, 'trajectory', NULL FROM {quoted_db}.gold_play_trajectory
            UNION ALL SELECT game_id, 'fact', NULL FROM {quoted_db}.platinum_fact_separation
        )
        SELECT game_id,
            int(max(value) FILTER (WHERE kind = 'game')) AS season,
            count_if(kind = 'sample') AS samples,
            count_if(kind = 'features') AS feature_rows,
            count_if(kind = 'trajectory') AS trajectory_rows,
            count_if(kind = 'fact') AS facts,
            count_if(kind = 'play') AS listed_plays,
            count_if(kind = 'reported') AS reported_facts,
            avg(value) FILTER (WHERE kind = 'reported') AS mean_separation
        FROM entries GROUP BY game_id""")
