"""Data quality queries: rule metrics, data loss, duplicates, schema drift and sensor faults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlake.analytics import audits, signal
from yardlake.operators import quality
from yardlake.operators.joins import union_all
from yardlake.plans import bronze, drift, silver
from yardlake.plans.dimensions import DIMENSIONS
from yardlake.queries.inputs import HISTORY_TABLE, TOPIC_TABLE, QueryInputs
from yardlake.schema import MESSAGE_KEY, TRACK_KEY
from yardlake.storage.warehouse import Warehouse


def tracking_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for each tracking rule per game."""
    deduplicated_df = silver.deduplicate_samples(QueryInputs(spark, data_dir).history())
    metrics_df = quality.rule_metrics(
        deduplicated_df, silver.TRACKING_RULES, by=["game_id"]
    )
    return metrics_df.drop("action").withColumn(
        "failed_share", F.expr("failed / (passed + failed)")
    )


def tracking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows rejected from silver and list them with their failed rules."""
    deduplicated_df = silver.deduplicate_samples(QueryInputs(spark, data_dir).history())
    table = Warehouse.scratch(spark).table(silver.QUARANTINE)
    quarantine_df = table.replace(
        quality.quarantine(deduplicated_df, silver.TRACKING_RULES)
    ).read()
    return quarantine_df.selectExpr(
        *MESSAGE_KEY,
        *TRACK_KEY,
        "timestamp AS event_ms",
        "speed_mph",
        "heart_rate_bpm",
        "failed_rules",
    )


def dimension_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for the twelve catalog rules over all rows of the three catalogs."""
    inputs = QueryInputs(spark, data_dir)
    return _union_with_source_table(
        {
            dim.source: quality.rule_metrics(
                dim.typed(inputs.table(dim.source)), dim.rules
            )
            for dim in DIMENSIONS
        }
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog keys and report where their rows conflict."""
    inputs = QueryInputs(spark, data_dir)
    return _union_with_source_table(
        {dim.source: dim.key_conflicts(inputs.table(dim.source)) for dim in DIMENSIONS}
    )


def rescued_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unknown and type-mismatched fields rescued during file ingestion, per day."""
    return drift.rescued_fields_by_day(QueryInputs(spark, data_dir).lines())


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw messages that identify no sample to the dead-letter table and list the reasons."""
    dead_letters_df = bronze.extract_dead_letters(
        QueryInputs(spark, data_dir).records()
    )
    table = Warehouse.scratch(spark).table(bronze.DEAD_LETTERS).replace(dead_letters_df)
    return table.read().drop("topic", "key", "value")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic and history tables."""
    inputs = QueryInputs(spark, data_dir)
    return _union_with_source_table(
        {
            name: audits.find_offset_gaps(inputs.table(name))
            for name in (TOPIC_TABLE, HISTORY_TABLE)
        }
    )


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the samples from the live topic with those from its file backup, per play."""
    return audits.reconcile_routes(*QueryInputs(spark, data_dir).both_routes())


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile broker arrival delays per game, as a basis for setting the allowed lateness."""
    return audits.compute_arrival_delays(QueryInputs(spark, data_dir).history())


def duplicate_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates removed per game and how many conflict with the retained record."""
    return audits.summarize_duplicates(QueryInputs(spark, data_dir).history())


def find_orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys with no matching dimension row."""
    inputs = QueryInputs(spark, data_dir)
    return audits.find_orphan_keys(
        inputs.facts(), inputs.games(), inputs.plays(), inputs.players()
    )


def roster_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name, team and position mismatches between the telemetry and the player dimension."""
    inputs = QueryInputs(spark, data_dir)
    return audits.find_roster_mismatches(inputs.samples(), inputs.players())


def find_sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals within a play where a player's signal is missing."""
    return signal.find_dropouts(QueryInputs(spark, data_dir).samples())


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report players whose sensors have heart rate or clock faults, or missing or corrupt positions."""
    return signal.find_sensor_faults(QueryInputs(spark, data_dir).samples())


def play_frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame completeness for each play."""
    return signal.compute_frame_completeness(QueryInputs(spark, data_dir).samples())


def find_position_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that are off the field or imply an impossible speed."""
    return signal.find_position_jumps(QueryInputs(spark, data_dir).samples())


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common 5 Hz time grid, filling short gaps."""
    return signal.resample(QueryInputs(spark, data_dir).samples())


def _union_with_source_table(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("source_table"), "*")
        for name, df in dfs_by_table.items()
    )
