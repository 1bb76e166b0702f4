"""Stream samples that arrive within the allowed lateness into an append-only silver table.

The query is stateless. Duplicates of a sample share its timestamp, so a batch only needs to be
deduplicated against the stored keys in its event-time range, which the allowed lateness bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardlake.functions.clock import arrival_delay_ms, period_sql
from yardlake.functions.keys import all_not_null
from yardlake.operators import quality
from yardlake.plans import silver
from yardlake.schema import MS_PER_DAY, MS_PER_HOUR, RAW_SAMPLE_KEY, SAMPLE_KEY
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import TableSpec
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import runner

LIVE_SILVER = TableSpec(
    "silver_player_tracking_live",
    "silver",
    "Each valid sample that arrived in time, appended once.",
    partition_by="game_id",
    split_by=period_sql("event_ms", MS_PER_DAY),
)
LIVE_SILVER_BATCH_METRICS = TableSpec(
    "live_silver_admissions",
    "silver",
    "The rows that each batch of live silver got and refused.",
)

ALLOWED_LATENESS_MS = MS_PER_HOUR


def start_live_silver(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> StreamingQuery:
    """Append each valid sample that reached the broker within ``lateness_ms`` of its event time.

    Quality rules run before deduplication here, because appended rows cannot be retracted. Heavily
    duplicated samples are reduced within each task before the shuffle. ``LIVE_SILVER_BATCH_METRICS``
    records each batch's counts of rule failures and of rows rejected as ``too_late`` or ``too_early``.
    """
    table = warehouse.table(LIVE_SILVER)
    delay_ms = arrival_delay_ms()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count_if(delay_ms > lateness_ms).alias("too_late"),
            F.count_if(delay_ms < -lateness_ms).alias("too_early"),
            *quality.build_rule_counters(silver.TRACKING_RULES),
        )
        warehouse.table(LIVE_SILVER_BATCH_METRICS).append(metrics_df, batch_id)
        samples_df = clean_on_time_samples(batch_df, lateness_ms)
        if table.exists():
            samples_df = checkpoint(samples_df)
            min_ms, max_ms = samples_df.agg(
                F.min("event_ms"), F.max("event_ms")
            ).first()
            existing_df = table.read_near(samples_df).filter(
                F.col("event_ms").between(min_ms, max_ms)
            )
            samples_df = samples_df.join(
                existing_df, list(SAMPLE_KEY), "left_anti"
            ).select(*samples_df.columns)
        table.append(samples_df, batch_id)

    return runner.start(bronze_df, table, append_batch, every)


def clean_on_time_samples(
    batch_df: DataFrame, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Return the batch's valid, on-time samples, deduplicated and in the silver schema."""
    on_time_df = batch_df.filter(
        all_not_null(*RAW_SAMPLE_KEY) & (F.abs(arrival_delay_ms()) <= lateness_ms)
    )
    return silver.candidates(quality.enforce_rules(on_time_df, silver.TRACKING_RULES))


def count_late_rows(warehouse: Warehouse) -> int:
    """Count the rows that arrived too late, across all batches and restarts."""
    return warehouse.read(LIVE_SILVER_BATCH_METRICS).agg(F.sum("too_late")).first()[0]
