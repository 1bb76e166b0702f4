"""Per-minute message volume and data quality metrics for the live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardlake.functions.clock import floor_to, period_sql
from yardlake.operators.quality import passes_drop_rules
from yardlake.plans.silver import TRACKING_RULES, VALID_HEART_RATE, VALID_SPEED
from yardlake.schema import MS_PER_DAY, MS_PER_MINUTE, TELEMETRY_FIELDS
from yardlake.storage.tables import TableSpec
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import runner

FEED_HEALTH = TableSpec(
    "feed_health",
    "gold",
    "Messages and rule failures per minute.",
    key=("minute_start",),
    split_by=period_sql("unix_millis(minute_start)", MS_PER_DAY),
)

RULE_METRICS = "rules"


def start_feed_health(
    bronze_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert counts per minute of broker time, and report per-batch counts in the query progress.

    There is no watermark, so a message is counted no matter how late it is read. The state is one
    row of counters per minute, regardless of volume.
    """
    table = warehouse.table(FEED_HEALTH)
    per_minute_df = (
        bronze_df.observe(RULE_METRICS, *_feed_health_aggregates())
        .withColumn("arrival_ms", F.unix_millis("kafka_timestamp"))
        .groupBy(
            F.timestamp_millis(floor_to("arrival_ms", MS_PER_MINUTE)).alias(
                "minute_start"
            )
        )
        .agg(*_feed_health_aggregates())
    )
    return runner.start(
        per_minute_df,
        table,
        lambda batch_df, _: table.upsert(batch_df),
        every,
        "update",
    )


def _feed_health_aggregates() -> list[Column]:
    is_undecoded = F.expr(
        " AND ".join(f"`{name}` IS NULL" for name in TELEMETRY_FIELDS)
    )
    return [
        F.count("*").alias("messages"),
        F.count_if(is_undecoded).alias("undecoded"),
        F.count_if(~VALID_SPEED.holds()).alias("speed_failures"),
        F.count_if(~VALID_HEART_RATE.holds()).alias("heart_rate_failures"),
        F.count_if(passes_drop_rules(TRACKING_RULES)).alias("passed"),
    ]
