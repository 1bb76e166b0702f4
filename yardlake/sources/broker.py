"""Kafka source for the live telemetry topic. Requires Spark's ``spark-sql-kafka`` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlake.settings import Settings

LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Spread a backlog across several micro-batches, and a hot Kafka partition across several tasks.
MAX_RECORDS_PER_BATCH = 500_000_000
MAX_RECORDS_PER_TASK = 500_000


def build_kafka_options(
    settings: Settings, login_module: str = LOGIN_MODULE
) -> dict[str, str]:
    """Build Kafka reader options for SASL/PLAIN authentication over TLS.

    Expired offsets do not fail the stream; the offset-gap audit detects them afterwards.
    Platforms that shade the Kafka client should pass their own ``login_module``.
    """
    username = _quote_jaas_value(settings.require("broker_username"))
    password = _quote_jaas_value(settings.require("broker_password"))
    return {
        "subscribe": settings.require("broker_topic"),
        "startingOffsets": settings.broker_offsets,
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
        "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
        "kafka.bootstrap.servers": settings.require("broker_servers"),
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            f"{login_module} required username={username} password={password};"
        ),
    }


def subscribe(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return a stream of raw Kafka records: key, value, topic, partition, offset and timestamp."""
    return spark.readStream.load(format="kafka", **build_kafka_options(settings))


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
