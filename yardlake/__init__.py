"""Player-tracking analytics on Apache Spark, from raw telemetry to reports and models."""

__version__ = "0.1.0"
