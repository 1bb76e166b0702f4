"""Run settings, read from the Spark configuration under ``spark.yardlake.*``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.yardlake."

# Sentinel value for the `game_id` setting that selects every game.
ALL_GAMES = "TODOS"


@dataclass(frozen=True)
class Settings:
    """Input, output and filter settings for a run. The README describes each setting."""

    source: str | None = None
    catalogs: str | None = None
    landing: str | None = None
    warehouse: str | None = None
    game_id: str = ALL_GAMES
    grain: str = "second"
    down: int | None = field(default=None, metadata={"parse": int})
    min_plays: int | None = field(default=None, metadata={"parse": int})
    table: str = "silver_player_tracking"
    cluster_by: str = "player_id"
    database: str = "yardlake"
    every: str | None = None
    broker_servers: str | None = None
    broker_topic: str | None = None
    broker_username: str | None = None
    broker_password: str | None = field(default=None, repr=False)
    broker_offsets: str = "latest"

    @classmethod
    def of(cls, spark: SparkSession, **defaults) -> Settings:
        """Load settings from the session config, falling back to ``defaults`` for unset keys."""
        values = dict(defaults)
        for setting in fields(cls):
            raw_value = spark.conf.get(CONF_PREFIX + setting.name, None)
            if raw_value is not None:
                values[setting.name] = setting.metadata.get("parse", str)(raw_value)
        return cls(**values)

    def require(self, name: str) -> str:
        """Return the value of a required setting, raising ``ValueError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise ValueError(f"the setting {CONF_PREFIX}{name} is required")
        return value

    @property
    def cluster_columns(self) -> list[str]:
        return [name.strip() for name in self.cluster_by.split(",")]


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_values = {
        CONF_PREFIX + name: spark.conf.get(CONF_PREFIX + name, None) for name in values
    }
    for name, value in values.items():
        spark.conf.set(CONF_PREFIX + name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
