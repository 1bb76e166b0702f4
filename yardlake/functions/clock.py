"""Epoch time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAIN_MS = {"millisecond": 1, "second": 1000}
SECONDS_PER_DAY = 86_400
_NUM_PERIODS = 4096


def floor_to(col_name: str, step: int) -> Column:
    """Round an integer column down to a multiple of ``step``."""
    return F.expr(f"`{col_name}` - pmod(`{col_name}`, {step})")


def period_number(col_name: str, period_length: int) -> Column:
    """Return the index of the fixed-length period that an integer column falls in."""
    return F.expr(f"`{col_name}` div {period_length}")


def period_sql(time_expr: str, period_length: int) -> str:
    """Build SQL for a period index, wrapped so outlier timestamps cannot inflate cardinality."""
    return f"pmod({time_expr} div {period_length}, {_NUM_PERIODS})"


def truncate_to_grain(col_name: str, grain: str) -> Column:
    """Round epoch milliseconds down to the whole second or millisecond."""
    if grain not in GRAIN_MS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_MS)}, not {grain!r}")
    return floor_to(col_name, GRAIN_MS[grain])


def utc_date(col_name: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col_name) / SECONDS_PER_DAY).cast("int")
    )


def arrival_delay_ms() -> Column:
    """Return the latency from event time to broker arrival, in fractional milliseconds."""
    return (F.unix_micros("kafka_timestamp") - F.col("timestamp") * 1000) / 1000
