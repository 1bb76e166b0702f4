"""Numeric parsing, rounding and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int_sql(col_name: str) -> str:
    """Build SQL casting a string column to a 32-bit integer; null if invalid ('3.0', '6-2', 'OT')."""
    return rf"try_cast(regexp_extract(`{col_name}`, r'^ *([+-]?[0-9]+) *\z', 1) AS INT)"


def fast_round(value: Column, scale: int) -> Column:
    """Round like ``F.round``, using its slow decimal arithmetic only for near-ties or large values."""
    scaled = value * 10**scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e9)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, nearest / 10**scale + 0.0).otherwise(
        F.round(value, scale)
    )


def exact_sum(col_name: str) -> Column:
    """Compute an order-independent decimal sum of a column whose values are below one million.

    Sensor readings have few decimal places, so nearly all can be summed as integer thousandths.
    """
    value = F.col(col_name)
    thousandths = F.rint(value * 1000)
    is_low_precision = thousandths / 1000 == value
    low_precision_sum = (
        F.sum(F.when(is_low_precision, thousandths.cast("long"))).cast("decimal(19,0)")
        / 1000
    )
    high_precision_sum = F.sum(F.when(~is_low_precision, value.cast("decimal(24,18)")))
    return F.zeroifnull(low_precision_sum) + F.zeroifnull(high_precision_sum)


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Round ``total / count`` in decimal arithmetic, so exact ties always round away from zero."""
    return F.round(total.cast("decimal(38,18)") / count, scale).cast("double")


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements; null if there are none."""
    non_null_values = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
        F.size(non_null_values),
    )
