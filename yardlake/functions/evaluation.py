"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown past ``value`` so downstream filters do not re-evaluate it.

    This is a generator: use it at the top level of ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))
