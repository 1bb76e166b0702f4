"""Euclidean distances in any number of dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare distances at six decimal places so that floating-point error never breaks a tie.
DISTANCE_SCALE = 1e6


def vector_norm(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of the vector with the given components."""
    return F.sqrt(reduce(add, (F.pow(component, 2.0) for component in components)))


def planar_distance(a: Column, b: Column) -> Column:
    """Return the distance between two structs with ``x`` and ``y`` fields."""
    return vector_norm([a["x"] - b["x"], a["y"] - b["y"]])


def round_distance(distance: Column) -> Column:
    """Round a distance for ranking and threshold comparisons."""
    return F.rint(distance * DISTANCE_SCALE) / DISTANCE_SCALE
