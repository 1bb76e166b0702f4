"""Compute ``lead`` over a global key order without a single-partition sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlake.llm import tasks

_SAMPLES_PER_RANGE = 64
_MIN_ROWS_PER_SAMPLE = 4
_INT64_MIN = -(2**63)


def with_successor(df: DataFrame, key: str, column: str, output: str) -> DataFrame:
    """Add the next row's ``column`` as ``output``, wrapping from the last row to the first.

    Rows are ordered by the integer ``key`` (ascending, nulls first), with ties broken by
    ``column``. A single shuffle range-partitions them evenly, using existing keys as lower bounds.
    Each partition also receives a temporary copy of the next partition's boundary rows.
    """
    sort_key = F.coalesce(F.col(key).cast("long"), F.lit(_INT64_MIN))
    lower_bounds = _sample_range_bounds(df.select(sort_key.alias("place")))
    n_ranges = max(len(lower_bounds), 1)
    range_id_udf = tasks.batched_udf(
        df.sparkSession,
        lambda keys: pa.array(
            lower_bounds.searchsorted(keys.to_numpy(), "right") - 1, pa.int32()
        ),
        "int",
    )
    replica_flags = F.when(
        sort_key.isin(lower_bounds.tolist()), F.lit([False, True])
    ).otherwise(F.lit([False]))
    window_spec = Window.partitionBy("_range").orderBy("_borrowed", key, column)
    return (
        df.withColumn("_range", range_id_udf(sort_key))
        .withColumn("_borrowed", F.explode(replica_flags))
        .withColumn("_range", F.expr(f"pmod(_range - int(_borrowed), {n_ranges})"))
        .repartitionById(n_ranges, "_range")
        .withColumn(output, F.lead(column).over(window_spec))
        .filter("NOT _borrowed")
        .drop("_range", "_borrowed")
    )


def _sample_range_bounds(sort_keys: DataFrame) -> np.ndarray:
    """Return the minimum key and quantiles of a uniform sample, about one per shuffle partition."""
    n_partitions = int(sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLES_PER_RANGE * n_partitions
    min_key, n_rows = sort_keys.agg(F.min("place"), F.count("*")).first()
    sample = sort_keys.filter(
        F.xxhash64("place") % max(n_rows // sample_size, _MIN_ROWS_PER_SAMPLE) == 0
    )
    keys = sample.distinct().limit(4 * sample_size).toArrow()["place"].to_numpy()
    return np.union1d(keys, [min_key])[::_SAMPLES_PER_RANGE] if n_rows else keys
