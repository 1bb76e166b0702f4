"""Tests that partition sizes stay bounded as the row count grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from yardlake.operators import groups
from yardlake.session import get_default_parallelism


@pytest.mark.parametrize("waves", [2, 6])
def test_repartition_unless_skewed_bounds_partition_size(spark, monkeypatch, waves):
    monkeypatch.setattr(groups, "TASK_ROWS", 500)
    num_rows = waves * get_default_parallelism(spark) * 500
    df = groups.repartition_unless_skewed(
        spark.range(num_rows).selectExpr("id div 5 AS k"), ["k"]
    )
    sizes = [
        size for _, size in to_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == num_rows and max(sizes) < 1000


@pytest.mark.parametrize("crowd", [0, 50], ids=["even", "crowded"])
@pytest.mark.parametrize("at_most", [None, 100], ids=["counted", "loose_bound"])
def test_dispatch_by_group_size_bounds_partition_size(
    spark, monkeypatch, at_most, crowd
):
    monkeypatch.setattr(groups, "TASK_ROWS", 500)
    num_rows = 4 * get_default_parallelism(spark) * 500
    df = spark.range(num_rows).selectExpr(f"if(id < {crowd}, NULL, id div 5) AS k")

    def count_with_partition_id(subset):
        return subset.groupBy("k").count().withColumn("task", F.spark_partition_id())

    result = groups.dispatch_by_group_size(
        df, ["k"], 10, count_with_partition_id, count_with_partition_id, at_most
    )
    sizes = [size for _, size in to_sorted_tuples(result.groupBy("task").sum("count"))]
    assert sum(sizes) == num_rows and max(sizes) < 1000
