"""Tests for tables that are computed and written in one shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    count_rows_shuffled,
    run_reference_sql,
    to_sorted_tuples,
)
from yardlake.jobs import refresh
from yardlake.operators import groups, lots
from yardlake.queries.inputs import RUN_METADATA_COLUMNS, QueryInputs


def test_bucketing_splits_only_large_partitions_and_colocates_keys(spark, monkeypatch):
    monkeypatch.setattr(lots, "LOT_ROWS", 100)
    df = spark.range(500).selectExpr(
        "if(id < 400, NULL, 'small') AS folder", "id div 2 AS k"
    )
    bucketed = lots.repartition_into_buckets(df, ["folder"], ["k"])
    counts = bucketed.groupBy("folder").agg(
        F.count("*"), F.count_distinct(lots.BUCKET_COLUMN)
    )
    assert to_sorted_tuples(counts) == [(None, 400, 4), ("small", 100, 1)]
    assert bucketed.select("k", lots.BUCKET_COLUMN).distinct().count() == 250


def test_silver_is_built_in_one_shuffle(spark, warehouse, archives):
    history = QueryInputs(spark, archives["small"]).history()
    rows_shuffled = count_rows_shuffled(
        spark, lambda: refresh.refresh_silver(warehouse, history)
    )
    assert rows_shuffled < 1.2 * history.count()


@pytest.mark.parametrize(
    ("module", "limit"), [(lots, "LOT_ROWS"), (groups, "ALWAYS_HOT_ROWS")]
)
def test_silver_matches_reference_with_large_games_or_skewed_plays(
    spark, warehouse, archives, monkeypatch, module, limit
):
    monkeypatch.setattr(module, limit, 5)
    silver_df = refresh.refresh_silver(
        warehouse, QueryInputs(spark, archives["awkward"]).history()
    ).read()
    assert_rows_equal(
        silver_df.drop(*RUN_METADATA_COLUMNS),
        run_reference_sql(archives["awkward"], "silver_tracking"),
    )
