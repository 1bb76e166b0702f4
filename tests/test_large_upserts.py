"""Tests for upserts with too many keys to broadcast and target parts too large to shuffle."""

from __future__ import annotations

import pytest

from tests.rows import make_df
from tests.support import count_rows_shuffled, to_sorted_tuples
from yardlake.operators import joins
from yardlake.storage import tables
from yardlake.storage.tables import TableSpec

SPEC = TableSpec(
    "numbers", "gold", "A table for tests.", key=("id",), split_by="id % 2"
)


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(tables, "_FEW_ROWS", 0)


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["overfull", "roomy"])
def test_bloom_filter_preserves_join_results(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    matched = [(None,), (0,), *zip(range(0, 200, 2))]
    unmatched = [(1,), *zip(range(1, 200, 2))]
    df = make_df(spark, matched + unmatched, "k bigint")
    keys_df = make_df(spark, matched, "k int")
    assert to_sorted_tuples(joins.semi_join(df, keys_df)) == matched
    assert (
        to_sorted_tuples(joins.union_all(joins.anti_join_parts(df, keys_df)))
        == unmatched
    )


def test_unchanged_rows_are_not_shuffled_until_file_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_FILES_PER_PART", 1)
    table = warehouse.table(SPEC).replace(
        spark.range(5000).selectExpr("id", "0 v"), split=True
    )
    changes = spark.range(10).selectExpr("id", "1 v")
    assert count_rows_shuffled(spark, lambda: table.upsert(changes)) < 500
    assert to_sorted_tuples(table.read()) == [(n, int(n < 10)) for n in range(5000)]
    assert len(table.upsert(changes).read().inputFiles()) == 2
    assert to_sorted_tuples(table.read()) == [(n, int(n < 10)) for n in range(5000)]
