"""Lookup tables too large to broadcast fall back to shuffle joins, which must not change results."""

from __future__ import annotations

import pytest

from tests.support import data_folder, to_sorted_tuples
from yardlake.llm import queries, simhash
from yardlake.operators import joins


def unique_documents(spark, folder):
    return simhash.drop_near_duplicates(queries.read_documents(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        queries.nearest_embeddings,
        queries.repeated_passages,
        queries.page_texts,
        unique_documents,
    ],
)
def test_results_match_with_broadcast_joins_disabled(
    spark, configure, monkeypatch, job
):
    folder = data_folder("sf0.001")
    expected = to_sorted_tuples(job(spark, folder))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 13)
    shuffle_join_df = job(spark, folder)
    assert (
        "Broadcast"
        not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )
    assert expected and to_sorted_tuples(shuffle_join_df) == expected
