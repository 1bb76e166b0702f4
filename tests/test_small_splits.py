"""Test that dense files are read in small input splits without modifying the caller's session."""

from __future__ import annotations

import pytest

from tests.support import to_sorted_tuples
from yardlake import session
from yardlake.queries.inputs import HISTORY_TABLE, QueryInputs
from yardlake.sources import replay


@pytest.fixture(autouse=True)
def tiny_splits(monkeypatch):
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", 1024)


def test_history_is_read_in_small_splits(spark, tmp_path):
    path = str(tmp_path / f"{HISTORY_TABLE}.parquet")
    spark.range(2000, numPartitions=1).write.parquet(path)
    history_df = QueryInputs(spark, str(tmp_path)).history()
    assert history_df.rdd.getNumPartitions() > 4 and to_sorted_tuples(
        history_df
    ) == list(zip(range(2000)))
    assert spark.read.parquet(path).rdd.getNumPartitions() == 1


def test_micro_batch_is_read_in_small_splits(spark, tmp_path):
    stream = replay.publish_records(
        spark.range(2000, numPartitions=1), f"{tmp_path}/in"
    )
    batch_stats = []
    writer = stream.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).foreachBatch(
        lambda batch_df, _: batch_stats.append(
            (batch_df.rdd.getNumPartitions() > 4, batch_df.count())
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_stats == [(True, 2000)]
