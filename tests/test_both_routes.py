"""Test ingesting the Kafka topic and its file backup in a single stream."""

from __future__ import annotations

import threading

from yardlake.jobs import medallion, merges, refresh
from yardlake.plans import bronze
from yardlake.queries.inputs import LANDED_LINES_TABLE, TOPIC_TABLE, QueryInputs
from yardlake.sources import landing, replay
from yardlake.storage.tables import Table


def test_both_routes_append_to_bronze_concurrently(
    spark, warehouse, archives, monkeypatch
):
    original_append = Table.append
    barrier = threading.Barrier(2, timeout=60)

    def append_after_barrier(table, df, batch_id):
        barrier.wait()
        return original_append(table, df, batch_id)

    monkeypatch.setattr(Table, "append", append_after_barrier)
    monkeypatch.setattr(merges, "merge_star_schema", lambda *_: None)
    monkeypatch.setattr(refresh, "refresh_matchups", lambda *_: None)
    messages_df, lines_df = map(
        QueryInputs(spark, archives["small"]).table, (TOPIC_TABLE, LANDED_LINES_TABLE)
    )
    topic_stream = replay.publish_records(messages_df, warehouse.path("inbox"))
    landing_stream = landing.stream_lines(
        spark, replay.write_landing_files(lines_df, warehouse.path("landing"))
    )
    medallion.run_both_routes(topic_stream, landing_stream, warehouse)
    assert warehouse.read(bronze.TOPIC_BRONZE).count() == messages_df.count()
    assert (
        warehouse.read(bronze.BACKUP_BRONZE).count()
        == bronze.decode_lines(lines_df).count()
    )
