"""Test that streaming results match batch after restarts, failures and out-of-order input."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.rows import KICKOFF_MS, cornerback_sample, make_df, from_epoch_ms, sample
from tests.support import (
    assert_rows_equal,
    md5,
    records,
    count_rows_read,
    run_reference_sql,
    to_sorted_tuples,
)
from yardlake.analytics.matchups import MATCHUP_MEAN_COLUMN, MATCHUP_PLAYS_COLUMN
from yardlake.jobs import medallion
from yardlake.jobs.medallion import LANDED_ROUTE, STAR_ROUTE, TOPIC_ROUTE
from yardlake.ml import features, win
from yardlake.plans import bronze, gold, silver
from yardlake.queries import ingestion
from yardlake.queries.inputs import TOPIC_TABLE, PLAY_LABELS_TABLE, QueryInputs
from yardlake.schema import MS_PER_DAY, MS_PER_HOUR
from yardlake.sources import broker, landing, replay
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import cleaning, ingest, live_view, monitoring, views

# View factories, keyed by the name of the reference SQL query each view must match.
HISTORY_VIEWS = {
    "stream_player_features": lambda warehouse, _: views.player_features(warehouse),
    "stream_speed_windows": lambda warehouse, _: views.speed_windows(warehouse),
    "stream_activity_sessions": lambda warehouse, _: views.activity_sessions(warehouse),
}
TOPIC_VIEWS = {
    "stream_separation": lambda warehouse, _: views.receiver_separation(warehouse),
    "stream_player_latest_state": lambda warehouse, _: views.latest_state(warehouse),
    "stream_heart_rate_alerts": lambda warehouse, inputs: views.heart_rate_alerts(
        warehouse, inputs.players
    ),
    "stream_matchup_leaderboard": lambda warehouse, inputs: views.matchup_leaderboard(
        warehouse, inputs.players, inputs.plays
    ),
}


def replay_out_of_order(messages_df, warehouse):
    """Yield the stream after each of three batches, in which duplicates can precede originals."""
    for remainder in range(3):
        batch_df = messages_df.filter(f"offset % 3 = {remainder}")
        yield replay.publish_records(batch_df, warehouse.path("in"))


def publish_samples(warehouse, *samples, first_offset=0):
    bronze_df = rows.bronze(warehouse.spark, *samples, first_offset=first_offset)
    return replay.publish_records(bronze_df, warehouse.path("in"))


def crash(*_, **__):
    raise RuntimeError("power cut")


@pytest.fixture(scope="module")
def fed_views(spark, archives):
    inputs = QueryInputs(spark, archives["awkward"])

    def run_view(name):
        warehouse = Warehouse.scratch(spark)
        view = {**HISTORY_VIEWS, **TOPIC_VIEWS}[name](warehouse, inputs)
        topic_df = bronze.decode_records(inputs.table(TOPIC_TABLE))
        for stream in replay_out_of_order(
            topic_df if name in TOPIC_VIEWS else inputs.history(), warehouse
        ):
            view.start(stream).awaitTermination()
        return records(
            warehouse.read(views.LEADERBOARD) if view.publish else view.read()
        )

    with ThreadPoolExecutor(7) as pool:
        yield {
            name: pool.submit(run_view, name) for name in [*HISTORY_VIEWS, *TOPIC_VIEWS]
        }


def test_streaming_scores_match_batch_scores(spark, warehouse, archives):
    inputs = QueryInputs(spark, archives["small"])
    features_df = features.from_silver(inputs.samples())
    model = win.train(features_df, inputs.table(PLAY_LABELS_TABLE))
    view = views.play_scores(warehouse, model)
    for stream in replay_out_of_order(inputs.history(), warehouse):
        view.start(stream).awaitTermination()
    assert_rows_equal(view.read(), win.score(model, features_df, "samples"))


def test_feed_health_metrics_accumulate_across_restarts_and_are_published(
    spark, warehouse, archives
):
    topic_df = QueryInputs(spark, archives["awkward"]).table(TOPIC_TABLE)
    observed_count = 0
    for stream in replay_out_of_order(topic_df, warehouse):
        query = monitoring.start_feed_health(bronze.decode_records(stream), warehouse)
        query.awaitTermination()
        observed_count += query.lastProgress.observedMetrics[
            monitoring.RULE_METRICS
        ].messages
    assert observed_count == topic_df.count()
    expected = run_reference_sql(archives["awkward"], "stream_rule_metrics")
    assert_rows_equal(warehouse.read(monitoring.FEED_HEALTH), expected)


def test_late_sample_merges_two_sessions_after_failed_batch_is_retried(
    warehouse, monkeypatch
):
    view = views.activity_sessions(warehouse)
    view.start(
        publish_samples(warehouse, sample(at=-4000), sample(at=4000))
    ).awaitTermination()
    assert to_sorted_tuples(view.read(), "samples") == [(1,), (1,)]
    stream = publish_samples(warehouse, sample(at=0), first_offset=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(live_view, "rebuild_touched", crash)
        view.start(stream).awaitTermination()
    view.start(stream).awaitTermination()
    assert to_sorted_tuples(view.read(), "samples") == [(3,)]
    assert live_view.get_log_table([view]).read().count() == 3


def test_running_view_processes_new_records(warehouse):
    view = views.latest_state(warehouse)
    query = view.start(publish_samples(warehouse, sample(at=200)), every="1 second")
    try:
        query.processAllAvailable()
        publish_samples(
            warehouse,
            sample(at=0, x_coord=9.0),
            sample("other", x_coord=1.0),
            first_offset=1,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(view.read(), "player_id", "x_coord") == [
        ("11_Arlo", 0.0),
        ("other", 1.0),
    ]


def test_latest_state_skips_history_scan_until_invalidated_by_duplicate(
    spark, warehouse
):
    view = views.latest_state(warehouse)

    def run_batch_and_count_reads(week, offset, **fields):
        row = sample(game_id=f"game_{week}", at=7 * week * MS_PER_DAY, **fields)
        stream = publish_samples(warehouse, row, first_offset=offset)
        return count_rows_read(spark, lambda: view.start(stream).awaitTermination())

    # Ignore the first two batches: the first builds the summaries and the second partitions them.
    _, _, *read_counts = (
        run_batch_and_count_reads(week, offset=10 + week) for week in (1, 2, 3, 4, 0)
    )
    assert len(set(read_counts)) == 1
    assert to_sorted_tuples(view.read(), "game_id") == [("game_4",)]
    run_batch_and_count_reads(4, offset=0, speed_mph=-1.0)
    assert to_sorted_tuples(view.read(), "game_id") == [("game_3",)]


def test_live_silver_counts_late_rows_across_restarts_and_deduplicates_without_state(
    warehouse,
):
    late_sample = sample(
        at=200, kafka_timestamp=from_epoch_ms(KICKOFF_MS + 201 + MS_PER_HOUR)
    )
    batches = [
        (sample(speed_mph=-1.0), sample(), sample(), late_sample),
        (sample(), sample(at=MS_PER_DAY)),
        (late_sample, late_sample),
        (sample(ingested_at=from_epoch_ms(KICKOFF_MS + MS_PER_DAY)),),
    ]
    for samples in batches:
        query = cleaning.start_live_silver(
            publish_samples(warehouse, *samples), warehouse
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert cleaning.count_late_rows(warehouse) == 3
    silver_df = warehouse.read(cleaning.LIVE_SILVER)
    assert to_sorted_tuples(silver_df, "event_ms") == [
        (KICKOFF_MS,),
        (KICKOFF_MS + MS_PER_DAY,),
    ]


def test_running_leaderboard_picks_up_late_arriving_play_dimension_row(
    spark, warehouse
):
    player_rows = [(md5(player), player, "AAA") for player in ("11_Arlo", "cb")]
    players_df = make_df(
        spark, player_rows, "player_sk string, full_name string, team string"
    )
    play_numbers = [1]

    def load_plays():
        return make_df(
            spark,
            [(md5(f"g1||play_{number}"),) for number in play_numbers],
            "play_sk string",
        )

    second_play = sample(play_id="play_2"), cornerback_sample(
        "cb", 6.0, play_id="play_2"
    )
    stream = publish_samples(
        warehouse, sample(), cornerback_sample("cb", 2.0), *second_play
    )
    query = views.matchup_leaderboard(warehouse, lambda: players_df, load_plays).start(
        stream, "1 second"
    )
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(
            warehouse.read(views.LEADERBOARD), MATCHUP_PLAYS_COLUMN, MATCHUP_MEAN_COLUMN
        ) == [(1, 2.0)]
        play_numbers.append(2)
        publish_samples(warehouse, sample(game_id="g2"), first_offset=4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        warehouse.read(views.LEADERBOARD), MATCHUP_PLAYS_COLUMN, MATCHUP_MEAN_COLUMN
    ) == [(2, 4.0)]


def test_second_subscription_resumes_from_checkpoint(
    spark, warehouse, configure, monkeypatch
):
    configure("spark.yardlake.broker_servers", "made-up-for-the-test:9092")
    with pytest.raises(ValueError, match="warehouse"):
        ingestion.broker_live_subscription(spark, "")
    configure("spark.yardlake.warehouse", warehouse.root)
    for offset in (0, 5):
        kafka_df = rows.make_kafka_df(spark, b"{}", first_offset=offset)
        stream = replay.publish_records(kafka_df, warehouse.path("in"))
        monkeypatch.setattr(broker, "subscribe", Mock(return_value=stream))
        report_df = ingestion.broker_live_subscription(spark, "")
    assert to_sorted_tuples(report_df, "messages", "lost_messages") == [(2, 4)]


def test_rows_read_per_batch_do_not_grow_with_history(spark, warehouse):
    def run_batch_and_count_reads(week):
        fields = {"game_id": f"game_{week}", "at": 7 * week * MS_PER_DAY}
        matchup_samples = sample(**fields), cornerback_sample("cb", 1.0, **fields)
        payloads = (rows.as_json(row).encode() for row in matchup_samples)
        kafka_df = rows.make_kafka_df(spark, *payloads, first_offset=2 * week)
        stream = replay.publish_records(kafka_df, warehouse.path("in"))
        return count_rows_read(
            spark, lambda: STAR_ROUTE.start(stream, warehouse).awaitTermination()
        )

    _, *read_counts = map(run_batch_and_count_reads, range(4))
    assert len(set(read_counts)) == 1


def test_pipeline_recovers_from_failure_between_silver_and_gold(
    spark, warehouse, monkeypatch
):
    def publish_record(offset, **fields):
        kafka_df = rows.make_kafka_df(
            spark, rows.as_json(sample(**fields)).encode(), first_offset=offset
        )
        return replay.publish_records(kafka_df, warehouse.path("in"))

    TOPIC_ROUTE.start(publish_record(0), warehouse).awaitTermination()
    stream = publish_record(1, at=200, speed_mph=20.0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(medallion, "concurrently", crash)
        TOPIC_ROUTE.start(stream, warehouse).awaitTermination()
    TOPIC_ROUTE.start(stream, warehouse).awaitTermination()
    assert warehouse.read(bronze.TOPIC_BRONZE).count() == 2
    assert to_sorted_tuples(warehouse.read(gold.PLAYER_FEATURES), "avg_speed_mph") == [
        (15.0,)
    ]
    assert to_sorted_tuples(
        warehouse.read(gold.PLAY_TRAJECTORY), "max_speed_in_play"
    ) == [(20.0,)]


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes a JSON Lines landing file and returns the directory's stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_file(name, *samples):
        (landing_dir / name).write_text("\n".join(map(json.dumps, samples)))
        return landing.stream_lines(spark, str(landing_dir))

    return write_file


def test_each_landed_file_is_read_once_and_idle_run_writes_nothing(warehouse, land):
    LANDED_ROUTE.start(
        land("b 1+1.json", sample(speed_mph=2.0)), warehouse
    ).awaitTermination()
    stream = land("a.json", sample(speed_mph=1.0, status="stray"))
    for _ in range(2):
        LANDED_ROUTE.start(stream, warehouse).awaitTermination()
    files = to_sorted_tuples(warehouse.read(bronze.LANDED_BRONZE), "source_file")
    assert files == [("a.json",), ("b 1+1.json",)]
    tracking_table = LANDED_ROUTE.table(warehouse, silver.SILVER_TRACKING)
    assert to_sorted_tuples(tracking_table.read(), "source_file", "speed_mph") == [
        ("a.json", 1.0)
    ]
    assert len(list(Path(tracking_table.path).glob("*.json"))) == 2


def test_schema_evolution_adds_column_and_rescues_type_mismatches(warehouse, land):
    samples = [sample(), sample(at=1, battery_pct=80), sample(at=2, battery_pct="low")]
    for i, row in enumerate(samples):
        stream = land(f"{i}.json", row)
        ingest.start_landed_ingest(stream, warehouse, evolve=True).awaitTermination()
    bronze_df = warehouse.read(bronze.LANDED_BRONZE)
    assert to_sorted_tuples(bronze_df, "timestamp", "battery_pct", "_rescued_data") == [
        (KICKOFF_MS, None, None),
        (KICKOFF_MS + 1, 80, None),
        (KICKOFF_MS + 2, None, '{"battery_pct":"low"}'),
    ]


def test_integer_column_widens_without_rewriting_earlier_files(warehouse, land):
    for i, level in enumerate([80, 79.5, 3]):
        stream = land(f"{i}.json", sample(battery_pct=level))
        ingest.start_landed_ingest(stream, warehouse, evolve=True).awaitTermination()
    table = warehouse.table(bronze.LANDED_BRONZE)
    assert [dtype for name, dtype in table.read().dtypes if "battery" in name] == [
        "double"
    ]
    assert to_sorted_tuples(table.read(), "battery_pct") == [(3.0,), (79.5,), (80.0,)]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3


def test_schema_evolution_adds_arbitrary_fields_and_reports_name_conflicts(
    spark, tmp_path
):
    valid_names = [
        *(f"sensor_{i}" for i in range(300)),
        "gps-fix",
        "señal",
        "_seq",
        "a.b, `c'",
    ]
    conflicting_names = ["TEAM", "_batch"]
    line = json.dumps(sample(**dict.fromkeys(valid_names + conflicting_names, 1)))
    rows.lines(spark, line).write.parquet(str(tmp_path / "landed_lines.parquet"))
    report_df = ingestion.landed_schema_evolution(spark, str(tmp_path))
    field_stats = {name: tuple(stats) for name, *stats in to_sorted_tuples(report_df)}
    assert {field_stats[name] for name in valid_names} == {("bigint", 1, 0, True)}
    assert {field_stats[name] for name in conflicting_names} == {(None, 0, 1, False)}
