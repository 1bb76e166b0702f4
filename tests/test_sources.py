from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.rows import make_df, from_epoch_ms
from tests.support import assert_rows_equal, to_sorted_tuples
from yardlake.settings import Settings
from yardlake.sources import broker, catalogs, replay
from yardlake.sources.archive import Archive

# Dummy broker address and credentials, for tests only.
BROKER_SETTINGS = Settings(
    broker_servers="broker.invalid:9092",
    broker_topic="telemetry",
    broker_username="reader",
    broker_password='not"real\\',
)


def test_subscription_uses_sasl_ssl_starts_at_latest_and_tolerates_data_loss():
    options = broker.build_kafka_options(BROKER_SETTINGS)
    assert (options["subscribe"], options["kafka.security.protocol"]) == (
        "telemetry",
        "SASL_SSL",
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )


def test_password_is_escaped_in_jaas_config_and_omitted_from_repr():
    jaas_config = broker.build_kafka_options(BROKER_SETTINGS)["kafka.sasl.jaas.config"]
    assert jaas_config.endswith(r'username="reader" password="not\"real\\";')
    assert "real" not in repr(BROKER_SETTINGS)


def test_missing_credential_error_includes_config_key():
    with pytest.raises(ValueError, match="spark.yardlake.broker_password"):
        broker.build_kafka_options(replace(BROKER_SETTINGS, broker_password=None))


def test_session_config_overrides_job_defaults(spark, configure):
    configure("spark.yardlake.down", "2")
    assert Settings.of(spark, down=3, min_plays=3) == Settings(down=2, min_plays=3)


def test_edge_case_values_round_trip_through_csv(spark, tmp_path):
    values = [
        " pad ",
        'a "b", c',
        "two\nlines",
        "a\r\nb\rc",
        "\\",
        '\\"',
        "#",
        "é" * 50_000,
        None,
    ]
    df = make_df(spark, [(value, value) for value in values], "a string, b string")
    path = replay.export_catalog(df, str(tmp_path / "catalog"))
    assert_rows_equal(catalogs.read_catalog(spark, path), df)


def test_archive_reads_parquet_directories_with_naive_timestamps(spark, tmp_path):
    (tmp_path / "moments.parquet").mkdir()
    for ms in range(2):
        naive_table = pa.table({"at": [from_epoch_ms(ms).replace(tzinfo=None)]})
        pq.write_table(naive_table, tmp_path / "moments.parquet" / f"part-{ms}.parquet")
    archive = Archive(spark, str(tmp_path))
    streamed_rows = []
    writer = archive.stream("moments").writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(to_sorted_tuples(batch_df))
    ).start().awaitTermination()
    assert (
        to_sorted_tuples(archive.table("moments"))
        == streamed_rows
        == [(from_epoch_ms(0),), (from_epoch_ms(1),)]
    )


def test_batches_contain_every_row_once_in_arrival_order(spark):
    df = make_df(
        spark, [(n, from_epoch_ms(n // 2)) for n in range(90)], "n int, at timestamp"
    )
    batches = [
        to_sorted_tuples(batch_df, "n")
        for batch_df in replay.split_into_batches(df, "at", 3)
    ]
    assert all(batches) and [n for batch in batches for (n,) in batch] == list(
        range(90)
    )
