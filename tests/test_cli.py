"""End-to-end tests that run CLI jobs sequentially against a single warehouse."""

from __future__ import annotations

import json

import pytest

from tests import rows
from tests.support import (
    assert_rows_equal,
    records,
    run_reference_sql,
    to_sorted_tuples,
)
from yardlake import cli
from yardlake.plans.dimensions import DIMENSIONS

REPORT_SQL = """
    SELECT receiver.full_name AS receptor_ofensivo, receiver.team AS equipo,
        corner.full_name AS esquinero_defensor,
        round(avg(separation_yards), 2) AS promedio_separacion_yardas,
        count(DISTINCT play_sk) AS total_jugadas_analizadas
    FROM analysts.platinum_fact_separation
    JOIN analysts.gold_dim_play USING (play_sk)
    JOIN analysts.gold_dim_player AS receiver ON receiver.player_sk = offensive_player_sk
    JOIN analysts.gold_dim_player AS corner ON corner.player_sk = defensive_player_sk
    GROUP BY ALL ORDER BY 4 DESC, 1, 2 NULLS LAST, 3 LIMIT 10"""


@pytest.fixture
def run(spark, warehouse):
    def run_job(*args, **settings):
        overrides = {"warehouse": warehouse.root, **settings}.items()
        cli.run(
            spark,
            cli.parse_args(
                [*args, *(f"--set={name}={value}" for name, value in overrides)]
            ),
        )

    return run_job


def test_topic_job_continues_from_backfill(run, warehouse, archives):
    run("backfill", source=archives["small"])
    run("topic", source=archives["small"])
    facts_df = warehouse.stored("platinum_fact_separation").read()
    assert_rows_equal(
        facts_df, run_reference_sql(archives["small"], "history_live_fact_run")
    )


def test_file_only_sample_updates_stored_report(spark, run, warehouse, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    messages = (
        rows.as_json(sample).encode()
        for sample in (rows.sample(), rows.cornerback_sample("21_Brix", 8.0))
    )
    rows.make_kafka_df(spark, *messages).write.parquet(
        str(tmp_path / "telemetry_topic.parquet")
    )
    csv_rows = {
        "game": "",
        "play": "play_1,g1",
        "player": "11_Arlo,Ann Arlo\n21_Brix,Bo Brix",
    }
    for dimension in DIMENSIONS:
        header = ",".join(dimension.columns)
        (tmp_path / f"dim_{dimension.name}.csv").write_text(
            f"{header}\n{csv_rows[dimension.name]}"
        )

    def run_and_read_report(job):
        run(job, source=tmp_path, catalogs=tmp_path, landing=landing_dir)
        report_df = spark.table("yardlake.gold_matchups")
        return to_sorted_tuples(report_df, "esquinero_defensor", "mean_separation")

    assert run_and_read_report("routes") == [("Bo Brix", 8.0)]
    (landing_dir / "a.json").write_text(
        json.dumps(rows.cornerback_sample("21_Brix", 3.0, at=200))
    )
    assert run_and_read_report("routes") == [("Bo Brix", 3.0)]
    run_and_read_report("refresh")
    players_csv = tmp_path / "dim_player.csv"
    players_csv.write_text(players_csv.read_text().replace("Bo Brix", "Bob Brix"))
    assert run_and_read_report("routes") == [("Bob Brix", 3.0)]


def test_landing_job_uses_and_evolves_inferred_schema(run, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(json.dumps(rows.sample(battery_pct=80)))
    run("infer", landing=landing_dir)
    run("landing", landing=landing_dir)
    (landing_dir / "b.json").write_text(
        json.dumps(rows.sample(play_id="play_2", test=True, route="go"))
    )
    run("landing", "--evolve", landing=landing_dir)

    landed_df = warehouse.stored("bronze_landed_telemetry").read()
    expected = [(None, True, "route"), (80, None, None)]
    assert (
        to_sorted_tuples(landed_df, "battery_pct", "test", "rescued_fields") == expected
    )
    assert warehouse.stored("gold_play_trajectory_landed").read().count() == 2


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("topic", "gold_play_trajectory"),
        ("clean", "silver_player_tracking_live"),
        ("monitor", "feed_health"),
        ("live state speed", "live_player_state"),
    ],
)
def test_streaming_job_populates_target_table(run, warehouse, archives, job, table):
    run(*job.split(), source=archives["small"])
    assert not warehouse.stored(table).read().isEmpty()


def test_live_scores_require_trained_model(run, archives):
    with pytest.raises(FileNotFoundError, match="train"):
        run("live", "scores", source=archives["small"])


def test_query_command_prints_result(run, archives, capsys):
    run("query", "dimension_rule_metrics", source=archives["small"])
    assert "down_valido" in capsys.readouterr().out


def test_settings_are_scoped_to_one_job(spark, run):
    with pytest.raises(ValueError, match="spark.yardlake.landing"):
        run("landing", game_id="g1")
    assert spark.conf.get("spark.yardlake.game_id", None) is None


def test_rejects_unknown_setting():
    with pytest.raises(SystemExit):
        cli.parse_args(["refresh", "--set", "colour=red"])
