"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df
from tests.support import physical_plan, count_rows_read, to_sorted_tuples
from yardlake.analytics.coverage import rank_cornerbacks_by_distance
from yardlake.jobs import refresh
from yardlake.operators import groups, joins
from yardlake.plans import gold, separation
from yardlake.queries import entry_points
from yardlake.queries.inputs import QueryInputs
from yardlake.schema import PLAYER_GAME_KEY, PLAY_KEY
from yardlake.storage.tables import TableSpec
from yardlake.streaming import cleaning


@pytest.fixture
def plan_of(spark, archives, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")
    return lambda query: physical_plan(entry_points()[query](spark, archives["small"]))


@pytest.fixture
def every_play_is_hot(monkeypatch):
    monkeypatch.setattr(groups, "ALWAYS_HOT_ROWS", 0)


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*)", plan)


@pytest.mark.parametrize(
    "query",
    ["sprint_bouts", "coverage_assignments", "track_resampling", "player_pileups"],
)
def test_unskewed_play_queries_use_one_shuffle_and_no_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert len(shuffle_keys(plan)) == 1
    assert not re.search("Python|Pandas|Join|Cartesian", plan)


@pytest.mark.usefixtures("every_play_is_hot")
@pytest.mark.parametrize("query", ["track_resampling", "nearest_opponent_all_players"])
def test_hot_play_is_partitioned_by_time_and_deduplicated_map_side(plan_of, query):
    plan = plan_of(query)
    assert all(
        re.search("timestamp|event_ms|time_slice", key) for key in shuffle_keys(plan)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_repartition_is_skipped_when_one_key_has_a_third_of_the_rows(spark):
    uniform_df = spark.range(90_000).selectExpr("id div 100 AS k")
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id div 100) AS k")
    assert shuffle_keys(
        physical_plan(groups.repartition_unless_skewed(uniform_df, ["k"]))
    )
    assert not shuffle_keys(
        physical_plan(groups.repartition_unless_skewed(skewed_df, ["k"]))
    )


def test_loose_upper_bound_does_not_route_small_groups_to_large_path(spark):
    df = make_df(spark, [(None,), (None,), (1,)], "k int")

    def dispatch(limit):
        return groups.dispatch_by_group_size(
            df,
            ["k"],
            limit,
            small=lambda small_df: small_df.withColumn("way", F.lit("small")),
            large=lambda large_df: large_df.withColumn("way", F.lit("large")),
            at_most=4,
        )

    assert to_sorted_tuples(dispatch(2).distinct()) == [(None, "small"), (1, "small")]
    assert to_sorted_tuples(dispatch(1).distinct()) == [(None, "large"), (1, "small")]


def test_matchup_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("matchup_top10")
    (scan,) = [line for line in plan.splitlines() if "tracking_bronze" in line]
    assert "In(player_id" in scan and not re.search(
        "player_name|stamina_pct|topic", scan
    )
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_matchup_report_scans_bronze_at_most_twice(spark, archives):
    archive_dir = archives["medium"]
    row_count = QueryInputs(spark, archive_dir).history().count()
    build_report = entry_points()["matchup_top10"]
    assert (
        count_rows_read(spark, lambda: build_report(spark, archive_dir).collect())
        < 2.2 * row_count
    )


def test_silver_refresh_scans_once_for_statistics_and_once_for_rows(
    spark, warehouse, archives
):
    history_df = QueryInputs(spark, archives["small"]).history()
    rows_read = count_rows_read(
        spark, lambda: refresh.refresh_silver(warehouse, history_df)
    )
    assert rows_read == 2 * history_df.count()


def test_single_game_facts_do_not_scan_other_games(
    spark, warehouse, archives, configure, tmp_path
):
    history_df = QueryInputs(spark, archives["small"]).history()
    history_df.write.partitionBy("game_id").parquet(
        str(tmp_path / "tracking_bronze.parquet")
    )
    game_id, row_count = to_sorted_tuples(
        history_df.filter("game_id IS NOT NULL").groupBy("game_id").count()
    )[-1]
    configure("spark.yardlake.game_id", game_id)

    def run_query():
        entry_points()["fact_separation_one_game"](spark, str(tmp_path))

    assert count_rows_read(spark, run_query) <= 4 * row_count
    refresh.refresh_silver(warehouse, history_df)
    configure("spark.yardlake.warehouse", warehouse.root)
    assert count_rows_read(spark, run_query) <= 2 * row_count


@pytest.mark.parametrize(
    ("nest", "key"),
    [(gold.player_features, PLAYER_GAME_KEY), (gold.play_trajectories, PLAY_KEY)],
)
def test_unskewed_gold_aggregations_use_one_shuffle(
    spark, warehouse, archives, nest, key
):
    silver_df = refresh.refresh_silver(
        warehouse, QueryInputs(spark, archives["small"]).history()
    ).read()
    assert (
        len(
            shuffle_keys(
                physical_plan(nest(groups.repartition_unless_skewed(silver_df, key)))
            )
        )
        == 1
    )


def test_live_silver_deduplicates_map_side_before_shuffle(spark, archives):
    plan = physical_plan(
        cleaning.clean_on_time_samples(QueryInputs(spark, archives["small"]).history())
    )
    assert re.search(r"Exchange(.|\n)*WindowGroupLimit .* Partial", plan)


def test_single_game_facts_use_partition_pruning(spark, warehouse, archives):
    silver_df = refresh.refresh_silver(
        warehouse, QueryInputs(spark, archives["small"]).history()
    ).read()
    plan = physical_plan(separation.separation_facts(silver_df, game="g1"))
    assert re.search(r"PartitionFilters: \[[^]]*game_id#\d+ = g1", plan)


@pytest.mark.parametrize("hot", ["'practice'", "NULL"])
def test_only_hot_partitions_are_written_by_multiple_tasks(spark, warehouse, hot):
    df = spark.range(900_000).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id % 31)) AS game", "xxhash64(id) AS id"
    )
    table = warehouse.table(
        TableSpec("tracks", "silver", "A table for tests.", "game", ("id",))
    )
    stored_df = table.replace(df, sizes=groups.count_top_values(df, "game")).read(
        "file"
    )
    files_df = stored_df.groupBy("game", "file").count()
    assert files_df.filter(f"NOT game <=> {hot}").count() == 31
    row_counts = [
        count
        for (count,) in to_sorted_tuples(files_df.filter(f"game <=> {hot}"), "count")
    ]
    assert sum(row_counts) == 300_000 and max(row_counts) < 150_000


def test_read_after_small_upsert_needs_no_join_or_shuffle(spark, warehouse, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    table = warehouse.table(
        TableSpec("numbers", "gold", "A table for tests.", key=("id",))
    )
    table.replace(spark.range(200_000)).upsert(spark.range(3))
    assert not re.search("Join|Exchange", physical_plan(table.read()))


def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)

    def is_broadcast(text_length):
        right_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), text_length))
        joined_df = spark.range(9).join(joins.broadcast_if_small(right_df), "id")
        return "Broadcast" in physical_plan(joined_df)

    assert is_broadcast(1) and not is_broadcast(1000)


def test_pruning_never_drops_matching_rows(spark):
    df = make_df(spark, [(None,), (1,), (2,), (3,)], "k int")
    keys_df = df.filter("k IS NULL OR k = 2")
    assert to_sorted_tuples(joins.prune(df, keys_df, "k")) == [(None,), (2,)]
    assert to_sorted_tuples(joins.prune(df, keys_df, "k", limit=1)) == to_sorted_tuples(
        df
    )
    assert to_sorted_tuples(joins.prune_periods(df, keys_df, "k", 2)) == [
        (None,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(joins.semi_join(df, keys_df)) == [(None,), (2,)]


def test_pairs_of_oversized_tick_are_distributed_across_tasks(spark):
    tick_df = spark.range(600).selectExpr(
        "'g1' AS game_id",
        "'play_1' AS play_id",
        "0L AS event_ms",
        "string(id) AS player_id",
        "if(id % 2 = 0, 'WR', 'CB') AS position",
        "id / 5 AS x_coord",
        "0D AS y_coord",
    )
    pairs_df = rank_cornerbacks_by_distance(tick_df, max_packed=100)
    task_stats_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("closeness")
    )
    _, row_counts, rank_sums = zip(*to_sorted_tuples(task_stats_df))
    assert sum(row_counts) == 300 * 300 and sum(rank_sums) == 300 * sum(range(301))
    assert max(row_counts) < sum(row_counts) / 3
