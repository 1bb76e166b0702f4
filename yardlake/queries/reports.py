"""Football analytics reports: matchups, coverage, workload and positioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlake.analytics import coverage, field, matchups, ratings, sketches, workload
from yardlake.plans import separation
from yardlake.queries.inputs import QueryInputs
from yardlake.settings import Settings


def matchup_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten receiver-cornerback matchups by mean separation."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.top_matchups_by_separation(
        inputs.facts(), inputs.players(), inputs.plays()
    )


def matchup_third_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top matchups by separation, filtered by ``down`` and ``min_plays`` (both default to 3)."""
    inputs = QueryInputs(spark, data_dir)
    settings = Settings.of(spark, down=3, min_plays=3)
    return matchups.top_matchups_by_separation(
        inputs.facts(),
        inputs.players(),
        inputs.plays(),
        settings.down,
        settings.min_plays,
    )


def separation_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median separation by down and coverage, with subtotals and a grand total."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.aggregate_by_situation(inputs.facts(), inputs.plays())


def separation_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate separation by playing surface and weather."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.aggregate_by_conditions(
        inputs.facts(), inputs.games(), inputs.plays()
    )


def separation_by_height_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate separation by the height difference between receiver and cornerback."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.aggregate_by_height_gap(
        inputs.facts(), inputs.players(), inputs.plays()
    )


def separation_by_point_in_time_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate separation by receiver team, using a point-in-time join to the player history."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.aggregate_by_historical_team(
        inputs.facts(), inputs.player_history(), inputs.plays()
    )


def receiver_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's weekly separation trend within a season."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.compute_weekly_trend(
        inputs.facts(), inputs.games(), inputs.players(), inputs.plays()
    )


def cornerback_coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cornerbacks by separation allowed, league-wide and within their team."""
    inputs = QueryInputs(spark, data_dir)
    return matchups.rank_cornerbacks(inputs.facts(), inputs.players(), inputs.plays())


def adjusted_matchup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted separation ratings for receivers and cornerbacks."""
    inputs = QueryInputs(spark, data_dir)
    return ratings.fit_adjusted_ratings(inputs.facts(), inputs.plays())


def receiver_corner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cornerbacks by distance to each receiver per tick, for double coverage analysis."""
    return coverage.rank_cornerbacks_by_distance(
        *QueryInputs(spark, data_dir).matchup_samples()
    )


def play_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's initial, maximum and final separation per play."""
    return coverage.compute_separation_profile(
        QueryInputs(spark, data_dir).separations()
    )


def receiver_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals within a play where a receiver has at least three yards of separation."""
    return coverage.find_open_windows(QueryInputs(spark, data_dir).separations())


def coverage_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each receiver's primary cornerback and the coverage hand-offs per play."""
    return coverage.infer_coverage_assignments(
        QueryInputs(spark, data_dir).separations()
    )


def nearest_opponent_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's nearest opponent per tick."""
    samples_df, max_samples_per_tick = QueryInputs(spark, data_dir).sized_samples()
    return separation.nearest_of_other_team(samples_df, at_most=max_samples_per_tick)


def quarterback_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon and for how long opponents come within two yards of the quarterback."""
    return coverage.compute_quarterback_pressure(
        *QueryInputs(spark, data_dir).sized_samples()
    )


def player_game_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's distance and time in speed zones per game."""
    return workload.compute_game_workload(QueryInputs(spark, data_dir).samples())


def sprint_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's sprints with their length and speed."""
    return workload.find_sprints(QueryInputs(spark, data_dir).samples())


def peak_sustained_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's highest one-second mean speed per game."""
    return workload.compute_sustained_speed(QueryInputs(spark, data_dir).samples())


def fastest_players_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest players per position, with the play in which each reached top speed."""
    inputs = QueryInputs(spark, data_dir)
    return workload.find_fastest_by_position(inputs.samples(), inputs.players())


def huddle_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's heart rate drop between a play and the end of the next huddle."""
    return workload.compute_huddle_recovery(QueryInputs(spark, data_dir).samples())


def stamina_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rate of stamina decline per game."""
    return workload.compute_stamina_decline(QueryInputs(spark, data_dir).samples())


def player_form_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's speed and heart rate in a game with their previous three games."""
    return workload.compute_form_baseline(QueryInputs(spark, data_dir).samples())


def field_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field occupancy heatmap by team and position on a five-yard grid."""
    return field.build_heatmap(QueryInputs(spark, data_dir).samples())


def formation_at_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's personnel and spread at the start of every play."""
    return field.summarize_formations(QueryInputs(spark, data_dir).samples())


def player_pileups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three or more players in contact per tick."""
    return field.find_pileups(*QueryInputs(spark, data_dir).sized_samples())


def approx_tracking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player, play and sample counts directly from bronze."""
    return sketches.estimate_distinct_counts(QueryInputs(spark, data_dir).history())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and heart rate percentiles per position, for use as baselines."""
    return sketches.estimate_vital_quantiles(QueryInputs(spark, data_dir).samples())
