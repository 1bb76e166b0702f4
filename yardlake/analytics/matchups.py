"""Star-schema reports on the separation fact table.

Facts are pre-aggregated by play and player pair before being joined to dimensions. Every report
keeps only plays present in the play dimension, which excludes huddles. Dimension joins have no
broadcast hints: the play dimension grows with the feed, so Spark decides based on its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardlake.functions.keys import all_not_null
from yardlake.operators.dedup import nulls_last
from yardlake.operators.joins import join_null_safe
from yardlake.operators.ranks import histogram, values_at_ranks, with_rank
from yardlake.plans.dimensions import PLAUSIBLE_HEIGHT
from yardlake.plans.player_versions import with_player_version_as_of
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import TableSpec

RECEIVER_KEY = "offensive_player_sk"
DEFENDER_KEY = "defensive_player_sk"

# Matchup report column names: receiver, team, cornerback, mean separation and play count.
MATCHUP_COLUMNS = ("receptor_ofensivo", "equipo", "esquinero_defensor")
MATCHUP_MEAN_COLUMN = "promedio_separacion_yardas"
MATCHUP_PLAYS_COLUMN = "total_jugadas_analizadas"

MATCHUP_REPORT = TableSpec(
    "gold_matchups", "gold", "Every named matchup, the ten widest marked."
)


def aggregate_play_matchups(
    facts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum separation and count fact rows by play, receiver, defender and any ``extra_keys``."""
    return facts.groupBy(*extra_keys, "play_sk", RECEIVER_KEY, DEFENDER_KEY).agg(
        F.sum("separation_yards").alias("yards"), F.count("*").alias("fact_rows")
    )


def filter_known_plays(rows: DataFrame, plays: DataFrame) -> DataFrame:
    return rows.join(plays, "play_sk", "left_semi")


def aggregate_matchup_totals(
    play_matchups: DataFrame, players: DataFrame, plays: DataFrame
) -> DataFrame:
    """Aggregate per-play matchups by receiver name, receiver team and defender name.

    Grouping by name can merge distinct players who share a name.
    """
    receiver_col, team_col, defender_col = MATCHUP_COLUMNS
    return (
        filter_known_plays(play_matchups, plays)
        .join(
            _alias_player_dimension(
                players, RECEIVER_KEY, full_name=receiver_col, team=team_col
            ),
            RECEIVER_KEY,
        )
        .join(
            _alias_player_dimension(players, DEFENDER_KEY, full_name=defender_col),
            DEFENDER_KEY,
        )
        .groupBy(*MATCHUP_COLUMNS)
        .agg(_sum_column("yards"), _sum_column("fact_rows"), _count_distinct_plays())
    )


def leaderboard(
    totals: DataFrame, min_plays: int | None = None, size: int = 10
) -> DataFrame:
    """Return the top ``size`` matchups from ``aggregate_matchup_totals`` by mean separation."""
    report = totals.select(*MATCHUP_COLUMNS, *_report_columns())
    if min_plays is not None:
        report = report.filter(F.col(MATCHUP_PLAYS_COLUMN) >= min_plays)
    return report.orderBy(
        F.desc(MATCHUP_MEAN_COLUMN), *nulls_last(MATCHUP_COLUMNS)
    ).limit(size)


def build_matchup_report(
    facts: DataFrame, players: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return every matchup with its fact count, unrounded mean separation and a top-10 flag."""
    totals = checkpoint(
        aggregate_matchup_totals(aggregate_play_matchups(facts), players, plays)
    )
    top_matchups = leaderboard(totals).select(
        *MATCHUP_COLUMNS, F.lit(True).alias("in_top10")
    )
    return join_null_safe(
        totals, F.broadcast(top_matchups), MATCHUP_COLUMNS, "left"
    ).select(
        *MATCHUP_COLUMNS,
        *_report_columns(),
        F.col("fact_rows").alias("facts"),
        F.expr("yards / fact_rows AS mean_separation"),
        F.col("in_top10").isNotNull().alias("in_top10"),
    )


def top_matchups_by_separation(
    facts: DataFrame,
    players: DataFrame,
    plays: DataFrame,
    down: int | None = None,
    min_plays: int | None = None,
    size: int = 10,
) -> DataFrame:
    """Return the receiver-cornerback pairs with the highest mean separation."""
    if down is not None:
        plays = plays.filter(F.col("down") == down)
    return leaderboard(
        aggregate_matchup_totals(aggregate_play_matchups(facts), players, plays),
        min_plays,
        size,
    )


def aggregate_by_situation(facts: DataFrame, plays: DataFrame) -> DataFrame:
    """Aggregate separation over all grouping sets of down and coverage, with exact medians."""
    situation_cols = ["down", "expected_coverage"]
    group_cols = ["level", *situation_cols]
    enriched_facts = checkpoint(
        facts.join(plays, "play_sk").select(
            "play_sk", "separation_yards", *situation_cols
        )
    )
    summary = (
        enriched_facts.groupBy("play_sk", *situation_cols)
        .agg(F.sum("separation_yards").alias("yards"), F.count("*").alias("fact_rows"))
        .transform(_expand_grouping_sets)
        .groupBy(*group_cols)
        .agg(
            _sum_column("fact_rows"),
            F.count("*").alias("plays"),
            _mean_separation().alias("mean_separation"),
        )
    )
    medians = values_at_ranks(
        histogram(
            _expand_grouping_sets(enriched_facts), group_cols, "separation_yards"
        ),
        group_cols,
        "separation_yards",
        {"lower": "(total + 1) div 2", "upper": "total div 2 + 1"},
    ).selectExpr(*group_cols, "(lower + upper) / 2 AS median_separation")
    return join_null_safe(summary, medians, group_cols)


def aggregate_by_conditions(
    facts: DataFrame, games: DataFrame, plays: DataFrame
) -> DataFrame:
    """Aggregate separation by playing surface and weather."""
    condition_cols = ["turf_type", "weather_conditions"]
    enriched_facts = filter_known_plays(facts, plays).join(
        games.select("game_sk", *condition_cols), "game_sk"
    )
    return enriched_facts.groupBy(*condition_cols).agg(
        F.count_distinct("game_sk").alias("games"),
        _count_distinct_plays(),
        F.count("*").alias("fact_rows"),
        F.avg("separation_yards").alias("mean_separation"),
        F.stddev_samp("separation_yards").alias("stddev_separation"),
    )


def aggregate_by_height_gap(
    facts: DataFrame, players: DataFrame, plays: DataFrame
) -> DataFrame:
    """Aggregate separation by height difference in inches (receiver minus cornerback)."""
    valid_players = players.filter(PLAUSIBLE_HEIGHT.holds())
    return (
        filter_known_plays(aggregate_play_matchups(facts), plays)
        .join(
            _alias_player_dimension(
                valid_players, RECEIVER_KEY, height_in="receiver_height"
            ),
            RECEIVER_KEY,
        )
        .join(
            _alias_player_dimension(
                valid_players, DEFENDER_KEY, height_in="defender_height"
            ),
            DEFENDER_KEY,
        )
        .groupBy(F.expr("receiver_height - defender_height").alias("height_gap_in"))
        .agg(
            F.count_distinct(RECEIVER_KEY, DEFENDER_KEY).alias("matchups"),
            _count_distinct_plays(),
            _sum_column("fact_rows"),
            _mean_separation().alias("mean_separation"),
        )
    )


def compute_weekly_trend(
    facts: DataFrame, games: DataFrame, players: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compute each receiver's weekly, previous-week and season-to-date mean separation."""
    game_weeks = games.select("game_sk", "season", "week").filter(
        all_not_null("season", "week")
    )
    season_window = Window.partitionBy("player_sk", "season").orderBy("week")
    cumulative_mean = F.sum("yards").over(season_window) / F.sum("fact_rows").over(
        season_window
    )
    return (
        filter_known_plays(aggregate_play_matchups(facts, ["game_sk"]), plays)
        .join(game_weeks, "game_sk")
        .groupBy(F.col(RECEIVER_KEY).alias("player_sk"), "season", "week")
        .agg(
            _count_distinct_plays(),
            _sum_column("yards"),
            _sum_column("fact_rows"),
            _mean_separation().alias("mean_separation"),
        )
        .join(players.select("player_sk", "full_name"), "player_sk")
        .select(
            "player_sk",
            "full_name",
            "season",
            "week",
            "plays",
            "mean_separation",
            F.lag("mean_separation").over(season_window).alias("previous_mean"),
            cumulative_mean.alias("season_to_date_mean"),
        )
    )


def aggregate_by_historical_team(
    facts: DataFrame, history: DataFrame, plays: DataFrame
) -> DataFrame:
    """Aggregate separation by the receiver's team as of each fact's timestamp.

    ``rows_of_former_players`` counts the facts whose receiver is currently on a different team.
    """
    play_facts = filter_known_plays(facts, plays).select(
        "play_sk", RECEIVER_KEY, "timestamp", "separation_yards"
    )
    current_teams = _alias_player_dimension(
        history.filter("is_current"), RECEIVER_KEY, team="team_today"
    )
    return (
        with_player_version_as_of(play_facts, history, RECEIVER_KEY)
        .filter(F.col("player").isNotNull())
        .groupBy("player.team", RECEIVER_KEY, "play_sk")
        .agg(F.sum("separation_yards").alias("yards"), F.count("*").alias("fact_rows"))
        .join(current_teams, RECEIVER_KEY)
        .groupBy("team")
        .agg(
            F.count_distinct(RECEIVER_KEY).alias("receivers"),
            _count_distinct_plays(),
            _sum_column("fact_rows"),
            _mean_separation().alias("mean_separation"),
            F.expr(
                "sum(if(team <=> team_today, 0, fact_rows)) AS rows_of_former_players"
            ),
        )
    )


def rank_cornerbacks(
    facts: DataFrame, players: DataFrame, plays: DataFrame, min_plays: int = 3
) -> DataFrame:
    """Rank cornerbacks by lowest mean separation allowed, league-wide and within each team."""
    cornerback_stats = checkpoint(
        filter_known_plays(aggregate_play_matchups(facts), plays)
        .groupBy(F.col(DEFENDER_KEY).alias("player_sk"))
        .agg(
            _count_distinct_plays(),
            F.count_distinct(RECEIVER_KEY).alias("receivers"),
            F.round(_mean_separation(), 2).alias("mean_separation"),
        )
        .filter(F.col("plays") >= min_plays)
        .join(players, "player_sk")
        .select(
            "player_sk", "full_name", "team", "plays", "receivers", "mean_separation"
        )
    )
    league_ranked = with_rank(cornerback_stats, [], "mean_separation", "league_rank")
    return with_rank(
        checkpoint(league_ranked), ["team"], "mean_separation", "team_rank"
    )


def _report_columns() -> list[Column]:
    mean = F.round(F.col("yards") / F.col("fact_rows"), 2)
    return [mean.alias(MATCHUP_MEAN_COLUMN), F.col("plays").alias(MATCHUP_PLAYS_COLUMN)]


def _alias_player_dimension(
    players: DataFrame, join_key: str, **aliases: str
) -> DataFrame:
    """Select and rename player dimension columns for the receiver or defender role."""
    return players.select("player_sk", *aliases).toDF(join_key, *aliases.values())


def _expand_grouping_sets(rows: DataFrame) -> DataFrame:
    levels = F.explode(F.lit(["both", "down", "coverage", "all"]))
    return rows.withColumn("level", levels).withColumns(
        {
            "down": F.expr("if(level IN ('both', 'down'), down, NULL)"),
            "expected_coverage": F.expr(
                "if(level IN ('both', 'coverage'), expected_coverage, NULL)"
            ),
        }
    )


def _sum_column(col_name: str) -> Column:
    return F.sum(col_name).alias(col_name)


def _mean_separation() -> Column:
    return F.sum("yards") / F.sum("fact_rows")


def _count_distinct_plays() -> Column:
    return F.count_distinct("play_sk").alias("plays")
