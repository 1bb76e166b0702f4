"""Player workload and form metrics: distance, sprints, top speed, recovery and fatigue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardlake.functions.clock import floor_to
from yardlake.functions.keys import surrogate_key
from yardlake.operators.dedup import first_per_key, top_per_key
from yardlake.operators.sequences import SLICE_LENGTH, Runs, with_lookback
from yardlake.plans.silver import is_in_play
from yardlake.schema import (
    PLAYER_GAME_KEY,
    MAX_STEP_MS,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    PLAY_KEY,
    TRACK_KEY,
    YARDS_PER_MILE,
)

RUN_MPH = 5
SPRINT_MPH = 15

# Play number N is followed by the huddle before play N + 1.
_PLAY_NUMBER_PATTERN = r"^play_([1-9][0-9]{0,17})\z"
_HUDDLE_ID_PREFIX = "huddle_pre_"


def compute_game_workload(samples: DataFrame) -> DataFrame:
    """Compute distance and time in each speed zone per player and game, excluding signal gaps."""

    def previous_step_columns(track_window: WindowSpec) -> dict[str, Column]:
        elapsed_ms = F.col("event_ms") - F.lag("event_ms").over(track_window)
        return {
            "step_ms": F.when(elapsed_ms <= MAX_STEP_MS, elapsed_ms).otherwise(0),
            "step_mph": F.lag("speed_mph", 1, 0.0).over(track_window),
        }

    def sum_time_in_zone(in_zone: Column) -> Column:
        return F.sum(F.when(in_zone, F.col("step_ms")).otherwise(0))

    speed = F.col("step_mph")
    yards = F.sum(speed * F.col("step_ms")) * YARDS_PER_MILE / MS_PER_HOUR
    return (
        with_lookback(
            samples, TRACK_KEY, "event_ms", MAX_STEP_MS, previous_step_columns
        )
        .withColumn("active_play", F.when(is_in_play(), F.col("play_id")))
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.count_distinct("active_play").alias("active_plays"),
            yards.alias("distance_yards"),
            sum_time_in_zone(speed < RUN_MPH).alias("walk_ms"),
            sum_time_in_zone((speed >= RUN_MPH) & (speed < SPRINT_MPH)).alias("run_ms"),
            sum_time_in_zone(speed >= SPRINT_MPH).alias("sprint_ms"),
        )
    )


def find_sprints(
    samples: DataFrame, min_mph: float = SPRINT_MPH, min_samples: int = 3
) -> DataFrame:
    """Find runs of at least ``min_samples`` consecutive samples at or above ``min_mph``."""
    sprint_runs = Runs(
        TRACK_KEY,
        state=f"speed_mph >= {min_mph}",
        max_gap=MAX_STEP_MS,
        keep=f"state AND samples >= {min_samples}",
        sums={"speed_sum": "speed_mph"},
        maxima={"top_mph": "speed_mph"},
    )
    return sprint_runs.find(samples).selectExpr(
        *TRACK_KEY,
        "start_ms",
        "end_ms",
        "samples",
        "top_mph",
        "speed_sum / samples AS mean_mph",
    )


def compute_sustained_speed(
    samples: DataFrame, window_ms: int = 1000, min_samples: int = 4
) -> DataFrame:
    """Compute the peak rolling mean speed per player and game, smoothing out isolated spikes."""

    def rolling_mean_columns(track_window: WindowSpec) -> dict[str, Column]:
        rolling_window = track_window.rangeBetween(1 - window_ms, 0)
        has_min_samples = F.count("*").over(rolling_window) >= min_samples
        return {
            "window_mph": F.when(
                has_min_samples, F.avg("speed_mph").over(rolling_window)
            )
        }

    max_rolling_mph = F.max("window_mph")
    max_mph = F.max("speed_mph")
    return (
        with_lookback(
            samples, TRACK_KEY, "event_ms", window_ms - 1, rolling_mean_columns
        )
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.count("window_mph").alias("windows"),
            # Floating-point error can push the mean of equal speeds slightly above the maximum.
            F.when(max_rolling_mph > max_mph, max_mph)
            .otherwise(max_rolling_mph)
            .alias("sustained_mph"),
            max_mph.alias("top_mph"),
        )
    )


def find_fastest_by_position(
    samples: DataFrame, players: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` fastest players per catalog position and when they hit top speed."""
    speed_order = [F.desc("speed_mph"), "event_ms"]
    peaks = first_per_key(
        samples.filter(is_in_play()), ["player_id"], [*speed_order, *PLAY_KEY]
    ).select(
        *TRACK_KEY,
        "event_ms",
        "speed_mph",
        surrogate_key("player_id").alias("player_sk"),
    )
    peaks_with_position = peaks.join(
        players.filter(F.col("position").isNotNull()), "player_sk"
    )
    ranked = top_per_key(
        peaks_with_position, ["position"], [*speed_order, "player_id"], top_n, "place"
    )
    return ranked.selectExpr(
        "position",
        "place",
        "player_id",
        "full_name",
        "speed_mph AS top_mph",
        *PLAY_KEY,
        "event_ms",
    )


def compute_huddle_recovery(samples: DataFrame) -> DataFrame:
    """Compute each player's heart rate drop from the end of a play to the end of the next huddle."""
    play_number = F.regexp_extract("play_id", _PLAY_NUMBER_PATTERN, 1).try_cast("long")
    next_huddle_id = F.concat(
        F.lit(_HUDDLE_ID_PREFIX), (play_number + 1).cast("string")
    )
    last_reading = F.struct("play_id", "end_ms", "bpm")
    return (
        samples.groupBy(*TRACK_KEY)
        .agg(
            F.max("event_ms").alias("end_ms"),
            F.max_by("heart_rate_bpm", "event_ms").alias("bpm"),
        )
        .groupBy(
            *PLAYER_GAME_KEY, F.coalesce(next_huddle_id, "play_id").alias("huddle_id")
        )
        .agg(
            F.max(F.when(play_number.isNotNull(), last_reading)).alias("play"),
            F.max(F.when(play_number.isNull(), last_reading)).alias("huddle"),
        )
        .filter("huddle.end_ms > play.end_ms")
        .selectExpr(
            "game_id",
            "play.play_id",
            "player_id",
            "play.bpm AS play_end_bpm",
            "huddle.bpm AS huddle_end_bpm",
            "bigint(play.bpm) - huddle.bpm AS drop_bpm",
            "huddle.end_ms - play.end_ms AS rest_ms",
        )
    )


def compute_stamina_decline(samples: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each player's stamina over a game.

    Squaring epoch milliseconds loses too much precision, so moments are computed per time slice,
    relative to the slice's start, and then pooled around the game's mean.
    """
    offset_ms = F.col("event_ms") - F.col("origin")
    stamina = F.col("stamina_pct")
    reading = F.struct("event_ms", "play_id", "stamina_pct")
    slice_stats = (
        samples.filter(stamina.isNotNull())
        .withColumn("origin", floor_to("event_ms", SLICE_LENGTH))
        .groupBy("origin", *PLAYER_GAME_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg(offset_ms).alias("time"),
            F.avg(stamina).alias("stamina"),
            F.var_pop(offset_ms).alias("variance"),
            F.covar_pop(offset_ms, stamina).alias("covariance"),
            F.min(reading).alias("earliest"),
            F.max(reading).alias("latest"),
        )
    )
    game_window = Window.partitionBy(*PLAYER_GAME_KEY)

    def center_on_mean(col_name: str) -> Column:
        return F.col(col_name) - F.sum(F.col("n") * F.col(col_name)).over(
            game_window
        ) / F.sum("n").over(game_window)

    slope = F.expr(
        "sum(n * (covariance + time * stamina)) / sum(n * (variance + time * time))"
    )
    has_time_span = F.max("latest.event_ms") > F.min("earliest.event_ms")
    return (
        slice_stats.withColumn(
            "time", F.col("origin") - F.min("origin").over(game_window) + F.col("time")
        )
        .withColumns(
            {col_name: center_on_mean(col_name) for col_name in ("time", "stamina")}
        )
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.sum("n").alias("samples"),
            F.min("earliest")["stamina_pct"].alias("first_stamina"),
            F.max("latest")["stamina_pct"].alias("last_stamina"),
            F.when(has_time_span, slope * MS_PER_MINUTE).alias("slope_per_minute"),
        )
    )


def compute_form_baseline(samples: DataFrame, lookback_games: int = 3) -> DataFrame:
    """Compare each player's per-game means with a rolling baseline of strictly earlier games."""
    player_window = Window.partitionBy("player_id").orderBy("first_ms", "game_id")
    baseline_window = player_window.rowsBetween(-lookback_games, -1)
    return (
        samples.filter(is_in_play())
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.min("event_ms").alias("first_ms"),
            F.avg("speed_mph").alias("mean_speed_mph"),
            F.avg("heart_rate_bpm").alias("mean_heart_rate"),
        )
        .select(
            "player_id",
            "game_id",
            F.row_number().over(player_window).alias("game_no"),
            "mean_speed_mph",
            "mean_heart_rate",
            F.avg("mean_speed_mph").over(baseline_window).alias("baseline_speed_mph"),
            F.avg("mean_heart_rate").over(baseline_window).alias("baseline_heart_rate"),
        )
        .withColumn("speed_ratio", F.try_divide("mean_speed_mph", "baseline_speed_mph"))
    )
