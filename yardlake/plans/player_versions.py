"""Apply catalog updates to the player dimension: current rows and full version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.operators.dedup import first_per_key
from yardlake.operators.sequences import (
    as_of_join,
    with_row_numbers,
    filter_with_previous,
)
from yardlake.plans.dimensions import PLAYERS
from yardlake.storage.tables import TableSpec

CURRENT_PLAYERS = TableSpec(
    "gold_dim_player_current",
    "gold",
    "The player dimension with the latest update applied.",
    key=(PLAYERS.key,),
)
PLAYER_HISTORY = TableSpec(
    "gold_dim_player_history",
    "gold",
    "Every version of each player with its period of validity.",
)

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS
# Sentinel that sorts the original catalog row before any timestamped update.
_MIN_TIMESTAMP_MICROS = -(1 << 62)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each player's latest state. Any update overrides the catalog row, which has no timestamp."""
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("update_id")]
    return first_per_key(states, [PLAYERS.key], newest_first)


def dimension_to_states(dimension: DataFrame) -> DataFrame:
    """Add null ``update_id`` and ``changed_at`` columns to match the update schema."""
    return dimension.selectExpr(
        "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS changed_at"
    )


def clean_updates(updates: DataFrame) -> DataFrame:
    """Apply the catalog's cleaning, validation and surrogate key logic to updates."""
    cleaned = PLAYERS.keyed(updates)
    return cleaned.select(PLAYERS.key, *PLAYERS.attributes, "update_id", "changed_at")


def build_version_history(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per attribute change, valid until the next change."""
    player_key = [PLAYERS.key]
    states = first_per_key(
        dimension_to_states(dimension).unionByName(clean_updates(updates)),
        [*player_key, "changed_at"],
        [F.desc("update_id")],
    ).select(
        *player_key,
        F.struct(*PLAYERS.attributes).alias("state"),
        F.col("changed_at").alias("valid_from"),
        _to_epoch_micros("changed_at"),
    )
    has_changed = ~F.col("state").eqNullSafe(F.col("previous.state"))
    changes = filter_with_previous(
        states, player_key, "moment", has_changed, ["state"], _DAY_MICROS
    )
    return with_row_numbers(
        changes.drop("previous"), player_key, "moment", _DAY_MICROS
    ).select(
        *player_key,
        "state.*",
        F.col("number").cast("int").alias("version"),
        "valid_from",
        F.timestamp_micros("following").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )


def with_player_version_as_of(
    facts: DataFrame, history: DataFrame, join_key: str
) -> DataFrame:
    """Add the struct ``player``: the version valid at each fact's ``timestamp``, or null if none."""
    versions = history.select(
        F.col(PLAYERS.key).alias(join_key),
        _to_epoch_micros("valid_from"),
        "version",
        *PLAYERS.attributes,
    )
    facts_with_micros = facts.select("*", _to_epoch_micros("timestamp"))
    return as_of_join(
        facts_with_micros, versions, [join_key], "moment", _HOUR_MICROS
    ).select(*facts.columns, F.col("state").dropFields("moment").alias("player"))


def _to_epoch_micros(timestamp_col: str) -> Column:
    return F.coalesce(F.unix_micros(timestamp_col), F.lit(_MIN_TIMESTAMP_MICROS)).alias(
        "moment"
    )
