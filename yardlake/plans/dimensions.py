"""The game, play and player dimensions and their shared build logic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.functions.keys import natural_key, surrogate_key
from yardlake.functions.numeric import safe_int_sql
from yardlake.operators.dedup import first_per_key, nulls_last
from yardlake.operators.quality import Rule, enforce_rules
from yardlake.storage.tables import TableSpec


@dataclass(frozen=True)
class Dimension:
    """A hash-keyed dimension built from a manually maintained catalog of string ``columns``."""

    name: str
    columns: tuple[str, ...]
    identity: tuple[str, ...]
    integers: tuple[str, ...]
    rules: tuple[Rule, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_sk"

    @property
    def source(self) -> str:
        return f"{self.name}_csv"

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def bronze(self) -> TableSpec:
        return self._table("bronze", "Every row of the {} catalog, as text.")

    @property
    def silver(self) -> TableSpec:
        return self._table("silver", "One typed, valid row per {}.", self.rules)

    @property
    def gold(self) -> TableSpec:
        return self._table("gold", "The {} dimension of the star schema.")

    def as_text(self, raw_df: DataFrame) -> DataFrame:
        """Replace empty strings in the catalog with nulls."""
        return raw_df.withColumns(
            {name: F.expr(f"nullif(`{name}`, '')") for name in self.columns}
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast the integer columns for rule evaluation, leaving IDs unhashed."""
        int_casts = {name: F.expr(safe_int_sql(name)) for name in self.integers}
        return self.as_text(raw_df).withColumns(int_casts)

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass the drop rules, with their surrogate key."""
        valid_df = enforce_rules(self.typed(raw_df), self.rules)
        return valid_df.withColumn(self.key, surrogate_key(*self.identity))

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate by key to prevent join fan-out, keeping the row whose attributes sort first."""
        keyed_df = self.keyed(raw_df).select(self.key, *self.attributes)
        return first_per_key(keyed_df, [self.key], nulls_last(self.attributes))

    def key_conflicts(self, raw_df: DataFrame) -> DataFrame:
        """Return duplicate natural keys and the columns in which their rows differ."""
        differing_cols = [
            F.expr(
                f"if(min(struct(`{name}`)) <=> max(struct(`{name}`)), NULL, '{name}')"
            )
            for name in sorted(self.columns)
        ]
        return (
            self.as_text(raw_df)
            .groupBy(*self.columns)
            .count()
            .groupBy(natural_key(*self.identity).alias("natural_key"))
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("versions"),
                F.when(F.count("*") > 1, F.concat_ws(",", *differing_cols)).alias(
                    "differing_columns"
                ),
            )
            .filter("natural_key IS NOT NULL AND row_count > 1")
        )

    def _table(
        self, layer: str, comment: str, rules: tuple[Rule, ...] = ()
    ) -> TableSpec:
        name = f"{layer}_dim_{self.name}"
        return TableSpec(name, layer, comment.format(self.name), rules=rules)


# Catalog columns and data quality rules. Dashboards depend on the rule names.
GAMES = Dimension(
    "game",
    columns=(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "stadium",
        "turf_type",
        "weather_conditions",
        "temperature_f",
    ),
    identity=("game_id",),
    integers=("season", "week", "temperature_f"),
    rules=(
        Rule("game_id_valido", "game_id IS NOT NULL"),
        Rule("equipos_validos", "home_team IS NOT NULL AND away_team IS NOT NULL"),
        Rule("temporada_coherente", "season BETWEEN 2000 AND 2026", "monitor"),
        Rule("temperatura_logica", "temperature_f BETWEEN -20 AND 120", "monitor"),
    ),
)
PLAYS = Dimension(
    "play",
    columns=(
        "play_id",
        "game_id",
        "quarter",
        "down",
        "distance_to_first",
        "expected_coverage",
        "play_result",
    ),
    identity=("game_id", "play_id"),
    integers=("down", "distance_to_first"),
    rules=(
        Rule("llaves_jugada_validas", "play_id IS NOT NULL AND game_id IS NOT NULL"),
        Rule("down_valido", "down BETWEEN 1 AND 4", "monitor"),
        Rule("quarter_valido", f"{safe_int_sql('quarter')} BETWEEN 1 AND 5", "monitor"),
        Rule("distancia_positiva", "distance_to_first >= 0", "monitor"),
    ),
)
PLAUSIBLE_HEIGHT = Rule("estatura_coherente", "height_in BETWEEN 60 AND 90", "monitor")
PLAYERS = Dimension(
    "player",
    columns=(
        "player_sk",
        "full_name",
        "team",
        "position",
        "height_in",
        "weight_lbs",
        "college",
        "draft_year",
    ),
    # Despite its name, the catalog's player_sk holds the feed's unhashed player ID.
    identity=("player_sk",),
    integers=("height_in", "weight_lbs"),
    rules=(
        Rule("player_id_valido", "player_sk IS NOT NULL"),
        Rule("nombre_valido", "full_name IS NOT NULL"),
        Rule("peso_coherente", "weight_lbs BETWEEN 140 AND 400", "monitor"),
        PLAUSIBLE_HEIGHT,
    ),
)
DIMENSIONS = (GAMES, PLAYS, PLAYERS)
