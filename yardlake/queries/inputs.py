"""Archived input tables and derived DataFrames shared by the query entry points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yardlake.ml import features
from yardlake.plans import bronze, player_versions, separation, silver
from yardlake.plans.dimensions import DIMENSIONS, GAMES, PLAYERS, PLAYS
from yardlake.schema import MESSAGE_KEY
from yardlake.session import get_default_parallelism
from yardlake.sources.archive import Archive

HISTORY_TABLE = "tracking_bronze"
TOPIC_TABLE = "telemetry_topic"
LANDED_LINES_TABLE = "landed_lines"
PLAYER_UPDATES_TABLE = "player_updates"
PLAY_LABELS_TABLE = "play_labels"

# Run-specific timestamps and paths. They are written to tables but dropped from query results.
RUN_METADATA_COLUMNS = (
    "ingested_at",
    "silver_processed_at",
    "feature_timestamp",
    "source_path",
)


class QueryInputs(Archive):
    def history(self) -> DataFrame:
        return self.table(HISTORY_TABLE, dense=True)

    def silver(self) -> DataFrame:
        return silver.clean(self.history())

    def samples(self) -> DataFrame:
        return silver.samples(self.history())

    def sized_samples(self) -> tuple[DataFrame, int]:
        """Return all samples and an upper bound on the number of samples per tick."""
        return silver.sized_samples(self.history())

    def matchup_samples(self) -> tuple[DataFrame, int]:
        return separation.matchup_samples(self.history())

    def facts(self) -> DataFrame:
        samples_df, max_samples_per_tick = self.matchup_samples()
        return separation.separation_facts(samples_df, at_most=max_samples_per_tick)

    def separations(self) -> DataFrame:
        return separation.receiver_separations(*self.matchup_samples())

    def catalogs(self) -> dict[str, DataFrame]:
        """Return the manually maintained catalogs, keyed by dimension name."""
        return {
            dimension.name: self.table(dimension.source) for dimension in DIMENSIONS
        }

    def play_features(self) -> DataFrame:
        return features.from_silver(self.silver())

    def games(self) -> DataFrame:
        return GAMES.build(self.table(GAMES.source))

    def plays(self) -> DataFrame:
        return PLAYS.build(self.table(PLAYS.source))

    def players(self) -> DataFrame:
        return PLAYERS.build(self.table(PLAYERS.source))

    def player_history(self) -> DataFrame:
        return player_versions.build_version_history(
            self.players(), self.table(PLAYER_UPDATES_TABLE)
        )

    def records(self) -> DataFrame:
        return self._for_decoding(self.table(TOPIC_TABLE), TOPIC_TABLE, MESSAGE_KEY)

    def live_records(self) -> DataFrame:
        return self._for_decoding(self.stream(TOPIC_TABLE), TOPIC_TABLE, MESSAGE_KEY)

    def lines(self) -> DataFrame:
        return self._for_decoding(
            self.table(LANDED_LINES_TABLE),
            LANDED_LINES_TABLE,
            ("source_file", "line_no"),
        )

    def both_routes(self) -> tuple[DataFrame, DataFrame]:
        """Return the decoded topic records and the decoded landing file lines."""
        return bronze.decode_records(self.records()), bronze.decode_lines(self.lines())

    def live_messages(self) -> DataFrame:
        """Return the decoded topic records as a streaming DataFrame."""
        return bronze.decode_records(self.live_records())

    def _for_decoding(
        self, df: DataFrame, table_name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Repartition if the scan leaves cores idle, as compressed JSON is small but costly to decode."""
        if 2 * self.table(table_name).rdd.getNumPartitions() > get_default_parallelism(
            self.spark
        ):
            return df
        return df.repartition(get_default_parallelism(self.spark), *key_columns)
