"""Command-line interface: ``yardlake <job> --set name=value ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from yardlake.analytics.matchups import top_matchups_by_separation
from yardlake.jobs import maintenance, medallion, merges, refresh, scoring
from yardlake.ml import win
from yardlake.plans import bronze, silver
from yardlake.plans.dimensions import DIMENSIONS, PLAYERS, PLAYS, Dimension
from yardlake.plans.separation import SEPARATION_FACT
from yardlake.queries import entry_points
from yardlake.queries.inputs import PLAYER_UPDATES_TABLE, PLAY_LABELS_TABLE, QueryInputs
from yardlake.session import session_builder
from yardlake.settings import Settings, overridden
from yardlake.sources import broker, catalogs, landing
from yardlake.storage.tables import Table
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import cleaning, monitoring, views
from yardlake.streaming.live_view import LiveView, start_views

LIVE_VIEWS: dict[str, Callable[[Warehouse], LiveView]] = {
    "features": views.player_features,
    "state": views.latest_state,
    "speed": views.speed_windows,
    "sessions": views.activity_sessions,
    "separation": views.receiver_separation,
    "alerts": lambda warehouse: views.heart_rate_alerts(
        warehouse, lambda: warehouse.read(PLAYERS.gold)
    ),
    "leaderboard": lambda warehouse: views.matchup_leaderboard(
        warehouse,
        lambda: warehouse.read(PLAYERS.gold),
        lambda: warehouse.read(PLAYS.gold),
    ),
    "scores": lambda warehouse: views.play_scores(
        warehouse, scoring.load_stored_model(warehouse)
    ),
}

_STREAMING_JOBS = "topic landing routes clean monitor live".split()
_REPORT_JOBS = (
    "repair infer refresh matchups score rules analyze files sql query".split()
)


@dataclass(frozen=True)
class Jobs:
    """Each public method is a job, and its docstring is the job's help text."""

    spark: SparkSession
    settings: Settings
    options: argparse.Namespace

    def backfill(self) -> None:
        """Backfill all layers from the archive so the topic job can update them incrementally."""
        medallion.STAR_ROUTE.backfill(self._inputs.history(), self._warehouse)

    def topic(self) -> None:
        """Ingest new broker messages into bronze, silver, gold and the separation fact table."""
        medallion.STAR_ROUTE.start(
            self._records, self._warehouse, self._every
        ).awaitTermination()

    def landing(self) -> None:
        """Ingest new landing files into bronze, silver and gold."""
        route = (
            medallion.EVOLVING_ROUTE if self.options.evolve else medallion.LANDED_ROUTE
        )
        route.start(self._lines, self._warehouse, self._every).awaitTermination()

    def routes(self) -> None:
        """Merge the topic and landing files into one silver table and refresh the matchup report."""
        self.dimensions()
        medallion.run_both_routes(
            self._records, self._lines, self._warehouse, self._every
        )

    def repair(self) -> None:
        """Recover samples the file route dropped because their numeric values were quoted."""
        table = medallion.LANDED_ROUTE.table(self._warehouse, silver.SILVER_TRACKING)
        samples = merges.replay_repairs(
            table, self._warehouse.read(bronze.LANDED_BRONZE)
        )
        self._deliver(samples.groupBy("outcome").count())

    def infer(self) -> None:
        """Infer the schema of the landing files and store it as the initial ingestion schema."""
        lines = landing.read_lines(self.spark, self.settings.require("landing"))
        self._deliver(refresh.refresh_landed_schema(self._warehouse, lines).read())

    def clean(self) -> None:
        """Deduplicate the topic's valid, on-time samples and append them to live silver."""
        cleaning.start_live_silver(
            self._messages, self._warehouse, self._every
        ).awaitTermination()

    def monitor(self) -> None:
        """Count the topic's messages and rule failures per minute."""
        query = monitoring.start_feed_health(
            self._messages, self._warehouse, self._every
        )
        query.awaitTermination()

    def live(self) -> None:
        """Update the selected live views from the topic."""
        selected_views = [
            LIVE_VIEWS[name](self._warehouse) for name in set(self.options.views)
        ]
        start_views(selected_views, self._messages, self._every).awaitTermination()

    def dimensions(self) -> None:
        """Reload the game, play and player catalogs."""
        for dimension in DIMENSIONS:
            refresh.refresh_dimension(
                self._warehouse, dimension, self._catalog(dimension)
            )

    def refresh(self) -> None:
        """Rebuild silver, gold, the dimensions and the separation fact table."""
        catalog_dfs = {
            dimension.name: self._catalog(dimension) for dimension in DIMENSIONS
        }
        tables = refresh.refresh_star_schema(
            self._warehouse, self._history, catalog_dfs, self.settings
        )
        self._deliver(refresh.summarize_tables(tables))

    def roster(self) -> None:
        """Apply catalog updates to the current players and player history tables."""
        players = self._warehouse.read(PLAYERS.gold)
        updates = self._inputs.table(PLAYER_UPDATES_TABLE)
        merges.apply_player_updates(self._warehouse, players, updates)
        refresh.refresh_player_history(self._warehouse, players, updates)

    def matchups(self) -> None:
        """Report the top matchups by separation from the stored star schema."""
        star_dfs = map(
            self._warehouse.read, (SEPARATION_FACT, PLAYERS.gold, PLAYS.gold)
        )
        self._deliver(
            top_matchups_by_separation(
                *star_dfs, self.settings.down, self.settings.min_plays
            )
        )

    def train(self) -> None:
        """Train a new win model on the stored plays and make it the active model."""
        scoring.retrain(self._warehouse, self._inputs.table(PLAY_LABELS_TABLE))

    def score(self) -> None:
        """Score the stored plays and preview the scores."""
        labels = self._inputs.table(PLAY_LABELS_TABLE) if self.settings.source else None
        self._deliver(win.preview(scoring.score_plays(self._warehouse, labels).read()))

    def rules(self) -> None:
        """Report the data quality rule results for every write."""
        self._deliver(
            self._warehouse.rule_history().orderBy("table_name", "version", "rule_name")
        )

    def compact(self) -> None:
        """Compact a table into a small number of clustered files."""
        maintenance.compact(self._table, self.settings.cluster_columns)

    def analyze(self) -> None:
        """Record a table's statistics in the catalog."""
        self._deliver(maintenance.analyze(self._table))

    def files(self) -> None:
        """List a table's active data files. Its other Parquet files can be removed."""
        self._deliver(maintenance.list_data_files(self._table))

    def sql(self) -> None:
        """Register the warehouse's tables in the database and run a SQL statement."""
        self._warehouse.publish()
        self._deliver(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a predefined query on the archived inputs."""
        query_fn = entry_points()[self.options.name]
        self._deliver(query_fn(self.spark, self.settings.require("source")))

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.settings.require("warehouse"), self.settings.database
        )

    @property
    def _every(self) -> str | None:
        return self.options.every or self.settings.every

    @property
    def _history(self) -> DataFrame:
        """The stored bronze rows (from both routes if both have run), falling back to the archive."""
        topic_table, backup_table = map(
            self._warehouse.table, (bronze.TOPIC_BRONZE, bronze.BACKUP_BRONZE)
        )
        if backup_table.exists():
            return silver.union_routes(topic_table.read(), backup_table.read())
        return topic_table.read() if topic_table.exists() else self._inputs.history()

    @property
    def _lines(self) -> DataFrame:
        return landing.stream_lines(self.spark, self.settings.require("landing"))

    @property
    def _inputs(self) -> QueryInputs:
        return QueryInputs(self.spark, self.settings.require("source"))

    @property
    def _table(self) -> Table:
        return self._warehouse.stored(self.settings.table)

    @property
    def _records(self) -> DataFrame:
        """The topic's records from the broker, or from the archive if only that is configured."""
        if self.settings.source and not self.settings.broker_servers:
            return self._inputs.live_records()
        return broker.subscribe(self.spark, self.settings)

    @property
    def _messages(self) -> DataFrame:
        return bronze.decode_records(self._records)

    def _catalog(self, dimension: Dimension) -> DataFrame:
        catalog_dir = self.settings.catalogs
        if catalog_dir is None:
            return self._inputs.table(dimension.source)
        return catalogs.read_catalog(
            self.spark, f"{catalog_dir}/dim_{dimension.name}.csv"
        )

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(50, truncate=60)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="yardlake", description="Player-tracking analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    job_parsers = {
        name: subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for name, job in vars(Jobs).items()
        if not name.startswith("_")
    }
    for job_parser in job_parsers.values():
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
        )
    for name in _STREAMING_JOBS:
        job_parsers[name].add_argument(
            "--every", help="keep running at this interval, like '1 minute'"
        )
    for name in _REPORT_JOBS:
        job_parsers[name].add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    job_parsers["landing"].add_argument(
        "--evolve", action="store_true", help="make new fields columns"
    )
    job_parsers["live"].add_argument("views", nargs="+", choices=LIVE_VIEWS)
    job_parsers["sql"].add_argument("statement")
    job_parsers["query"].add_argument(
        "name", choices=sorted(entry_points()), metavar="NAME"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    with overridden(spark, dict(options.set)):
        getattr(Jobs(spark, Settings.of(spark), options), options.job)()


def main() -> None:
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("yardlake").setLevel(logging.INFO)
    run(session_builder(f"yardlake {options.job}").getOrCreate(), options)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    valid_names = [setting.name for setting in fields(Settings)]
    if not separator or name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with one of {', '.join(valid_names)}"
        )
    return name, value
