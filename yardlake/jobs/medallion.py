"""End-to-end medallion pipelines, from ingestion through bronze and silver to gold and fact tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yardlake.analytics.matchups import MATCHUP_REPORT
from yardlake.jobs import merges, refresh
from yardlake.plans import bronze, gold, separation, silver
from yardlake.session import concurrently
from yardlake.storage.tables import Table, TableSpec
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import ingest, runner


@dataclass(frozen=True)
class IngestRoute:
    """A telemetry ingestion path and the tables ``derived`` from its silver table.

    ``suffix`` is appended to its table names to avoid collisions with other routes.
    """

    bronze: TableSpec
    append: Callable[[Warehouse, DataFrame, int], Table]
    copy_order: tuple[str, ...]
    suffix: str = ""
    derived: tuple[TableSpec, ...] = (gold.PLAYER_FEATURES, gold.PLAY_TRAJECTORY)

    def table(self, warehouse: Warehouse, spec: TableSpec) -> Table:
        """Return this route's instance of a silver or gold table."""
        return warehouse.table(replace(spec, name=spec.name + self.suffix))

    def backfill(self, history: DataFrame, warehouse: Warehouse) -> None:
        """Initialize all layers from historical bronze rows. Existing tables are left unchanged."""
        bronze_table = warehouse.table(self.bronze)
        if not bronze_table.exists():
            # No shuffle needed: as with an append, rows that arrived together span few parts.
            bronze_table.replace(history, split=True, layout=lambda df: df)
        self._propagate(warehouse, bronze_table, history.limit(0))

    def start(
        self, stream: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Process each micro-batch through all layers, recomputing only the affected rows."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            bronze_table = self.append(warehouse, batch, batch_id)
            self._propagate(warehouse, bronze_table, bronze_table.read_batch(batch_id))

        return runner.start(stream, warehouse.table(self.bronze), process_batch, every)

    def _propagate(
        self, warehouse: Warehouse, bronze_table: Table, load: DataFrame
    ) -> None:
        tracking = self.table(warehouse, silver.SILVER_TRACKING)
        merges.merge_silver(
            tracking,
            _get_dedup_candidates(bronze_table, load, tracking),
            load,
            self.copy_order,
        )

        def update_derived_table(spec: TableSpec) -> Table:
            return merges.INCREMENTAL_UPDATERS[spec](
                self.table(warehouse, spec), tracking, load
            )

        concurrently(warehouse.spark, update_derived_table, self.derived)


TOPIC_ROUTE = IngestRoute(
    bronze.TOPIC_BRONZE, ingest.append_records, silver.TOPIC_ORDER
)
FACT_ROUTE = replace(TOPIC_ROUTE, derived=(separation.SEPARATION_FACT,))
STAR_ROUTE = replace(TOPIC_ROUTE, derived=tuple(merges.INCREMENTAL_UPDATERS))
LANDED_ROUTE = IngestRoute(
    bronze.LANDED_BRONZE, ingest.append_lines, silver.FILE_ORDER, "_landed"
)
EVOLVING_ROUTE = replace(LANDED_ROUTE, append=partial(ingest.append_lines, evolve=True))


def run_both_routes(
    records: DataFrame, lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> Table:
    """Merge the topic and its file backup into one silver table and update the gold and fact tables.

    Both sources share one stream and checkpoint, so every table has a single writer. Returns the
    matchup report, which is refreshed after each batch using the currently stored dimensions. A run
    with no new rows still refreshes it, since the dimensions may have changed.
    """
    topic_table, backup_table = map(
        warehouse.table, (bronze.TOPIC_BRONZE, bronze.BACKUP_BRONZE)
    )
    tracking = warehouse.table(silver.SILVER_TRACKING)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_fns = (
            partial(ingest.append_records, warehouse, batch.filter("route = 'topic'")),
            partial(
                backup_table.append,
                bronze.decode_lines(batch.filter("route = 'files'")),
            ),
        )
        # Each route occupies only some of the batch's tasks, so serial appends would leave cores idle.
        concurrently(warehouse.spark, lambda append: append(batch_id), append_fns)
        load = silver.union_routes(
            topic_table.read_batch(batch_id), backup_table.read_batch(batch_id)
        )
        history = silver.union_routes(
            *(
                _get_dedup_candidates(table, load, tracking)
                for table in (topic_table, backup_table)
            )
        )
        merges.merge_star_schema(warehouse, history, load, silver.TWO_ROUTE_ORDER)
        refresh.refresh_matchups(warehouse)

    query = runner.start(
        silver.union_routes(records, lines), topic_table, process_batch, every
    )
    query.awaitTermination()
    if tracking.exists() and not any(
        progress.numInputRows for progress in query.recentProgress
    ):
        refresh.refresh_matchups(warehouse)
    return warehouse.table(MATCHUP_REPORT)


def _get_dedup_candidates(
    bronze_table: Table, load: DataFrame, tracking: Table
) -> DataFrame:
    """Return the bronze rows to deduplicate a load against, or all rows if silver does not exist."""
    return bronze_table.read_near(load) if tracking.exists() else bronze_table.read()
