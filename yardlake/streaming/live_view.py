"""Incrementally maintained views that stay exact no matter how late a sample arrives.

A watermark would drop late samples, and without one the state would grow unbounded. A resent sample
can also supersede a version that was already counted, which a running aggregate cannot retract. A
live view therefore keeps no streaming state. It logs incoming rows and relies on one invariant:
duplicates of a sample share a timestamp, so they fall in the same five-minute slice of their game.
For each micro-batch:

1. the rows are appended to a log shared by all views started together,
2. the summaries of the affected slices are recomputed, with the same code as the batch jobs, and
3. the results for the affected keys are recomputed from the summaries.

Samples are thus reread only for the affected slices, not for the whole game.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardlake.functions.clock import period_sql
from yardlake.functions.keys import all_not_null
from yardlake.operators.joins import semi_join
from yardlake.operators.quality import enforce_rules
from yardlake.operators.sequences import SLICE, SLICE_LENGTH, with_time_slice
from yardlake.plans import silver
from yardlake.plans.bronze import BY_WEEK
from yardlake.schema import MESSAGE_KEY, MS_PER_DAY, RAW_SAMPLE_KEY
from yardlake.session import concurrently
from yardlake.storage.incremental import rebuild_touched
from yardlake.storage.tables import Table, TableSpec
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import runner

Transform = Callable[[DataFrame], DataFrame]

_REQUIRED_LOG_COLUMNS = (*RAW_SAMPLE_KEY, *MESSAGE_KEY, "speed_mph", "heart_rate_bpm")
_BY_GAME = "xxhash64(game_id)"
_BY_GAME_AND_DAY = f"xxhash64(game_id, {period_sql(SLICE, MS_PER_DAY // SLICE_LENGTH)})"


@dataclass(frozen=True)
class LiveView:
    """An incrementally maintained view in a warehouse.

    ``summarise`` turns the samples of whole slices, including the ``readings`` columns, into
    summaries that retain ``game_id`` and the slice. ``combine`` merges summaries into results. With
    a ``key`` the results are materialized and upserted per key; without one they are computed on
    read. ``present`` is applied on every read, so it sees the current dimensions. Its output
    overwrites the ``publish`` table after every batch.

    If the key does not include the game, its summaries span the full history. When the result is
    simply the top summary by the ``ranked_by`` columns, a batch rarely needs to scan that history.
    """

    warehouse: Warehouse
    name: str
    comment: str
    summarise: Transform
    combine: Transform
    readings: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    ranked_by: tuple[str, ...] = ()
    present: Transform | None = None
    publish: TableSpec | None = None

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_views([self], bronze_df, every)

    def read(self) -> DataFrame:
        df = self.results.read() if self.key else self.combine(self.summaries.read())
        return self.present(df) if self.present else df

    @property
    def summaries(self) -> Table:
        comment = f"The summaries behind {self.name}, per game and time slice."
        split_by = _BY_GAME if "game_id" in self.key else _BY_GAME_AND_DAY
        name = f"{self.name}_slices"
        key = ("game_id", SLICE)
        return self.warehouse.table(
            TableSpec(name, "silver", comment, key=key, split_by=split_by)
        )

    @property
    def results(self) -> Table:
        split_by = _BY_GAME if "game_id" in self.key else None
        spec = TableSpec(
            self.name, "gold", self.comment, key=self.key, split_by=split_by
        )
        return self.warehouse.table(spec)

    def update(self, log_table: Table, new_df: DataFrame) -> None:
        """Refresh the view for the rows just appended to the log."""
        summaries, results = self.summaries, self.results
        if summaries.exists():
            rebuild_touched(
                summaries,
                self._summarised,
                log_table.read_near(new_df),
                new_df,
                [SLICE],
            )
        else:
            summaries.replace(self._summarised(log_table.read()))
        if self.key and results.exists():
            rebuild_touched(results, self.combine, self._deciding(new_df), new_df)
        elif self.key:
            results.replace(self.combine(summaries.read()))
        if self.publish:
            self.warehouse.table(self.publish).replace(self.read())

    def _deciding(self, new_df: DataFrame) -> DataFrame:
        """Return the summaries needed to recompute the results for the keys in ``new_df``."""
        pruned_df = self.summaries.read_near(new_df)
        if "game_id" in self.key:
            return pruned_df
        if not self.ranked_by:
            return self.summaries.read()
        current_df = semi_join(self.results.read(), new_df.select(*self.key).distinct())
        affected_df = new_df.select("game_id", SLICE).distinct()
        candidates_df = pruned_df.unionByName(
            current_df.join(affected_df, affected_df.columns, "left_anti")
        )
        rank = F.struct(*self.ranked_by)
        max_rank_df = candidates_df.groupBy(*self.key).agg(F.max(rank).alias("best"))
        # An older summary can rank first only if a resent sample has invalidated the current result.
        is_invalidated = F.coalesce(F.col("best") < rank, F.lit(True))
        invalidated_df = current_df.join(max_rank_df, list(self.key), "left").filter(
            is_invalidated
        )
        return candidates_df if invalidated_df.isEmpty() else self.summaries.read()

    def _summarised(self, raw_df: DataFrame) -> DataFrame:
        samples_df = silver.conform(
            silver.deduplicate_samples(raw_df), keep=(SLICE, *MESSAGE_KEY)
        )
        return self.summarise(enforce_rules(samples_df, silver.TRACKING_RULES))


def start_views(
    views: Sequence[LiveView], bronze_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain views of one warehouse from a shared stream and log. Restart with the same views."""
    log_table = get_log_table(views)
    reading_cols = sorted({name for view in views for name in view.readings})
    raw_df = bronze_df.filter(all_not_null(*RAW_SAMPLE_KEY)).select(
        *_REQUIRED_LOG_COLUMNS, *reading_cols
    )

    def update_views(batch_df: DataFrame, batch_id: int) -> None:
        new_df = log_table.append(batch_df, batch_id).read_batch(batch_id)
        concurrently(
            log_table.spark, lambda view: view.update(log_table, new_df), views
        )

    return runner.start(
        with_time_slice(raw_df, "timestamp"), log_table, update_views, every
    )


def get_log_table(views: Sequence[LiveView]) -> Table:
    view_names = ", ".join(sorted(view.name for view in views))
    name = f"live_log_{zlib.crc32(view_names.encode()):08x}"
    comment = f"The copies seen by {view_names}."
    return views[0].warehouse.table(
        TableSpec(name, "bronze", comment, split_by=BY_WEEK)
    )
