"""Incremental refresh of derived tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from yardlake.operators.joins import semi_join
from yardlake.storage.scratch import checkpoint
from yardlake.storage.tables import Table


def rebuild_touched(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    changes: DataFrame,
    prune_on: Sequence[str] | None = None,
) -> Table:
    """Update ``table`` to match ``transform(source)``, recomputing only the keys in ``changes``.

    ``source`` and ``changes`` must contain the table's key columns or a prefix of them, and
    ``transform`` must process each such key independently. Changed keys are recomputed from the
    source rather than adjusted, so this is idempotent and safe to retry after a failure. The source
    scan is pruned on the ``prune_on`` columns, which default to the first key column.
    """
    if not table.exists():
        return table.replace(transform(source), split=True)
    key_columns = [name for name in table.spec.key if name in changes.columns]
    changed_keys = checkpoint(changes.select(*key_columns).distinct())
    affected_df = semi_join(
        source, changed_keys, key_columns[:1] if prune_on is None else prune_on
    )
    return table.upsert(transform(affected_df), replacing=changed_keys)
