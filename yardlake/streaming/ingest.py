"""Exactly-once ingestion of topic messages and landed lines into their bronze tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardlake.plans import bronze, drift
from yardlake.schema import MESSAGE_KEY, TELEMETRY_TYPES
from yardlake.storage.partitions import BASE_BATCH_ID
from yardlake.storage.tables import Table
from yardlake.storage.warehouse import Warehouse
from yardlake.streaming import runner


def start_topic_ingest(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    table = warehouse.table(bronze.TOPIC_BRONZE)
    return runner.start(records, table, partial(append_records, warehouse), every)


def start_landed_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    evolve: bool = False,
) -> StreamingQuery:
    table = warehouse.table(bronze.LANDED_BRONZE)
    return runner.start(
        lines, table, partial(append_lines, warehouse, evolve=evolve), every
    )


def append_records(warehouse: Warehouse, records: DataFrame, batch_id: int) -> Table:
    """Decode a micro-batch of broker records with the fixed schema and append it.

    Messages already loaded by a backfill are skipped.
    """
    table = warehouse.table(bronze.TOPIC_BRONZE)
    if (
        table.exists()
        and not (backfill_df := table.read_batch(BASE_BATCH_ID)).isEmpty()
    ):
        min_offset, max_offset = records.agg(F.min("offset"), F.max("offset")).first()
        existing_df = backfill_df.filter(
            F.col("offset").between(min_offset, max_offset)
        )
        records = records.join(existing_df, list(MESSAGE_KEY), "left_anti")
    return table.append(bronze.decode_records(records), batch_id)


def append_lines(
    warehouse: Warehouse, lines: DataFrame, batch_id: int, evolve: bool = False
) -> Table:
    """Decode a micro-batch of landed lines with the stored schema and append it.

    New fields are kept as rescued data or, with ``evolve``, become columns from the batch in which
    they first appear. Existing files are not reread or rewritten; their rows are null in new columns.
    """
    payload_types = get_payload_types(warehouse)
    if evolve:
        payload_types = drift.widen_schema(payload_types, drift.infer_fields(lines))
    return warehouse.table(bronze.LANDED_BRONZE).append(
        bronze.decode_lines(lines, payload_types), batch_id
    )


def get_payload_types(warehouse: Warehouse) -> dict[str, str]:
    """Return the types of the JSON fields stored as columns in the landed bronze table.

    A new table starts with the telemetry fields, plus those of an inferred schema if one is stored.
    """
    table, schema_table = map(
        warehouse.table, (bronze.LANDED_BRONZE, drift.LANDED_SCHEMA)
    )
    if table.exists():
        return dict(table.read().drop(*bronze.LINE_COLUMNS).dtypes)
    return (
        drift.widen_schema(TELEMETRY_TYPES, schema_table.read())
        if schema_table.exists()
        else TELEMETRY_TYPES
    )
