"""Bronze: every message and landed line, decoded but never dropped or cleaned."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import period_sql
from yardlake.functions.evaluation import let, pushdown_barrier
from yardlake.functions.json_members import (
    count_non_null_fields,
    deduplicate_members,
    parse_members,
    member_count_upper_bound,
    parse_fields,
)
from yardlake.functions.quoting import sql_name, sql_text
from yardlake.schema import MESSAGE_KEY, MS_PER_DAY, RAW_SAMPLE_KEY, TELEMETRY_TYPES
from yardlake.storage.tables import TableSpec

# Split by event week so that duplicates of a sample are stored together regardless of arrival time.
BY_WEEK = period_sql("timestamp", 7 * MS_PER_DAY)

TOPIC_BRONZE = TableSpec(
    "bronze_topic_telemetry",
    "bronze",
    "Every broker message, decoded.",
    split_by=BY_WEEK,
)
LANDED_BRONZE = TableSpec(
    "bronze_landed_telemetry",
    "bronze",
    "Every landed line, decoded, with what did not fit.",
    split_by=BY_WEEK,
)
# A second table of landed lines, used when they are read in the same stream as the topic.
BACKUP_BRONZE = replace(LANDED_BRONZE, name="bronze_backup_telemetry")
DEAD_LETTERS = TableSpec(
    "topic_dead_letters",
    "bronze",
    "Raw messages that name no sample, for repair and replay.",
)

# Metadata columns that file ingestion adds to each line's own fields.
LINE_COLUMNS = (
    "_rescued_data",
    "rescued_fields",
    "malformed",
    "source_file",
    "source_path",
    "ingested_at",
)

_NUMBER_FIELDS = [
    name for name, data_type in TELEMETRY_TYPES.items() if data_type != "string"
]
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each broker record into one row (batch or streaming). Undecodable fields are null."""
    return _with_payload(records, _record_text(), TELEMETRY_TYPES).select(
        "payload.*",
        F.col("timestamp").alias("kafka_timestamp"),
        "topic",
        *MESSAGE_KEY,
        F.current_timestamp().alias("ingested_at"),
    )


def extract_dead_letters(records: DataFrame) -> DataFrame:
    """Return raw records that are empty, malformed or missing a key field, with the ``reason``."""
    value_bytes = F.coalesce(F.octet_length("value"), F.lit(0))
    is_missing_key = F.expr(
        " OR ".join(f"payload.{name} IS NULL" for name in RAW_SAMPLE_KEY)
    )
    reason = (
        F.when(value_bytes == 0, "empty")
        .when(F.col("payload").isNull(), "malformed")
        .when(is_missing_key, "missing_key")
    )
    return (
        _with_payload(records, _record_text(), TELEMETRY_TYPES)
        .select(
            *MESSAGE_KEY,
            F.col("timestamp").alias("kafka_timestamp"),
            reason.alias("reason"),
            value_bytes.alias("value_bytes"),
            "topic",
            "key",
            "value",
        )
        .filter(F.col("reason").isNotNull())
    )


def decode_lines(
    lines: DataFrame, types: Mapping[str, str] = TELEMETRY_TYPES
) -> DataFrame:
    """Decode each non-blank ``line`` into one row (batch or streaming) without losing data.

    Unknown and mistyped fields go to the JSON object ``_rescued_data`` and are listed in
    ``rescued_fields``. A line that is not a JSON object is flagged ``malformed`` and rescued in full.
    """
    is_malformed = F.col("payload").isNull()
    rescued = F.when(F.size("rescued") > 0, F.col("rescued"))
    rescued_json = F.concat(F.lit("{"), F.array_join(rescued["json"], ","), F.lit("}"))
    return with_rescued_members(lines.filter(F.col("line").rlike(r"\S")), types).select(
        "payload.*",
        F.when(is_malformed, F.col("line"))
        .otherwise(rescued_json)
        .alias("_rescued_data"),
        F.array_join(F.sort_array(rescued["name"]), ",").alias("rescued_fields"),
        is_malformed.alias("malformed"),
        *(name for name in ("source_file", "source_path") if name in lines.columns),
        F.current_timestamp().alias("ingested_at"),
    )


def with_rescued_members(
    lines: DataFrame, types: Mapping[str, str] = TELEMETRY_TYPES
) -> DataFrame:
    """Add the typed ``payload`` and a ``rescued`` array of the non-null JSON members it omits."""
    line = F.col("line")
    names_sql = ", ".join(
        f"nvl2(payload.{sql_name(name)}, {sql_text(name)}, NULL)" for name in types
    )
    decoded_names = F.expr(f"array_compact(array({names_sql}))")
    decoded_count = count_non_null_fields(F.col("payload"), types)
    rescued_members = F.filter(
        deduplicate_members(parse_members(line, decoded_names)),
        lambda member: member["json"].isNotNull(),
    )
    # Nearly every line decodes completely, so only the rest are parsed member by member.
    is_incomplete = F.col("payload").isNotNull() & (
        member_count_upper_bound(line) > decoded_count
    )
    return _with_payload(lines, line, types).withColumn(
        "rescued", pushdown_barrier(F.when(is_incomplete, rescued_members))
    )


def repair_quoted_numbers(landed: DataFrame) -> DataFrame:
    """Fill null numeric columns in landed bronze rows from quoted numbers in the rescued data."""
    return landed.withColumns(
        {name: F.coalesce(name, _parse_quoted_number(name)) for name in _NUMBER_FIELDS}
    )


def is_repairable() -> Column:
    """Return whether ``repair_quoted_numbers`` would change a landed bronze row."""
    return F.greatest(
        *(_parse_quoted_number(name).isNotNull() for name in _NUMBER_FIELDS)
    )


def _parse_quoted_number(name: str) -> Column:
    """Parse a field's rescued text if it is exactly a finite JSON number that fits the field's type."""

    def parse_number(text: Column) -> Column:
        value = text.try_cast(TELEMETRY_TYPES[name])
        return F.when(
            text.rlike(_JSON_NUMBER) & ~value.isin(float("inf"), float("-inf")), value
        )

    rescued = F.from_json("_rescued_data", f"`{name}` string")[name]
    return F.when(F.col("rescued_fields").isNotNull(), let(rescued, parse_number))


def _record_text() -> Column:
    return F.try_validate_utf8(F.col("value").cast("string"))


def _with_payload(df: DataFrame, text: Column, types: Mapping[str, str]) -> DataFrame:
    return df.withColumn("payload", pushdown_barrier(parse_fields(text, types)))
