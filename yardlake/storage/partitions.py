"""Physical partition layout of a table, and the query that restores its logical columns.

Spark reads an empty partition value back as null, and fails on one too long for a directory name.
Such values are partitioned by their hash instead, with the original kept in a separate column.
Spark also cannot read stored integers as doubles, so after type widening new values are written to
a second column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.functions.quoting import sql_name

# Within a table's own partitions, rows are subpartitioned by part and batch id (or BASE_BATCH_ID).
PART_COLUMN = "_part"
BATCH_COLUMN = "_batch"
BASE_BATCH_ID = -1

EXACT_VALUE_COLUMN = "_exact_value"
WIDENED_SUFFIX = "__double"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_HASH_PREFIX = "~"
_SAFE_FOLDER_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"
_MAX_PARTS = 1 << 24


def with_partition_columns(
    df: DataFrame, partition_by: str | None, split_by: str | None
) -> DataFrame:
    """Derive the part column from ``split_by`` and hash partition values that are not path-safe."""
    if split_by:
        df = df.withColumn(
            PART_COLUMN,
            F.expr(f"int(nvl(pmod({split_by}, {_MAX_PARTS}), {_MAX_PARTS}))"),
        )
    if not partition_by:
        return df
    value = F.col(partition_by)
    return df.withColumn(
        EXACT_VALUE_COLUMN, F.when(~value.rlike(_SAFE_FOLDER_PATTERN), value)
    ).withColumn(
        partition_by,
        F.coalesce(F.concat(F.lit(_HASH_PREFIX), F.md5(EXACT_VALUE_COLUMN)), value),
    )


def build_read_sql(
    table: str,
    physical_columns: list[str],
    partition_by: str | None,
    predicate: str,
    file_column: str | None,
) -> str:
    """Build the SQL that reads a table's logical columns, optionally with each row's file path.

    Hashed values get a separate UNION ALL branch so that partition pruning still applies.
    """
    columns = {
        name: sql_name(name)
        for name in physical_columns
        if name not in (PART_COLUMN, BATCH_COLUMN, EXACT_VALUE_COLUMN)
    }
    for name in [name for name in columns if name + WIDENED_SUFFIX in columns]:
        columns[name] = (
            f"coalesce({columns.pop(name + WIDENED_SUFFIX)}, {columns[name]})"
        )
    if file_column:
        columns[file_column] = "_metadata.file_path"

    def build_select(expressions: dict[str, str], condition: str) -> str:
        select_list = ", ".join(
            f"{expr} AS {sql_name(name)}" for name, expr in expressions.items()
        )
        return f"SELECT {select_list} FROM {table} WHERE {condition}"

    if not partition_by:
        return build_select(columns, predicate)
    is_hashed = f"({predicate}) AND startswith({partition_by}, '{_HASH_PREFIX}')"
    hashed_select = build_select(
        {**columns, partition_by: EXACT_VALUE_COLUMN}, is_hashed
    )
    return (
        f"{build_select(columns, f'{is_hashed} IS NOT TRUE')} UNION ALL {hashed_select}"
    )
