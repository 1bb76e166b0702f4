"""Schema inference, schema evolution and drift reporting for landed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.functions.clock import utc_date
from yardlake.functions.json_members import (
    JSON_TYPES,
    deduplicate_members,
    infer_member_types,
)
from yardlake.functions.quoting import sql_name, sql_text
from yardlake.plans.bronze import LINE_COLUMNS, with_rescued_members
from yardlake.plans.silver import LINEAGE
from yardlake.schema import SAMPLE_KEY, TELEMETRY_FIELDS
from yardlake.storage.partitions import WIDENED_SUFFIX
from yardlake.storage.tables import RESERVED_COLUMNS, TableSpec

LANDED_SCHEMA = TableSpec(
    "landed_schema",
    "bronze",
    "The fields seen in landed files, with the evidence for each type.",
)

_PIPELINE_COLUMNS = (*LINE_COLUMNS, *LINEAGE, *SAMPLE_KEY, *RESERVED_COLUMNS)


def infer_fields(lines: DataFrame) -> DataFrame:
    """Count the lines with each JSON type per top-level field and infer the field's Spark type.

    Lines are first grouped by their few distinct schemas, which avoids exploding every line by field.
    """
    inferred_type = F.expr("""CASE
            WHEN text_values + nested_values > 0 THEN 'string'
            WHEN boolean_values > 0
                THEN if(integer_values + fraction_values = 0, 'boolean', 'string')
            WHEN fraction_values > 0 THEN 'double'
            WHEN integer_values > 0 THEN 'bigint'
            ELSE 'string'
        END""")
    return (
        lines.groupBy(infer_member_types(F.col("line")).alias("shape"))
        .agg(F.count("*").alias("lines"))
        .select("lines", F.inline(deduplicate_members(F.col("shape"))))
        .groupBy(F.col("name").alias("field_name"))
        .agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', lines, 0)) AS {kind}_values")
                for kind in JSON_TYPES
            )
        )
        .withColumn("inferred_type", inferred_type)
    )


def widen_schema(types: Mapping[str, str], fields: DataFrame) -> dict[str, str]:
    """Return ``types`` extended with the eligible inferred ``fields``, most frequent first.

    An added integer column is widened to double once a fractional value arrives. Otherwise a column
    keeps its type, and mismatched values are rescued. Fields are also rescued if their name is empty,
    is reserved by the library or differs from an existing column name only in case.
    """
    non_null_count = F.expr(
        " + ".join(f"{kind}_values" for kind in JSON_TYPES if kind != "null")
    )
    used_names = {name.casefold() for name in ("", *types, *_PIPELINE_COLUMNS)}
    types = dict(types)
    for field in (
        fields.filter(non_null_count > 0)
        .orderBy(non_null_count.desc(), "field_name")
        .collect()
    ):
        name = field.field_name
        if (
            types.get(name) == "bigint"
            and field.fraction_values
            and name not in TELEMETRY_FIELDS
        ):
            types[name] = "double"
        # Spark applies variable substitution to "${...}" even inside a quoted identifier.
        elif (
            name.casefold() not in used_names
            and not name.endswith(WIDENED_SUFFIX)
            and "${" not in name
        ):
            used_names.add(name.casefold())
            types[name] = field.inferred_type
    return types


def rescued_fields_by_day(lines: DataFrame) -> DataFrame:
    """Count the lines and files in which each field was rescued, per landing date and reason."""
    reason = F.when(F.col("field_name").isin(*TELEMETRY_FIELDS), "mistyped").otherwise(
        "unknown"
    )
    return (
        with_rescued_members(lines)
        .select(
            "landed_at", "source_file", F.explode("rescued.name").alias("field_name")
        )
        .groupBy(
            utc_date("landed_at").alias("landed_date"),
            "field_name",
            reason.alias("reason"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
    )


def column_usage(landed_bronze: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the non-null and rescued values of each field.

    A field that is not in ``types`` has no column, so its ``data_type`` is null.
    """
    usage_sql = ", ".join(
        f"""struct({sql_text(name)} AS field_name, '{data_type}' AS data_type,
            count({sql_name(name)}) AS filled_rows)"""
        for name, data_type in types.items()
    )
    non_null_counts = landed_bronze.selectExpr(f"array({usage_sql}) AS usage").select(
        F.inline("usage")
    )
    rescued_counts = (
        landed_bronze.filter("rescued_fields IS NOT NULL")
        .select(F.explode(F.json_object_keys("_rescued_data")).alias("field_name"))
        .groupBy("field_name")
        .agg(F.count("*").alias("rescued_rows"))
    )
    return non_null_counts.join(rescued_counts, "field_name", "full").fillna(0)
