"""External Parquet tables and views in Spark's catalog. Dropping one never deletes its files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from yardlake.functions.quoting import sql_name, sql_text
from yardlake.session import concurrently
from yardlake.storage.scratch import shared_folder

FILES_DATABASE = "yardlake_files"


@dataclass(frozen=True)
class ExternalTable:
    """An external table with Hive-style partition names, e.g. ``game_id=g1/_part=3/_batch=-1``."""

    spark: SparkSession
    name: str

    @classmethod
    def named_like(cls, spark: SparkSession, pattern: str) -> list[ExternalTable]:
        """Return the tables whose names match ``pattern``, sorted by name."""
        if not spark.catalog.databaseExists(FILES_DATABASE):
            return []
        matches = spark.sql(
            f"SHOW TABLES IN {FILES_DATABASE} LIKE {sql_text(pattern)}"
        ).collect()
        return [
            cls(spark, f"{FILES_DATABASE}.{row.tableName}") for row in sorted(matches)
        ]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> ExternalTable:
        """Create a partitioned table at ``location`` without registering any partitions."""
        create_database(spark, FILES_DATABASE)
        spark.sql(
            f"""CREATE TABLE {FILES_DATABASE}.{name} ({schema.toNullable().toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(partition_by)}) LOCATION {sql_text(location)}"""
        )
        return cls(spark, f"{FILES_DATABASE}.{name}")

    def renamed(self, new_name: str) -> ExternalTable:
        self._alter(f"RENAME TO {FILES_DATABASE}.{new_name}")
        return ExternalTable(self.spark, f"{FILES_DATABASE}.{new_name}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def schema(self) -> StructType:
        return self.spark.table(self.name).schema

    def add_columns(self, fields: Sequence[StructField]) -> None:
        self._alter(f"ADD COLUMNS ({StructType(fields).toNullable().toDDL()})")

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, **properties: object) -> None:
        assignments = ", ".join(
            f"{key} = {sql_text(str(value))}" for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({assignments})")

    def partitions(self, partition_spec: str) -> set[str]:
        """Return the partitions that match a full or partial spec, such as ``_batch=-1``."""
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_build_partition_clause(partition_spec)}"
        )
        return {row.partition for row in partitions_df.collect()}

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        if locations:
            clauses = (
                f"{_build_partition_clause(partition)} LOCATION {sql_text(path)}"
                for partition, path in locations.items()
            )
            self._alter(f"ADD {' '.join(clauses)}")

    def repoint(self, locations: Mapping[str, str]) -> None:
        """Update partition locations in place, so every partition stays available throughout."""

        def set_location(partition: str) -> None:
            self._alter(
                f"{_build_partition_clause(partition)} SET LOCATION {sql_text(locations[partition])}"
            )

        concurrently(self.spark, set_location, locations)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database if missing. Its location stays empty, so dropping it deletes no data."""
    if not spark.catalog.databaseExists(sql_name(database)):
        location = sql_text(f"{shared_folder(spark)}/{database}.db")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {location}"
        )


def _build_partition_clause(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {sql_text(value)}' for column, value in pairs)})"
