"""The root directory for a deployment's tables, stream checkpoints and models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardlake.settings import Settings
from yardlake.storage.files import Folder
from yardlake.storage.scratch import new_scratch_path
from yardlake.storage.tables import Table, TableSpec

_LAYERS_GLOB = "{bronze,silver,gold}"
_COMMIT_METADATA_SCHEMA = """folder string, spec struct<name: string>,
    rule_counts array<struct<rule_name: string, action: string, passed: long, failed: long>>"""


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root. If ``database`` is set, written tables are queryable there by name."""

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for one run, in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> Warehouse:
        """Return the configured warehouse, falling back to a scratch one with no database."""
        root = settings.warehouse
        return cls(spark, root, settings.database) if root else cls.scratch(spark)

    def published_in(self, database: str) -> Warehouse:
        return replace(self, database=database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.layer, spec.name), spec, self.database)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def tables(self, pattern: str = "*") -> list[Table]:
        """List existing tables matching ``pattern``, each with the spec of its latest full write."""
        root = Folder(self.spark, self.path())
        commit_paths = root.names(f"{_LAYERS_GLOB}/{pattern}/*-all.json")
        latest_paths = {path.rpartition("/")[0]: path for path in commit_paths}.values()
        return [
            self.table(TableSpec.from_json(root.read_json(path)["spec"]))
            for path in latest_paths
        ]

    def stored(self, name: str) -> Table:
        """Look up an existing table by name, for jobs that take the name from configuration."""
        if not (matches := self.tables(name)):
            raise FileNotFoundError(f"{self.root} holds no table called {name!r}")
        return matches[0]

    def publish(self) -> list[str]:
        """Publish all tables as views in the database. Required in a session with its own catalog."""
        return [table.publish() for table in self.tables()]

    def rule_history(self) -> DataFrame:
        """Return each rule's pass and fail counts for every write, versioned per table."""
        commits_df = self.spark.read.schema(_COMMIT_METADATA_SCHEMA).json(
            self.path(_LAYERS_GLOB, "*", "*.json")
        )
        version = F.row_number().over(Window.partitionBy("spec.name").orderBy("folder"))
        versioned_df = commits_df.withColumns(
            {"table_name": F.col("spec.name"), "version": version}
        )
        return versioned_df.select("table_name", "version", F.inline("rule_counts"))
