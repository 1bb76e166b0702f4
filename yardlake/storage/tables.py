"""Declared tables, stored as partitioned external Parquet tables in the Spark catalog.

Overwriting a directory in place deletes the old rows before the new ones exist, so every write goes
to a new directory and the catalog is updated afterwards:

- ``replace`` points the whole table at the new directory,
- ``append`` adds one micro-batch as separate partitions, and
- ``upsert`` rewrites the partitions that contain the changed keys and updates only their locations.

Reads are always plain scans with partition pruning. A table supports one writer at a time, and
files are never deleted. Each write stores a commit metadata file, including data quality results,
next to its directory. Sessions without a persistent catalog re-register tables from these files.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from yardlake.functions.quoting import sql_name, sql_text
from yardlake.operators import quality
from yardlake.operators.groups import TASK_ROWS, salt
from yardlake.operators.joins import anti_join_parts, union_all
from yardlake.operators.lots import BUCKET_COLUMN, get_bucket_columns
from yardlake.session import get_default_parallelism, read_with_small_splits
from yardlake.storage import catalog, partitions
from yardlake.storage.catalog import ExternalTable
from yardlake.storage.files import Folder
from yardlake.storage.partitions import (
    BATCH_COLUMN,
    PART_COLUMN,
    BASE_BATCH_ID,
    WIDENED_SUFFIX,
)
from yardlake.storage.scratch import checkpoint

_SALT, _IS_OLD = "_salt", "_is_old"
RESERVED_COLUMNS = (
    PART_COLUMN,
    BATCH_COLUMN,
    partitions.EXACT_VALUE_COLUMN,
    _SALT,
    _IS_OLD,
    BUCKET_COLUMN,
    "_metadata",
)

# Any filter on a partition column makes Spark plan with the actual file sizes.
_ALL_BATCHES_FILTER = f"{BATCH_COLUMN} >= {BASE_BATCH_ID}"
# AQE coalesces small shuffle partitions into more evenly sized tasks than it does large ones.
_BUNDLES_PER_CORE = 8
# An upsert shuffles unchanged rows only if they are few, or fragmented across many files.
_FEW_ROWS = 2 * TASK_ROWS
_FILES_PER_PART = 4
_registration_lock = threading.Lock()

Layout = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Upserts match on ``key``, and ``rules`` are enforced on every write.

    ``partition_by`` names a string column. ``split_by`` is an integer SQL expression over the key,
    such as the day, that divides the table or its partitions into the sub-partitions that an upsert
    rewrites.
    """

    name: str
    layer: str
    comment: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    rules: tuple[quality.Rule, ...] = ()
    split_by: str | None = None
    row_group_bytes: int = 128 << 20

    @classmethod
    def from_json(cls, fields: dict) -> TableSpec:
        rules = tuple(quality.Rule(**rule) for rule in fields["rules"])
        return cls(**{**fields, "key": tuple(fields["key"]), "rules": rules})


class Table:
    """A declared table stored at a path. If ``database`` is set, it is queryable there by name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        database: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.database = database
        self._stem = f"{spec.name}_{hashlib.md5(path.encode()).hexdigest()[:12]}"
        self._levels = [*filter(None, [spec.partition_by]), PART_COLUMN, BATCH_COLUMN]

    def exists(self) -> bool:
        return self._find() is not None

    def files(self) -> ExternalTable:
        """Return the external table over the current files, including its partition columns."""
        if (external_table := self._find()) is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return external_table

    def read(self, file_column: str | None = None) -> DataFrame:
        """Read all rows, optionally with each row's source file path in ``file_column``."""
        return self.spark.sql(self._query(_ALL_BATCHES_FILTER, file_column))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one micro-batch, or the bulk-loaded rows if given ``BASE_BATCH_ID``."""
        return self.spark.sql(self._query(f"{BATCH_COLUMN} = {batch_id}"))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that may contain a key from ``df``."""
        return self._read_places(self._places(df))

    def replace(
        self,
        df: DataFrame,
        *,
        split: bool = False,
        sizes: Mapping[str | None, int] | None = None,
        layout: Layout | None = None,
        rows_per_file: int = 0,
        audited: DataFrame | None = None,
    ) -> Table:
        """Overwrite the whole table with ``df``.

        Set ``split`` to sub-partition a table that will receive upserts; otherwise the first upsert
        does it. ``sizes`` gives the sizes of the largest partitions so they can be salted across
        tasks, unless ``layout`` distributes the rows. If rows have been removed since type casting,
        pass the earlier DataFrame as ``audited`` to compute the rule counts on it instead.
        """
        counts = (
            None
            if audited is None
            else quality.count_outcomes(audited, self.spec.rules)
        )
        options = {"sizes": sizes, "layout": layout, "rows_per_file": rows_per_file}
        return self._register(
            [self._write("all", df, split, rule_counts=counts, **options)]
        )

    def rewrite(self, layout: Layout) -> Table:
        """Rewrite the table without sub-partitions, assigning all rows to the last micro-batch."""
        batch_id = int(self.files().properties()["last_batch"])
        commit = self._write(
            "all", self.read(), False, batch_id, layout=layout, rule_counts=[]
        )
        return self._register([commit])

    def append(self, df: DataFrame, batch_id: int) -> Table:
        """Append a micro-batch. Replaying the last batch is a no-op.

        The batch may add columns or widen integer columns to double. Rows that arrive together span
        few sub-partitions, so they are shuffled only if the table has a partition column.
        """
        layout = (
            None if self.spec.partition_by else lambda partitioned_df: partitioned_df
        )
        if (external_table := self._find()) is None:
            return self._register(
                [self._write("all", df, True, batch_id, layout=layout)]
            )
        last_batch = int(external_table.properties()["last_batch"])
        if batch_id < last_batch:
            raise ValueError(f"{self.path} is ahead of the stream's checkpoint")
        if batch_id > last_batch:
            long_cols = {
                field.name
                for field in external_table.schema()
                if field.dataType == LongType()
            }
            double_cols = {
                field.name for field in df.schema if field.dataType == DoubleType()
            }
            df = df.withColumnsRenamed(
                {name: name + WIDENED_SUFFIX for name in long_cols & double_cols}
            )
            self._point_at(
                external_table, [self._write("some", df, True, batch_id, layout=layout)]
            )
        return self

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> Table:
        """Insert ``df``, replacing all existing rows with a matching key.

        ``replacing`` holds the keys, or key prefixes, whose existing rows are all removed. It must
        cover the keys in ``df``. An interrupted upsert is safe to retry.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} declares no key to upsert on")
        if (external_table := self._find()) is None:
            return self.replace(df, split=True)
        if replacing is None:
            df = replacing = checkpoint(df)
        keys_df = replacing.select(
            *(name for name in self.spec.key if name in replacing.columns)
        )
        if affected_partitions := self._places(replacing):
            existing = {
                name.rpartition("/")[0]
                for name in external_table.partitions(f"{BATCH_COLUMN}={BASE_BATCH_ID}")
            }
            overwritten = affected_partitions & existing
            shuffle_df, no_shuffle_dfs = self._merged(
                df, keys_df, affected_partitions, len(overwritten)
            )
            commit = self._write(
                "some", shuffle_df, True, settled=no_shuffle_dfs, vacated=overwritten
            )
            self._point_at(external_table, [commit])
        return self

    def publish(self) -> str:
        """Create or replace the table's view in the database and return its qualified name."""
        view_name = f"{sql_name(self.database)}.{sql_name(self.spec.name)}"
        catalog.create_database(self.spark, self.database)
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {view_name} COMMENT {sql_text(self.spec.comment)}
            TBLPROPERTIES (quality = {sql_text(self.spec.layer)}) AS {self._query(_ALL_BATCHES_FILTER)}"""
        )
        return view_name

    def _find(self) -> ExternalTable | None:
        if not (versions := self._generations()):
            table_dir = Folder(self.spark, self.path)
            commit_files = table_dir.names("*.json")
            if last_full_commit := max(
                (name for name in commit_files if name.endswith("-all.json")),
                default=None,
            ):
                with _registration_lock:
                    if not self._generations():
                        self._register(
                            [
                                table_dir.read_json(name)
                                for name in commit_files
                                if name >= last_full_commit
                            ]
                        )
                versions = self._generations()
        return versions[-1] if versions else None

    def _generations(self) -> list[ExternalTable]:
        return ExternalTable.named_like(self.spark, f"{self._stem}_*")

    def _query(self, predicate: str, file_column: str | None = None) -> str:
        external_table = self.files()
        partition_col = self.spec.partition_by
        columns = [
            name for name in external_table.schema().names if name != partition_col
        ]
        if partition_col:
            columns.insert(
                int(external_table.properties()["partition_position"]), partition_col
            )
        return partitions.build_read_sql(
            external_table.name, columns, partition_col, predicate, file_column
        )

    def _place(self) -> str:
        """Build the SQL expression for a row's partition name, excluding the micro-batch level."""
        null_value = partitions.HIVE_DEFAULT_PARTITION
        level_exprs = (
            f"'{name}=' || nvl(string({name}), '{null_value}')"
            for name in self._levels[:-1]
        )
        return " || '/' || ".join(level_exprs)

    def _places(self, df: DataFrame) -> set[str]:
        """Return the partition names that ``df`` maps to, with and without sub-partitioning."""
        partitioned_df = partitions.with_partition_columns(
            df.withColumn(PART_COLUMN, F.lit(BASE_BATCH_ID)),
            self.spec.partition_by,
            self.spec.split_by,
        )
        subpartitions = {
            name
            for (name,) in partitioned_df.selectExpr(self._place()).distinct().collect()
        }
        return subpartitions | {
            f"{name.rpartition('=')[0]}={BASE_BATCH_ID}" for name in subpartitions
        }

    def _read_places(
        self, places: Collection[str], spark: SparkSession | None = None
    ) -> DataFrame:
        in_list = ", ".join(map(sql_text, ["", *sorted(places)]))
        return (spark or self.spark).sql(self._query(f"{self._place()} IN ({in_list})"))

    def _merged(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        places: Collection[str],
        num_partitions: int,
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the merged rows of the given partitions: those to shuffle and those to write as is."""
        existing_df = self._read_places(places)
        row_count = existing_df.count()
        max_files = _FILES_PER_PART * (num_partitions + row_count / TASK_ROWS)
        if (
            skip_shuffle := row_count > _FEW_ROWS
            and len(existing_df.inputFiles()) <= max_files
        ):
            existing_df = read_with_small_splits(
                self.spark, lambda spark: self._read_places(places, spark)
            )
        unshuffled_df, shuffled_df = anti_join_parts(
            existing_df.withColumn(_IS_OLD, F.lit(True)), keys_df
        )
        new_df = df.drop(BUCKET_COLUMN).withColumn(_IS_OLD, F.lit(False))
        shuffle_dfs = [new_df.limit(0).unionByName(shuffled_df)]
        no_shuffle_dfs = []
        (no_shuffle_dfs if get_bucket_columns(df) else shuffle_dfs).append(new_df)
        (no_shuffle_dfs if skip_shuffle else shuffle_dfs).append(unshuffled_df)
        return union_all(shuffle_dfs), no_shuffle_dfs

    def _write(
        self,
        scope: str,
        df: DataFrame,
        split: bool,
        batch_id: int = BASE_BATCH_ID,
        *,
        sizes: Mapping[str | None, int] | None = None,
        layout: Layout | None = None,
        rows_per_file: int = 0,
        rule_counts: list[dict] | None = None,
        settled: Sequence[DataFrame] = (),
        vacated: Collection[str] = (),
    ) -> dict:
        """Write "all" or "some" partitions to a new directory and return the commit metadata.

        Bucketed rows and any additional ``settled`` DataFrames are written without a shuffle.
        """
        spec = self.spec
        split_by = self.spec.split_by if split else None
        partition_cols = [*filter(None, [spec.partition_by, split_by and PART_COLUMN])]
        df = partitions.with_partition_columns(df, spec.partition_by, split_by)
        if layout:
            df = layout(df)
        elif partition_cols and not get_bucket_columns(df):
            # Rebalance to write few files per partition; AQE splits any too large for one task.
            salt_expr = salt(sizes, spec.partition_by, spec.key) if sizes else F.lit(0)
            num_partitions = _BUNDLES_PER_CORE * get_default_parallelism(self.spark)
            df = df.withColumn(_SALT, salt_expr).hint(
                "rebalance", num_partitions, *partition_cols, _SALT
            )
        df = df.drop(_SALT, BUCKET_COLUMN)
        for extra_df in settled:
            df = df.unionByName(
                partitions.with_partition_columns(extra_df, spec.partition_by, split_by)
            )
        observation = Observation()
        if spec.rules and rule_counts is None:
            # Observe after the last shuffle, where Spark counts a retried task only once.
            is_new = ~F.col(_IS_OLD) if _IS_OLD in df.columns else None
            df = df.observe(
                observation, *quality.build_rule_counters(spec.rules, among=is_new)
            )
        df = quality.enforce_rules(df, spec.rules).drop(_IS_OLD)

        table_dir = Folder(self.spark, self.path)
        commit_name = f"{time.time_ns()}-{scope}"
        # A partition whose rows were all removed is pointed at an empty directory.
        for partition in vacated:
            table_dir.add_folder(
                "/".join([commit_name, *partition.split("/")[: len(partition_cols)]])
            )
        (
            df.write.option("maxRecordsPerFile", rows_per_file)
            .option("parquet.block.size", spec.row_group_bytes)
            .parquet(
                f"{self.path}/{commit_name}", mode="append", partitionBy=partition_cols
            )
        )
        if rule_counts is None:
            rule_counts = (
                quality.counts_to_outcomes(observation.get, spec.rules)
                if spec.rules
                else []
            )
        commit = {
            "folder": commit_name,
            "levels": partition_cols,
            "batch_id": batch_id,
            "spec": asdict(spec),
        }
        commit |= {"schema": df.schema.jsonValue(), "rule_counts": rule_counts}
        table_dir.publish_json(f"{commit_name}.json", commit)
        return commit

    def _register(self, commits: list[dict]) -> Table:
        """Build a catalog table from a full write and later commits, then swap it in once complete."""
        schema = StructType.fromJson(commits[0]["schema"])
        table_name = f"{self._stem}_{time.time_ns()}"
        table_schema = StructType(
            [field for field in schema if field.name != PART_COLUMN]
        )
        table_schema.add(PART_COLUMN, "integer").add(BATCH_COLUMN, "integer")
        location = f"{self.path}/{commits[0]['folder']}"
        staging_table = ExternalTable.create(
            self.spark, f"draft_{table_name}", location, table_schema, self._levels
        )
        if self.spec.partition_by:
            staging_table.set_properties(
                partition_position=schema.names.index(self.spec.partition_by)
            )
        self._point_at(staging_table, commits, is_draft=True)
        staging_table.renamed(table_name)
        if self.database:
            self.publish()
        # Keep the previous version for in-flight readers.
        for old_version in self._generations()[:-2]:
            old_version.drop()
        return self

    def _point_at(
        self, files: ExternalTable, commits: list[dict], is_draft: bool = False
    ) -> None:
        """Update the catalog table with the columns and partition locations from ``commits``."""
        table_dir, locations, fields = Folder(self.spark, self.path), {}, {}
        for commit in commits:
            fields |= {
                field.name: field for field in StructType.fromJson(commit["schema"])
            }
            pattern = "/".join(
                [commit["folder"], *(f"{name}=*" for name in commit["levels"])]
            )
            for partition_dir in table_dir.names(pattern):
                partition_values = {
                    PART_COLUMN: BASE_BATCH_ID,
                    BATCH_COLUMN: commit["batch_id"],
                }
                partition_values |= (
                    level.split("=") for level in partition_dir.split("/")[1:]
                )
                partition = "/".join(
                    f"{name}={partition_values[name]}" for name in self._levels
                )
                locations[partition] = f"{self.path}/{partition_dir}"

        existing_cols = files.schema().names
        if new_fields := [
            field for name, field in fields.items() if name not in existing_cols
        ]:
            files.add_columns(new_fields)
            if self.database and not is_draft:
                self.publish()
        batch_id = commits[-1]["batch_id"]
        registered = (
            set() if is_draft else files.partitions(f"{BATCH_COLUMN}={batch_id}")
        )
        files.add_partitions(
            {name: path for name, path in locations.items() if name not in registered}
        )
        files.repoint(
            {name: path for name, path in locations.items() if name in registered}
        )
        files.set_properties(last_batch=batch_id)
