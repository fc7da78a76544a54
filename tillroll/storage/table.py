"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes. Here every write goes to a new folder and is then published with
a commit record that lists the table's data folders. An interrupted write is therefore never visible, and a staged
version can be audited before it is published. An upsert rewrites only the affected partitions.

A table supports one writer at a time. Superseded folders are retained for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.joins import apply_bloom_filter, null_safe_join
from tillroll.storage import files
from tillroll.storage.journal import Journal
from tillroll.storage.scratch import materialize, temporary_copies

CommitMetadata = Mapping[str, Any]

# Hive-style partition names let Spark read folders from different writes as one table.
_WRITE_PREFIX = "_write=v"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds metadata that is committed with the data and inherited by later versions."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)

    @property
    def row_schema(self) -> StructType:
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class StagedVersion:
    """A version that has been written but is not yet visible to readers of the table."""

    table: Table
    version: TableVersion

    def read(self) -> DataFrame:
        return self.table.read(self.version)

    def publish(self) -> None:
        """Commit this as the current version. Fails if the table has changed since staging began."""
        self.table.journal.write(asdict(self.version))


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned Parquet table. Upserts require a ``key``, which is matched with null-safe equality.

    ``partition_by`` is a date column or a date expression, such as the start of a row's month.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    partition_by: ColumnOrName | None = None

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, files.join(self.folder, "_versions"))

    @property
    def current(self) -> TableVersion:
        return TableVersion(**(self.journal.latest() or {}))

    @property
    def notes(self) -> CommitMetadata:
        return self.current.notes

    def version(self, number: int) -> TableVersion:
        """Return the published version with the given number."""
        return TableVersion(**self.journal.read(number))

    def exists(self) -> bool:
        return self.journal.has(1)

    def superseded_folders(self) -> list[str]:
        """List data folders referenced only by older versions. They can be deleted once no reader is using them."""
        current = self.current
        previous_folders = {
            name
            for number in range(1, current.number)
            for name in self.version(number).folders
        }
        return [
            files.join(self.folder, name)
            for name in sorted(previous_folders.difference(current.folders))
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the current version. Later writes do not affect the result."""
        version = version or self._required_version()
        if not version.folders:
            return self.spark.sql(files.empty_select_sql(version.row_schema))
        reader = self.spark.read.schema(version.row_schema).option(
            "basePath", self.folder
        )
        return reader.parquet(
            *(files.join(self.folder, name) for name in version.folders)
        ).to(version.row_schema)

    def read_newest_partition(self) -> DataFrame:
        """Read the latest non-null date partition, or return an empty DataFrame if there is none."""
        version = self._required_version()
        dated_folders = [
            name for name in version.folders if not name.endswith(_NULL_PARTITION)
        ]
        return self.read(
            replace(version, folders=sorted(dated_folders, key=basename)[-1:])
        )

    def select_sql(self) -> str:
        """Build a query that selects the current version, for use in a catalog view."""
        version = self._required_version()
        if not version.folders:
            return files.empty_select_sql(version.row_schema)
        pattern = files.join(self.folder, "{" + ",".join(version.folders) + "}")
        return files.parquet_select_sql(
            pattern, version.row_schema, base_path=self.folder
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        staged = self.draft_replace(df, notes)
        staged.publish()
        return staged.read()

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows. Only supported for tables without a key."""
        if self.key:
            raise ValueError(f"{self.folder} has a key; upsert into it instead")
        version = self._next_version(df, notes)
        new_folders = self._write(self._conformed(df, version), version)
        StagedVersion(
            self, replace(version, folders=[*version.folders, *new_folders])
        ).publish()

    def upsert(
        self,
        df: DataFrame,
        removing: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        self.draft_upsert(df, removing, notes).publish()

    def draft_replace(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> StagedVersion:
        version = self._next_version(df, notes)
        return StagedVersion(
            self,
            replace(
                version, schema=_serialize_schema(df), folders=self._write(df, version)
            ),
        )

    def draft_upsert(
        self,
        df: DataFrame,
        removing: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> StagedVersion:
        """Stage a version that deletes the keys in ``removing``, then upserts ``df``, whose keys must be unique."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert on")
        version = self._next_version(df, notes)
        df = self._conformed(df, version)
        if not version.folders:
            return self.draft_replace(df, notes)
        with temporary_copies():
            df = materialize(df, "upserts")
            keys_df = df.select(*self.key)
            if removing is not None:
                keys_df = keys_df.union(
                    materialize(removing.select(*self.key), "removals")
                )
            affected_folders = self._touched_folders(version, df, keys_df)
            unchanged_df = null_safe_join(
                self.read(replace(version, folders=affected_folders)),
                keys_df,
                self.key,
                "left_anti",
            )
            new_folders = self._write(unchanged_df.unionByName(df), version)
        unaffected_folders = [
            name for name in version.folders if name not in affected_folders
        ]
        return StagedVersion(
            self, replace(version, folders=unaffected_folders + new_folders)
        )

    def _touched_folders(
        self, version: TableVersion, df: DataFrame, keys_df: DataFrame
    ) -> Sequence[str]:
        """Return the partition folders that receive rows from ``df`` or may contain keys in ``keys_df``.

        Partition values are dates, so the set collected to the driver stays small.
        """
        if self.partition_by is None:
            return version.folders
        partition_col = coalesce(
            as_column(self.partition_by).cast("string"), lit(_NULL_PARTITION)
        ).alias("period")
        affected_df = df.select(partition_col).union(
            apply_bloom_filter(self.read(version), keys_df).select(partition_col)
        )
        partition_values = affected_df.agg(collect_set("period")).first()[0]
        return [
            name
            for name in version.folders
            if name.rpartition("=")[2] in partition_values
        ]

    def _required_version(self) -> TableVersion:
        version = self.current
        if not version.number:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        return version

    def _next_version(
        self, df: DataFrame, notes: CommitMetadata | None
    ) -> TableVersion:
        current = self.current
        schema = current.schema or _serialize_schema(df)
        return replace(
            current,
            number=current.number + 1,
            schema=schema,
            notes={**current.notes, **(notes or {})},
        )

    def _conformed(self, df: DataFrame, version: TableVersion) -> DataFrame:
        expected_types = {
            column.name: column.dataType.simpleString() for column in version.row_schema
        }
        if dict(df.dtypes) != expected_types:
            mismatched_cols = sorted(
                {name for name, _ in set(df.dtypes) ^ set(expected_types.items())}
            )
            raise ValueError(
                f"Columns {mismatched_cols} do not match {self.folder}; replace the table to change them"
            )
        return df.select(*expected_types)

    def _write(self, df: DataFrame, version: TableVersion) -> list[str]:
        name = f"{_WRITE_PREFIX}{version.number:06d}-{uuid.uuid4().hex[:12]}"
        path = files.join(self.folder, name)
        if self.partition_by is None:
            df.write.parquet(path)
            return [name]
        partition_col = (
            self.partition_by if isinstance(self.partition_by, str) else "_period"
        )
        # Rebalancing evens out file sizes by splitting skewed partitions and coalescing small ones.
        rebalanced_df = df.withColumn(partition_col, as_column(self.partition_by)).hint(
            "rebalance", partition_col
        )
        rebalanced_df.write.partitionBy(partition_col).parquet(path)
        return [
            files.join(name, basename(folder))
            for folder in files.glob_paths(self.spark, files.join(path, "*=*"))
        ]


def _serialize_schema(df: DataFrame) -> dict[str, Any]:
    return df.schema.toNullable().jsonValue()
