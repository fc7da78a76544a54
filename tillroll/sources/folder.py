"""Readers and schema validation for a folder of input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import map_concurrently
from tillroll.sources.schemas import SEED_TABLES, SCHEMAS, raw_table_name
from tillroll.storage import files
from tillroll.storage.table import Table
from tillroll.storage.warehouse import Warehouse


class SchemaMismatchError(ValueError):
    """Raised when an input table is missing, lacks a declared column or has a column of the wrong type."""


def read_csv_seed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a trusted CSV file with a header, such as an exchange rate seed. Fails fast on malformed lines."""
    return spark.read.schema(SCHEMAS[table]).csv(
        path, header=True, escape='"', mode="FAILFAST"
    )


@dataclass(frozen=True)
class InputFolder:
    """A source folder that stores each table as ``<table>.parquet``, either one file or a folder of part files.

    Small, manually maintained seed tables may be provided as ``<table>.csv`` instead. A warehouse with
    ingested raw tables can also be used as an input folder.
    """

    spark: SparkSession
    location: str

    def path(self, table: str, suffix: str = "parquet") -> str:
        return files.join(self.location, f"{table}.{suffix}")

    def has(self, table: str, suffix: str = "parquet") -> bool:
        return files.exists(self.spark, self.path(table, suffix))

    def read(self, table: str) -> DataFrame:
        if raw_table := self._loaded(table):
            return raw_table.read().select(*SCHEMAS[table].names)
        if table in SEED_TABLES and not self.has(table) and self.has(table, "csv"):
            return read_csv_seed(self.spark, self.path(table, "csv"), table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read the table's Parquet files as a stream. ``options`` are passed to the file source."""
        if not self.has(table):
            raise FileNotFoundError(self.path(table))
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        pattern = files.join(self.location, f"{{{table}.parquet}}")
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(pattern)
        )

    def select_sql(self, table: str) -> str:
        """Build a query that selects the table with its declared types, for use in a catalog view."""
        if raw_table := self._loaded(table):
            return raw_table.select_sql()
        return files.parquet_select_sql(
            files.qualify_path(self.spark, self.path(table)), SCHEMAS[table]
        )

    def fingerprint(self, table: str) -> list[int]:
        """Return a fingerprint that changes when the table's files change or the table is reloaded."""
        raw_table = self._loaded(table)
        return (
            [raw_table.current.number]
            if raw_table
            else files.compute_fingerprint(self.spark, self.path(table))
        )

    def check_schemas(self, tables: Iterable[str]) -> None:
        """Validate schemas, raising ``SchemaMismatchError`` with all mismatches. Extra columns are allowed."""
        errors = [
            error
            for table_errors in map_concurrently(self.spark, self._deviations, tables)
            for error in table_errors
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _loaded(self, table: str) -> Table | None:
        if self.has(table):
            return None
        raw_table = Warehouse(self.spark, self.location).table(raw_table_name(table))
        return raw_table if raw_table.exists() else None

    def _deviations(self, table: str) -> list[str]:
        raw_table = self._loaded(table)
        try:
            actual_types = dict(
                (
                    raw_table.read()
                    if raw_table
                    else self.spark.read.parquet(self.path(table))
                ).dtypes
            )
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        expected_types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[table]
        }
        return [
            f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]
