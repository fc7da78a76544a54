"""The root folder for all stored results, laid out as ``<schema>/<table>``."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import ColumnOrName
from tillroll.storage import files, scratch
from tillroll.storage.table import Table

# In addition to these schemas, a warehouse contains non-table folders for seeds, exports and models.
SCHEMA_NAMES = (
    "raw",
    "core",
    "finance",
    "live",
    "quality",
    "quarantine",
    "predictions",
    "state",
)

# Spark replaces a view by dropping and recreating it, which is not thread-safe.
_view_locks: dict[str, Lock] = {}


class Warehouse:
    """A collection of tables named ``schema.table``. If ``folder`` is omitted, they are deleted at application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or scratch.create_application_folder(spark, "warehouse")
        )

    def path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        partition_by: ColumnOrName | None = None,
    ) -> Table:
        return Table(self.spark, self.path(*name.split(".")), key, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        journal_paths = files.glob_paths(self.spark, self.path("*", "*", "_versions"))
        identifiers = (path.split("/")[-3:-1] for path in journal_paths)
        return [
            f"{schema}.{table}"
            for schema, table in identifiers
            if schema in SCHEMA_NAMES
        ]

    def expose_all(self) -> None:
        """Register a catalog view for every stored table, e.g. in a new session without a persistent catalog."""
        for name in self.table_names():
            self.expose(name)

    def expose(self, name: str, select_sql: str | None = None) -> None:
        """Create or replace the catalog view ``name`` over the table's current version, or ``select_sql`` if given.

        Replacing a view only changes metadata, so SQL users see either the previous version or the new one.
        """
        schema = name.partition(".")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {files.quote_sql_string(self.path(schema))}"
        )
        with _view_locks.setdefault(name, Lock()):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {select_sql or self.table(name).select_sql()}"
            )
