"""Load a delivery into the warehouse's raw tables and profile the loaded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull
from pyspark.sql.types import DoubleType, StructField

from tillroll.concurrency import map_concurrently
from tillroll.fx.store import rate_seed
from tillroll.ingest.ledger import LOADED_LINES_TABLE, build_ledger_entries
from tillroll.ingest.lines import (
    check_lines,
    loaded_rows,
    filter_rejected_lines,
    count_skipped_lines,
)
from tillroll.operators.rows import latest_per_key, literal_rows, union_all
from tillroll.sources.folder import InputFolder, read_csv_seed
from tillroll.sources.schemas import (
    INGESTED_TABLES,
    ENTITY_ID_COLUMNS,
    SEED_TABLES,
    RATE_TABLE,
    SCHEMAS,
    raw_table_name,
)
from tillroll.storage.scratch import materialize, temporary_copies
from tillroll.storage.warehouse import Warehouse

REJECTED_LINES_TABLE = "quarantine.csv_lines"
SKIPPED_LINES_TABLE = "quality.skipped_csv_lines"


def load_delivery(
    lines: DataFrame, warehouse: Warehouse, one_row_per_id: bool = False
) -> None:
    """Overwrite the five raw tables, the quarantine table and the line ledger with the contents of a delivery.

    With ``one_row_per_id``, orders, accounts and products are deduplicated by ID, keeping the last delivered line.
    """

    def write_table(name: str) -> None:
        warehouse.table(name).replace(outputs[name])
        warehouse.expose(name)

    with temporary_copies():
        checked_lines = materialize(
            check_lines(lines), "checked-lines", partition_by="target_table"
        )
        outputs = {
            REJECTED_LINES_TABLE: filter_rejected_lines(checked_lines),
            SKIPPED_LINES_TABLE: count_skipped_lines(checked_lines),
            LOADED_LINES_TABLE: build_ledger_entries(checked_lines),
        }
        for table in INGESTED_TABLES:
            df = loaded_rows(checked_lines, table)
            if one_row_per_id and table in ENTITY_ID_COLUMNS:
                df = latest_per_key(
                    df.where(isnotnull(ENTITY_ID_COLUMNS[table])),
                    [ENTITY_ID_COLUMNS[table]],
                    ["line_id"],
                )
            outputs[raw_table_name(table)] = df
        map_concurrently(warehouse.spark, write_table, outputs)


def load_seeds(source: InputFolder, warehouse: Warehouse) -> None:
    """Load the small trusted CSV files that come with a delivery: rates, category names and known events.

    If the delivery has no rate file, fall back to the warehouse's rate seed when it exists.
    """
    for table in (RATE_TABLE, *SEED_TABLES):
        target = warehouse.table(raw_table_name(table))
        if source.has(table, "csv"):
            target.replace(
                read_csv_seed(source.spark, source.path(table, "csv"), table)
            )
        elif table == RATE_TABLE and rate_seed(warehouse).exists():
            target.replace(rate_seed(warehouse).read())


def _as_text(column: StructField) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    value = (
        col(column.name) + 0.0
        if isinstance(column.dataType, DoubleType)
        else col(column.name)
    )
    return value.cast("string").alias(column.name)


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Count loaded rows, rejected rows, nulls and distinct values for every column of the stored raw tables."""
    key_columns = ["target_table", "column_name"]
    schema_columns = literal_rows(
        warehouse.spark,
        key_columns,
        [(table, name) for table in INGESTED_TABLES for name in SCHEMAS[table].names],
    )
    unpivoted = union_all(
        warehouse.read(raw_table_name(table))
        .select(lit(table).alias("target_table"), *map(_as_text, SCHEMAS[table]))
        .unpivot("target_table", None, "column_name", "value")
        for table in INGESTED_TABLES
    )
    value_counts = unpivoted.groupBy(*key_columns, "value").count()
    column_stats = value_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("loaded_rows"),
        F.sum(when(isnull("value"), col("count"))).alias("null_values"),
        count("value").alias("distinct_values"),
    )
    rejected_counts = (
        warehouse.read(REJECTED_LINES_TABLE)
        .groupBy("target_table")
        .agg(count("*").alias("rejected_rows"))
    )
    count_columns = ("loaded_rows", "rejected_rows", "null_values", "distinct_values")
    return (
        schema_columns.join(column_stats, key_columns, "left")
        .join(rejected_counts, "target_table", "left")
        .select(*key_columns, *(zeroifnull(name).alias(name) for name in count_columns))
    )
