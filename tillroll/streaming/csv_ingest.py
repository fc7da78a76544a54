"""Exactly-once streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tillroll.concurrency import map_concurrently
from tillroll.ingest.delivery import (
    LINE_TABLE,
    number_lines,
    stream_csv_files,
    with_read_order,
)
from tillroll.ingest.ledger import (
    LOADED_LINES_TABLE,
    build_ledger_entries,
    filter_new_lines,
)
from tillroll.ingest.lines import (
    check_lines,
    loaded_rows,
    filter_rejected_lines,
    count_skipped_lines,
)
from tillroll.ingest.raw_tables import REJECTED_LINES_TABLE, SKIPPED_LINES_TABLE
from tillroll.operators.rows import union_all
from tillroll.sources.schemas import INGESTED_TABLES, raw_table_name
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.runner import MicroBatch, StreamRunner


def ingest_csv_files(runner: StreamRunner) -> None:
    """Append the valid lines of each new file to its raw table and quarantine the invalid ones."""
    warehouse = runner.warehouse
    ledger = runner.warehouse.table(LOADED_LINES_TABLE)

    def write_batch(batch: MicroBatch, checked_lines: DataFrame) -> None:
        new_lines = filter_new_lines(checked_lines, ledger)
        outputs = {
            REJECTED_LINES_TABLE: filter_rejected_lines(new_lines),
            SKIPPED_LINES_TABLE: count_skipped_lines(new_lines),
            **{
                raw_table_name(table): loaded_rows(new_lines, table)
                for table in INGESTED_TABLES
            },
        }
        map_concurrently(
            warehouse.spark,
            lambda name: batch.append(warehouse.table(name), outputs[name]),
            outputs,
        )
        # Write the ledger last, so a batch replayed after an interruption still treats the same lines as new.
        batch.append(ledger, build_ledger_entries(new_lines))

    def process_text_batch(batch: MicroBatch) -> None:
        write_batch(
            batch, materialize(check_lines(number_lines(batch.rows)), "checked-lines")
        )

    if runner.source.has(LINE_TABLE):
        runner.run(
            "csv_lines",
            runner.read(LINE_TABLE),
            lambda batch: write_batch(batch, batch.rows),
            prepare=check_lines,
        )
    else:
        text_stream = stream_csv_files(runner.source, **runner.source_options)
        runner.run(
            "csv_files", text_stream, process_text_batch, prepare=with_read_order
        )


def count_lines_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the loaded, rejected and skipped lines per file from the warehouse tables."""
    group_cols = ["target_table", "file_name"]
    loaded_dfs = (
        warehouse.read(raw_table_name(table)).withColumns(
            {"target_table": lit(table), "loaded_rows": lit(1)}
        )
        for table in INGESTED_TABLES
    )
    line_counts = union_all(
        [
            *(df.select(*group_cols, "loaded_rows") for df in loaded_dfs),
            warehouse.read(REJECTED_LINES_TABLE).select(
                *group_cols, lit(1).alias("rejected_rows")
            ),
            warehouse.read(SKIPPED_LINES_TABLE),
        ]
    )
    count_cols = ("loaded_rows", "rejected_rows", "skipped_lines")
    return line_counts.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
