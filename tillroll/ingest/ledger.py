"""Track which lines of each file have been ingested into the raw tables, so that loads are idempotent.

A file's lines may arrive in arbitrary batches. The ledger stores one bitmap per file and 64-line block,
with one bit per line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    negative,
    shiftright,
    zeroifnull,
)

from tillroll.operators.joins import apply_bloom_filter, lookup_join
from tillroll.operators.rows import latest_per_key
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table

LOADED_LINES_TABLE = "state.loaded_csv_lines"

_FILE_KEY = ["target_table", "file_name"]
_BITMAP_KEY = [*_FILE_KEY, "run"]


def _with_bitmap_position(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"run": shiftright("line_no", 6), "bit": expr("shiftleft(1L, line_no & 63)")}
    )


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    return (
        _with_bitmap_position(lines)
        .groupBy(*_BITMAP_KEY)
        .agg(bit_or("bit").alias("bits"), count("*").alias("lines"))
    )


def filter_new_lines(lines: DataFrame, ledger: Table) -> DataFrame:
    """Return the first occurrence of each line that is not yet in the ledger. ``lines`` must be materialized.

    The bitmaps are compared first, so the lines are shuffled only when there are duplicates.
    """
    batch_entries = build_ledger_entries(lines)
    existing_entries = (
        apply_bloom_filter(ledger.read(), lines.select(*_FILE_KEY))
        if ledger.exists()
        else batch_entries.limit(0)
    )
    grouped_entries = batch_entries.unionByName(existing_entries).groupBy(*_BITMAP_KEY)
    if (
        grouped_entries.agg(
            (F.sum("lines") > bit_count(bit_or("bits"))).alias("repeats")
        )
        .where("repeats")
        .isEmpty()
    ):
        return lines
    loaded_bitmaps = existing_entries.groupBy(*_BITMAP_KEY).agg(
        bit_or("bits").alias("bits")
    )
    lines_with_bitmaps = lookup_join(
        _with_bitmap_position(lines), loaded_bitmaps, _BITMAP_KEY
    )
    new_lines = lines_with_bitmaps.where(
        zeroifnull("bits").bitwiseAND(col("bit")) == 0
    ).select(*lines.columns)
    return materialize(
        latest_per_key(new_lines, [*_FILE_KEY, "line_no"], [negative("line_id")]),
        "unseen-lines",
    )
