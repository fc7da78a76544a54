"""Read a CSV delivery as numbered lines.

A delivery is either a folder of CSV files named after their table, such as ``raw_orders_2018.csv``, or the
table ``csv_file_lines`` with one row per line of such files. A record never spans lines, so Spark can split
a large file among tasks. In a folder, a file may have reordered or extra columns as long as its header
includes every column of the target table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from tillroll.ingest.lines import parse_header_layout
from tillroll.operators.ordered_scan import block_scan, running_sum
from tillroll.sources.folder import InputFolder
from tillroll.sources.schemas import INGESTED_TABLES
from tillroll.storage import files
from tillroll.storage.scratch import materialize

LINE_TABLE = "csv_file_lines"
_TABLE_IN_FILE_NAME = rf"^({'|'.join(INGESTED_TABLES)})[._-]"


def csv_pattern(folder: InputFolder) -> str:
    """Return the glob pattern for a delivery's CSV files. Subfolders, such as a warehouse, are excluded."""
    return files.join(folder.location, "*.csv")


def read_delivery(folder: InputFolder) -> DataFrame:
    """Read all lines of a delivery from the line table or CSV files, with the columns of ``csv_file_lines``."""
    if folder.has(LINE_TABLE):
        return folder.read(LINE_TABLE)
    pattern = csv_pattern(folder)
    text = folder.spark.read.text(
        pattern if files.glob_paths(folder.spark, pattern) else [], lineSep="\n"
    )
    return number_lines(
        materialize(with_read_order(_with_file_metadata(text)), "lines")
    )


def stream_csv_files(folder: InputFolder, **options: str | int) -> DataFrame:
    """Stream lines from CSV files as they arrive. Each micro-batch still needs ``with_read_order`` and ``number_lines``."""
    return _with_file_metadata(
        folder.spark.readStream.options(**options).text(
            csv_pattern(folder), lineSep="\n"
        )
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    # Spark reports file names percent-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text.select(
        regexp_extract("_metadata.file_name", _TABLE_IN_FILE_NAME, 1).alias(
            "target_table"
        ),
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_read_order(text: DataFrame) -> DataFrame:
    """Add an increasing ``read_order`` ID. It is nondeterministic, so materialize the result before reusing it."""
    return text.withColumn("read_order", monotonically_increasing_id())


def number_lines(text: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``, a global ``line_id`` ordered by file name, and the file's header ``layout``.

    Only the per-split aggregates are sorted, never the lines themselves.
    """
    split_stats = text.groupBy("target_table", "file_name", "split_start").agg(
        F.min("read_order").alias("first_read"),
        min_by("line_text", "read_order").alias("first_line"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    cumulative_counts = block_scan(
        split_stats, ["file_name", "split_start"], lines_through=running_sum("lines")
    )
    lines_before = col("lines_through") - col("lines")
    offsets = cumulative_counts.withColumn(
        "header", first("first_line").over(file_window)
    ).select(
        "file_name",
        "split_start",
        (lines_before - col("first_read")).alias("offset"),
        F.min(lines_before).over(file_window).alias("lines_before_file"),
        parse_header_layout(col("header"), col("target_table")).alias("layout"),
    )
    line_id = col("read_order") + col("offset")
    return text.join(
        materialize(offsets, "line-offsets"), ["file_name", "split_start"]
    ).select(
        line_id.alias("line_id"),
        "target_table",
        "file_name",
        (line_id - col("lines_before_file") + 1).cast("int").alias("line_no"),
        "line_text",
        "layout",
    )
