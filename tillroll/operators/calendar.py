"""Operators for time series aggregated to one row per period, whose size is bounded by the date range."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)


def global_window() -> WindowSpec:
    """Return an unpartitioned window for small aggregates, e.g. daily or per tier. Never use it on fact tables."""
    return Window.partitionBy()


def forward_fill(
    series: DataFrame,
    dated_by: str,
    into: str,
    step: Literal["day", "month"] = "day",
    group_by: Sequence[str] = (),
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Forward-fill a sparse series to one row per period, writing the period to the ``into`` column.

    Each group's first row is also backfilled to ``start``, and its last row is extended to ``end``.
    All input dates must be within these bounds. Original rows are those where ``into`` equals ``dated_by``.
    """
    window = Window.partitionBy(*group_by).orderBy(dated_by)
    interval = expr(f"INTERVAL 1 {step}")
    row_date = col(dated_by)
    fill_start = (
        row_date
        if start is None
        else when(row_number().over(window) == 1, start).otherwise(row_date)
    )
    fill_end = coalesce(
        lead(row_date).over(window) - interval, row_date if end is None else end
    )
    with_bounds = series.withColumns({"_first": fill_start, "_last": fill_end})
    return with_bounds.withColumn(
        into, explode(sequence("_first", "_last", interval))
    ).drop("_first", "_last")
