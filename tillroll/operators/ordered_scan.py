"""Running totals, lag and lead within groups of any size.

A standard window sorts each group in a single task, which is fine without skew. Skewed groups are instead
range-partitioned on the full sort key into evenly sized blocks. Windows run within each block, and state is
carried across block boundaries through a table of at most two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.joins import null_safe_join
from tillroll.operators.skew import route_by_skew, shuffle_partitions
from tillroll.storage.scratch import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps for block-wise evaluation."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    from_other_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


class Scanner(Protocol):
    def __call__(
        self, rows: DataFrame, order_by: Sequence[ColumnOrName], **scans: Scan
    ) -> DataFrame:
        """Add one column per scan. ``order_by`` sorts ascending, nulls first, and must be unique within a group."""


def _null_safe_add(local: Column, carried: Column) -> Column:
    return coalesce(local + carried, local, carried)


def _coalesce_value(local: Column, carried: Column) -> Column:
    return coalesce(local, carried)["value"]


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(
        within_block=lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, 0)),
        block_summary=lambda _: F.sum(value),
        from_other_blocks=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=_null_safe_add,
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over the entire group."""
    return Scan(
        within_block=lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, _LAST)),
        block_summary=lambda _: F.sum(value),
        from_other_blocks=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


def lag(value: ColumnOrName) -> Scan:
    """Return a scan for the previous row's value, which is null for a group's first row."""
    wrapped = struct(
        as_column(value).alias("value")
    )  # The struct distinguishes a null value from a missing row.
    return Scan(
        within_block=lambda rows: F.lag(wrapped).over(rows),
        block_summary=lambda sort_key: max_by(wrapped, sort_key),
        from_other_blocks=lambda last_value, window: F.lag(last_value).over(window),
        combine=_coalesce_value,
    )


def lead(value: ColumnOrName) -> Scan:
    """Return a scan for the next row's value, which is null for a group's last row."""
    wrapped = struct(as_column(value).alias("value"))
    return Scan(
        within_block=lambda rows: F.lead(wrapped).over(rows),
        block_summary=lambda sort_key: min_by(wrapped, sort_key),
        from_other_blocks=lambda first_value, window: F.lead(first_value).over(window),
        combine=_coalesce_value,
    )


def scan_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    transform: Callable[[DataFrame, Scanner], DataFrame],
) -> DataFrame:
    """Apply ``transform``, using ``block_scan`` for skewed groups and ``window_scan`` for the rest.

    All scans that ``transform`` runs on the non-skewed groups share one shuffle.
    """
    return route_by_skew(
        materialize(rows, "groups"),
        group_by,
        ordinary=lambda df: transform(df, partial(window_scan, group_by=group_by)),
        heavy=lambda df: transform(df, partial(block_scan, group_by=group_by)),
    )


def window_scan(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str],
    **scans: Scan,
) -> DataFrame:
    """Evaluate scans with a standard window. Each group must fit in a single task."""
    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    null_carry = lit(None)
    return rows.withColumns(
        {
            name: scan.combine(scan.within_block(group_window), null_carry)
            for name, scan in scans.items()
        }
    )


def block_scan(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    **scans: Scan,
) -> DataFrame:
    """Evaluate scans block by block, for groups of any size. Without ``group_by``, all rows form one group."""
    # Range boundaries are sampled, so materialize the block IDs to keep them consistent across the steps below.
    blocks = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", spark_partition_id()
        ),
        "blocks",
    )
    block_window = Window.partitionBy("_block", *group_by).orderBy(*order_by)
    # Hash partitioning would assign several blocks to one task and leave others idle.
    local = blocks.repartitionById(
        shuffle_partitions(rows.sparkSession), "_block"
    ).withColumns(
        {
            f"_local_{name}": scan.within_block(block_window)
            for name, scan in scans.items()
        }
    )
    carries = _compute_block_carries(blocks, group_by, order_by, scans)
    return null_safe_join(local, broadcast(carries), ["_block", *group_by]).select(
        *rows.columns,
        *(
            scan.combine(col(f"_local_{name}"), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def _compute_block_carries(
    blocks: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Compute carry values for each block's first and last group, the only groups that can span blocks."""
    if group_by:
        group_key = struct(*group_by)
        bounds = blocks.groupBy("_block").agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        blocks = blocks.join(broadcast(bounds), "_block")
        blocks = blocks.where(
            (group_key == col("_first")) | (group_key == col("_last"))
        )
    summaries = blocks.groupBy("_block", *group_by).agg(
        *(
            scan.block_summary(struct(*order_by)).alias(name)
            for name, scan in scans.items()
        )
    )
    cross_block_window = Window.partitionBy(*group_by).orderBy("_block")
    return summaries.select(
        "_block",
        *group_by,
        *(
            scan.from_other_blocks(col(name), cross_block_window).alias(
                f"_carried_{name}"
            )
            for name, scan in scans.items()
        ),
    )
