"""Helpers for deduplication, unions and literal DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tillroll.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version``.

    Uses an aggregation rather than a ranking window, so skewed keys are reduced before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*version)).alias("_latest")
    )
    return latest.select(
        *(column if column in key else f"_latest.{column}" for column in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame`` from a list, this starts no Python worker."""
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=list(columns))
    )
