"""Shared DataFrame helpers for deduplicating by id and joining operator results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct

from tillroll.operators.joins import fits_broadcast
from tillroll.storage.scratch import materialize


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, drop null keys, and keep the greatest row per key, ordered by ``columns``.

    Only the key column is shuffled to detect duplicates. Full rows are shuffled only for duplicate keys.
    """
    df = df.where(col(key).isNotNull()).select(key, *columns)
    duplicate_keys = (
        df.groupBy(key)
        .agg(count(lit(1)).alias("_rows"))
        .where(col("_rows") > 1)
        .select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    duplicate_rows = join_decisions(df, duplicate_keys, key, "left_semi")
    deduplicated = duplicate_rows.groupBy(key).agg(
        F.max(struct(*columns)).alias("_row")
    )
    return join_decisions(df, duplicate_keys, key, "left_anti").unionByName(
        deduplicated.select(key, "_row.*")
    )


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized ``decisions`` table with one row per key.

    ``decisions`` is broadcast if it is small enough, which avoids shuffling the text. Otherwise this falls back
    to a shuffle join in which Spark can split skewed keys.
    """
    return df.join(
        broadcast(decisions) if fits_broadcast(decisions) else decisions, key, how
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``exclusions``, preserving all columns and their order."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias(
        "key"
    )  # The struct makes the join null-safe.
    excluded_keys = materialize(exclusions.select(join_key).distinct(), "unwanted")
    return join_decisions(
        pack_row(documents, join_key), excluded_keys, "key", "left_anti"
    ).select("row.*")


def pack_row(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with working columns, and add ``extra_columns``."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_row(reference_df: DataFrame) -> list[Column]:
    """Return the fields of the ``row`` struct that correspond to the columns of ``reference_df``."""
    return [col("row")[name].alias(name) for name in reference_df.columns]
