"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. Going
from n to n + 1 shards moves about one row in n + 1, and only into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id, xxhash64

from tillroll.llm.frames import pack_row, unpack_row
from tillroll.llm.tasks import prepare_workers
from tillroll.operators.ordered_scan import block_scan, row_number

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Vectorised over all keys; takes about ln(n_shards) steps."""
    result = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = (
            (result[active_indices] + 1.0) * (2.0**31 / ((keys >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        result[active_indices] = targets[in_range]
    return result


def with_shard(
    df: DataFrame, key: str, n_shards: int, output_col: str = "shard"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's zero-based shard, without a shuffle.

    Equal keys share a shard, and so do all null keys. An integer key's shard does not depend on its bit width.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    prepare_workers(df.sparkSession)

    @arrow_udf("int")
    def shard_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return df.withColumn(output_col, shard_udf(_stable_hash(df, key)))


def _stable_hash(df: DataFrame, key: str) -> Column:
    needs_upcast = df.schema[key].dataType.simpleString() in (
        "tinyint",
        "smallint",
        "int",
    )
    return xxhash64(col(key).cast("long") if needs_upcast else key)


def assign_shards(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    Slots are ordered by key hash, so the order is pseudorandom but deterministic; rows that share a key get
    adjacent slots. Rows are numbered in evenly sized blocks, so neither a shard nor a key has to fit in one task.
    """
    sharded_df = with_shard(
        pack_row(df.drop("slot"), col(key).alias("key")), "key", n_shards
    )
    keyed_df = sharded_df.withColumns(
        {"key": _stable_hash(sharded_df, "key"), "tie": monotonically_increasing_id()}
    )
    numbered_df = block_scan(keyed_df, ["key", "tie"], ["shard"], slot=row_number())
    return numbered_df.select(
        *unpack_row(df.drop("shard", "slot")), "shard", (col("slot") - 1).alias("slot")
    )


def find_reassigned_rows(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when the number of shards changes, with their ``shard`` and ``new_shard``."""
    sharded_df = with_shard(
        with_shard(df, key, n_shards), key, new_n_shards, "new_shard"
    )
    return sharded_df.where(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, key: str, n_shards: int, folder: str) -> None:
    """Write ``df`` to a new Parquet folder, partitioned by shard. Large shards are split across tasks."""
    with_shard(df, key, n_shards).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(folder)
