"""Streaming deduplication by key, with no limit on how late duplicates can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from tillroll.operators.skew import shuffle_partitions


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. The state store holds only keys.

    Streaming deduplication shuffles all duplicates of a key to one task. To limit skew, rows are first deduplicated
    by key and a random salt, so that task receives at most one duplicate per salt value.
    """
    salt = floor(rand() * shuffle_partitions(stream.sparkSession))
    return (
        stream.withColumn("_lane", salt)
        .dropDuplicates([key, "_lane"])
        .drop("_lane")
        .dropDuplicates([key])
    )
