"""Pairwise co-occurrence counts, computed in tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillroll.operators.joins import lookup_join

TILE_SIZE = 128


def count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count ``shared`` groups per member pair (``low`` < ``high``), given distinct (``group``, ``member``) rows.

    Each group is hash-partitioned into tiles of about ``TILE_SIZE`` members. Tile pairs are processed in separate
    tasks, so no task holds an entire large group. The cost is still quadratic in group size, so callers
    should filter out very large groups first and count them separately.
    """
    large_groups = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .where(col("size") > TILE_SIZE)
    )
    tile_count = coalesce(ceil(col("size") / TILE_SIZE), lit(1))
    with_tile = lookup_join(memberships, large_groups, ["group"]).withColumns(
        {"last_tile": tile_count - 1, "tile": pmod(xxhash64("member"), tile_count)}
    )
    tiles = with_tile.groupBy("group", "tile", "last_tile").agg(
        collect_list("member").alias("members")
    )

    replicated_tiles = tiles.where(col("tile") < col("last_tile")).select(
        "group",
        explode(sequence(col("tile") + 1, "last_tile")).alias("tile"),
        col("members").alias("visitors"),
    )
    cross_tile_pairs = (
        replicated_tiles.join(tiles.where(col("tile") > 0), ["group", "tile"])
        .select(explode("visitors").alias("one"), "members")
        .select("one", explode("members").alias("other"))
    )
    return _count_pairs(_explode_member_pairs(tiles).union(cross_tile_pairs))


def count_small_group_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count co-occurrences without tiling. The caller must bound the group size."""
    return _count_pairs(
        _explode_member_pairs(
            memberships.groupBy("group").agg(collect_list("member").alias("members"))
        )
    )


def _explode_member_pairs(member_lists: DataFrame) -> DataFrame:
    exploded = member_lists.select(
        posexplode("members").alias("place", "one"), "members"
    )
    return exploded.select(
        "one", explode(F.slice("members", 1, col("place"))).alias("other")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    by_pair = pairs.groupBy(
        least("one", "other").alias("low"), greatest("one", "other").alias("high")
    )
    return by_pair.agg(count("*").alias("shared"))
