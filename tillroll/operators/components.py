"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes a
constant fraction of the nodes regardless of topology, so even a long chain needs only O(log n) iterations,
each on a smaller graph than the last.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from tillroll.operators.joins import lookup_join
from tillroll.storage.scratch import materialize, temporary_copies


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``low``, ``high``) edge in both directions, as ``node`` and ``neighbour``."""
    endpoints = stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    return edges.select(
        endpoints,
        *(column for column in edges.columns if column not in ("low", "high"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``low``, ``high``) edge list with an arbitrary ID for its ``component``."""
    with temporary_copies() as materialize_result:
        merge_maps = _contract_graph(edges)
        # Apply the mappings in reverse order so that the smallest tables are joined first.
        labels = merge_maps.pop()
        while merge_maps:
            labels = _relabel(merge_maps.pop(), "component", labels)
        return materialize_result(labels, "components")


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Merge nodes until no edges remain. Return one mapping from ``node`` to merge target per iteration."""
    edges = materialize(edges.select("low", "high"), "edges")
    merge_maps = []
    for iteration in count():
        merge_maps.append(
            materialize(_select_merge_targets(edges, iteration), "merges")
        )
        relabelled = _relabel(
            _relabel(edges, "low", merge_maps[-1]), "high", merge_maps[-1]
        )
        contracted = relabelled.where(col("low") != col("high")).select(
            least("low", "high").alias("low"), greatest("low", "high").alias("high")
        )
        edges = materialize(contracted.distinct(), "edges")
        if edges.isEmpty():
            return merge_maps


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("hash"), col(column).alias("id")
        )

    target = F.min(least(sort_key("node"), sort_key("neighbour")))
    return symmetrize_edges(edges).groupBy("node").agg(target["id"].alias("component"))


def _relabel(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    targets = merge_map.select(
        col("node").alias(column), col("component").alias("_target")
    )
    return (
        lookup_join(df, targets, [column])
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
