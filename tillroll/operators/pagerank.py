"""Weighted PageRank on an undirected graph, with a guaranteed relative error bound.

The unnormalised scores y solve y = 1 + d * P'y, where P is the transition matrix. On an undirected graph
the eigenvalues of P are real, so Chebyshev acceleration applies (Golub and Varga, 1961): at d = 0.85 the
error shrinks by a factor of 0.56 per iteration instead of 0.85.
"""

import math
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.operators import skew
from tillroll.operators.joins import lookup_join
from tillroll.operators.rows import union_all
from tillroll.storage.scratch import materialize, temporary_copies

# Small graphs use fewer partitions, but at least two: Spark would reshuffle a single partition for each join.
_LINKS_PER_TASK = 50_000

_NODE_ATTRIBUTES = ("degree", "groups", "node_slices")


class _Graph:
    """Caches the memberships twice, partitioned and sorted by node and by group, so iterations shuffle only sums.

    The links of a skewed node or group are salted into slices, and its flow is replicated to every slice. The caches
    are backed by a materialized copy, from which Spark recomputes partitions after an executor loss.
    """

    def __init__(self, memberships: DataFrame):
        num_slices = ceil(count("*") / skew.HEAVY_FROM_ROWS)
        groups = memberships.groupBy("group").agg(
            count("*").alias("size"), num_slices.alias("group_slices")
        )
        indexed = groups.where(col("size") > 1).withColumn(
            "number", monotonically_increasing_id()
        )
        nodes = memberships.groupBy("member").agg(num_slices.alias("node_slices"))
        links = lookup_join(
            memberships.join(materialize(indexed, "groups"), "group"), nodes, ["member"]
        ).drop("group")
        self._links = materialize(
            links.withColumnsRenamed({"member": "node", "number": "group"}), "links"
        )
        tasks = min(
            skew.shuffle_partitions(links.sparkSession),
            2 + self._links.count() // _LINKS_PER_TASK,
        )
        self._leaving = {
            "node": self._cached("node", "group", tasks),
            "group": self._cached("group", "node", tasks),
        }

    def _cached(self, source: str, target: str, num_partitions: int) -> DataFrame:
        salt = pmod(xxhash64(target), f"{source}_slices").alias("slice")
        salted = self._links.select(source, salt, target, f"{target}_slices")
        cached = (
            salted.repartition(num_partitions, source, "slice")
            .sortWithinPartitions(source, "slice")
            .persist()
        )
        cached.count()  # Spark uses a cache's partitioning only after the cache is populated.
        return cached

    def degrees(self) -> DataFrame:
        """Return each non-isolated ``node`` with its weighted ``degree`` and its number of ``groups``."""
        return self._links.groupBy("node", "node_slices").agg(
            F.sum(col("size") - 1).alias("degree"), count("*").alias("groups")
        )

    def spread(self, flows: DataFrame) -> DataFrame:
        """Sum ``flow`` per group and propagate the total to each member ``node``, one row per membership."""
        inflows = self._follow(flows, "node")
        return self._follow(
            inflows.groupBy("group", "group_slices").agg(F.sum("flow").alias("flow")),
            "group",
        )

    def _follow(self, flows: DataFrame, source: str) -> DataFrame:
        replicated = flows.withColumn(
            "slice", explode(sequence(lit(0), col(f"{source}_slices") - 1))
        )
        return self._leaving[source].join(replicated.hint("merge"), [source, "slice"])

    def close(self) -> None:
        for links in self._leaving.values():
            links.unpersist()


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the unnormalised ``score`` of each ``node``. Isolated nodes, which would score 1, are omitted.

    ``memberships`` must hold distinct, materialized (``group``, ``member``) rows. The edge weight between two members
    is the number of groups they share. Edges are never enumerated: scores propagate from members to groups and back.
    """
    with temporary_copies() as materialize_result, closing(
        _Graph(memberships)
    ) as graph:
        degrees = materialize(graph.degrees(), "degrees")
        num_nodes, mean_degree = degrees.agg(count("*"), avg("degree")).first()
        # The initial scores increase with degree and already have the correct sum, which every iteration preserves.
        initial_score = 1 + damping / (1 - damping) * col("degree") / lit(mean_degree)
        scores = degrees.withColumns({"score": initial_score, "earlier": initial_score})
        weights, error = _chebyshev_weights(damping), 1.0 if num_nodes else 0.0
        while error > tolerance:
            for _ in range(_estimate_iterations(tolerance / error, damping)):
                scores = materialize(
                    _run_iteration(scores, graph, damping, next(weights)), "scores"
                )
            error = _compute_error_bound(scores, num_nodes, damping)
        return materialize_result(
            scores.select("node", col("earlier").alias("score")), "ranks"
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _estimate_iterations(reduction_factor: float, damping: float) -> int:
    return math.ceil(
        math.log(reduction_factor, damping / (1 + math.sqrt(1 - damping**2)))
    )


def _run_iteration(
    scores: DataFrame, graph: _Graph, damping: float, weight: float
) -> DataFrame:
    """Update ``score``, storing the previous score in ``earlier`` and that score's residual in ``residual``."""
    score = col("score")
    previous_score = col("earlier")
    state_cols = (*_NODE_ATTRIBUTES, "score", "earlier")
    outflow = score / col("degree")
    inflows = graph.spread(
        scores.select("node", "node_slices", outflow.alias("flow"))
    ).select("node", "flow")
    by_node = union_all([inflows, scores.select("node", *state_cols)]).groupBy("node")
    aggregated = by_node.agg(
        F.sum("flow").alias("flow"), *(F.max(name).alias(name) for name in state_cols)
    )
    propagated_score = 1 + damping * (col("flow") - col("groups") * outflow)
    return aggregated.select(
        "node",
        *_NODE_ATTRIBUTES,
        (previous_score + weight * (propagated_score - previous_score)).alias("score"),
        score.alias("earlier"),
        F.abs(propagated_score - score).alias("residual"),
    )


def _compute_error_bound(scores: DataFrame, num_nodes: int, damping: float) -> float:
    """Return an upper bound on the relative error of every ``earlier`` score.

    A score is a sum over the walks that end at its node, and a walk accumulates the relative residual of each node it
    visits. The total weight of walks longer than ``horizon`` is below any single score, which bounds the visit count.
    """
    max_residual = scores.agg(
        F.max(col("residual") / greatest("earlier", lit(1)))
    ).first()[0]
    horizon = math.ceil(math.log((1 - damping) / num_nodes, damping))
    return max_residual * (horizon + 1 / (1 - damping))
