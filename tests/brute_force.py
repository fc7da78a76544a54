"""Brute-force, single-machine reference implementations of the graph algorithms, used to verify Spark's results."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def count_shared_groups(memberships):
    """Return ``{(low, high): number of shared groups}`` from (group, member) pairs."""
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    return Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for low, high in edges:
        if component_by_node[low] is not component_by_node[high]:
            merged = component_by_node[low] | component_by_node[high]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(nodes, weights, damping=0.85):
    """Return each node's stationary probability scaled by the node count, using a dense transition matrix."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (low, high), weight in weights.items():
        adjacency[node_index[low], node_index[high]] = adjacency[
            node_index[high], node_index[low]
        ] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(node_index)
    return dict(
        zip(
            node_index,
            np.linalg.matrix_power(transition, 1024).sum(axis=0),
            strict=True,
        )
    )
