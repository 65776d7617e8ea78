"""Single-machine reference implementations of the graph algorithms, for small inputs."""

import numpy as np


def to_adjacency_matrix(
    edges, fill_value: float = 0.0
) -> tuple[dict[int, int], np.ndarray]:
    """Build a node-to-index mapping and an adjacency matrix from (src, dst, weight) edges."""
    node_index = {
        node: i
        for i, node in enumerate(sorted({n for edge in edges for n in edge[:2]}))
    }
    matrix = np.full((len(node_index), len(node_index)), fill_value)
    for src, dst, weight in edges:
        matrix[node_index[src], node_index[dst]] = weight
    return node_index, matrix


def shortest_paths(distances: np.ndarray) -> np.ndarray:
    """Run Floyd-Warshall. The diagonal holds the length of the shortest cycle through each node."""
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, via, None] + distances[via])
    return distances


def modularity_terms(weights: np.ndarray) -> np.ndarray:
    """Return each node pair's contribution to modularity when both are in the same community."""
    normalised = weights / weights.sum()
    return normalised - np.outer(normalised.sum(axis=1), normalised.sum(axis=1))


def greedy_modularity(weights: np.ndarray) -> float:
    """Return the modularity after greedily merging from singletons until no merge improves it."""
    terms = modularity_terms(weights)
    modularity = np.trace(terms)
    np.fill_diagonal(terms, -np.inf)
    while terms.max() > 0:
        target, source = np.unravel_index(terms.argmax(), terms.shape)
        modularity += 2 * terms[target, source]
        terms[target] += terms[source]
        terms[:, target] += terms[:, source]
        terms[source] = terms[:, source] = -np.inf
    return modularity
