"""Weighted PageRank."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, zeroifnull

from spokewise.operators.ranking import grand_total
from spokewise.workspace import materialise, replace_checkpoint

_STEPS_PER_CYCLE = 10


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has one row per (``source``, ``target``) pair, with a positive ``weight`` and no
    self-loops. With probability ``damping`` the random walk follows an edge chosen by weight.
    Otherwise, and always from a dangling node, it teleports to a random node. The total (L1) error
    of the scores is about ``tolerance``.

    Each iteration is one join and one aggregation. Teleportation is uniform, so dangling nodes
    only scale the result; their contribution is omitted and the scores are normalised at the end.
    Reduced rank extrapolation (A. Sidi, Computers & Mathematics with Applications 56, 2008) is
    applied every few iterations, which saves most of the iterations on a graph of loosely connected
    clusters. If it stops helping, this falls back to power iteration, which always converges.
    """
    transitions = materialise(_transition_probabilities(edges))
    scores = (
        transitions.select(col("target").alias("node"))
        .distinct()
        .withColumn("s0", lit(1.0))
    )
    checkpoint, expected_residual = None, math.inf
    while True:
        for _ in range(_STEPS_PER_CYCLE):
            scores = _with_next_iteration(scores, transitions, damping)
        scores = checkpoint = replace_checkpoint(checkpoint, scores)
        residual, gram = _compute_residuals(scores)
        latest = scores.select("node", scores.columns[-1]).toDF("node", "s0")
        if residual * damping / (1 - damping) <= tolerance:
            return latest.select(
                "node", (col("s0") / grand_total(latest, "s0")).alias("score")
            )
        if residual < expected_residual:
            terms = zip(_extrapolation_weights(gram), scores.columns[2:])
            scores = scores.select(
                "node", sum(w * scores[name] for w, name in terms).alias("s0")
            )
            expected_residual = residual * damping
        else:
            scores, expected_residual = latest, 0.0


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return each edge's probability (``chance``), plus a zero-probability self-loop per node."""
    with_loops = edges.selectExpr(
        "stack(3, source, target, double(weight), source, source, 0D, target, target, 0D)"
    ).toDF("source", "target", "weight")
    prob = try_divide("weight", F.sum("weight").over(Window.partitionBy("source")))
    return with_loops.distinct().select(
        "source", "target", zeroifnull(prob).alias("chance")
    )


def _with_next_iteration(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Add the next iteration's score column. Earlier columns are preserved via the self-loops."""
    score_cols = scores.columns[1:]
    history = (
        expr(f"max(if(source = target, {name}, NULL)) AS {name}") for name in score_cols
    )
    next_score = 1 - damping + damping * F.sum(col("chance") * col(score_cols[-1]))
    return (
        transitions.join(scores.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(*history, next_score.alias(f"s{len(score_cols)}"))
    )


def _compute_residuals(scores: DataFrame) -> tuple[float, np.ndarray]:
    """Return the last iteration's relative L1 residual and the Gram matrix of all score deltas."""
    score_cols = scores.columns[1:]
    deltas = [
        f"({after} - {before})" for before, after in zip(score_cols, score_cols[1:])
    ]
    dot_products = (f"sum({a} * {b})" for a in deltas for b in deltas)
    residual, *gram_entries = scores.selectExpr(
        f"coalesce(sum(abs({deltas[-1]})) / sum(abs({score_cols[-1]})), 0)",
        *dot_products,
    ).first()
    return residual, np.reshape(gram_entries, (len(deltas), len(deltas)))


def _extrapolation_weights(gram: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimise the norm of the combined score deltas."""
    size = len(gram)
    weights = np.linalg.solve(
        gram / np.trace(gram) + 1e-15 * np.eye(size), np.ones(size)
    )
    return (weights / weights.sum()).tolist()
