"""Community detection using a parallel variant of the Louvain method.

See V. D. Blondel et al., "Fast unfolding of communities in large networks", Journal of
Statistical Mechanics (2008). The original algorithm moves one node at a time. This version moves
many per iteration, sampled by hash for reproducibility, and accepts an iteration only if it
increases modularity. It stops when no move or merge improves the result. Since that can be a poor
local optimum, several trials with different initial assignments run in the same passes over the
data, and the best is returned.

A node's volume is its weighted degree, and a community's size is the total volume of its nodes.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokewise.operators.components import connected_components
from spokewise.operators.evaluation import repartition_across_cores
from spokewise.workspace import (
    cached,
    materialise,
    release_checkpoints,
    replace_checkpoint,
)

_MEMBER_COLUMNS = ("trial", "node", "volume", "community")


@dataclass(frozen=True)
class _TrialEvaluation:
    """A trial's nodes with their best moves, and the fraction (``share``) to move next."""

    nodes: DataFrame
    modularity: int
    best_gain: int
    best_mover: int
    share: float = 0.75


def find_communities(
    edges: DataFrame, random_splits: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Return each ``node`` with its ``volume`` and assigned ``community``.

    ``edges`` holds undirected edges between distinct nodes ``a`` and ``b`` with an integer
    ``weight``. Every community is connected and labelled by its smallest node id. One trial starts
    from singleton communities, and one from each number of random groups in ``random_splits``.
    """
    trials = explode(lit(list(range(len(random_splits) + 1)))).alias("trial")
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
    graph = _aggregate_edges(directed_edges.select(trials, "*"))
    total_weight = graph.filter("trial = 0").agg(F.sum("weight")).first()[0]
    if total_weight is None:
        return _singleton_communities(graph).drop("trial")
    n_groups = get(lit([None, *random_splits]).cast("array<int>"), "trial")
    initial_label = coalesce(pmod(xxhash64("trial", "node"), n_groups), "node")
    members, scores = _optimise_modularity(
        graph,
        _singleton_communities(graph).withColumn("community", initial_label),
        total_weight,
    )
    while True:
        coarse_graph = _aggregate_edges(
            _relabel(_relabel(graph, "a", members), "b", members)
        )
        merges, merged_scores = _optimise_modularity(
            coarse_graph, _singleton_communities(coarse_graph), total_weight
        )
        merged = replace_checkpoint(members, _relabel(members, "community", merges))
        release_checkpoints(coarse_graph, merges)
        if merged_scores == scores:
            break
        members, scores = _optimise_modularity(graph, merged, total_weight)
        release_checkpoints(merged)

    best_members = merged.filter(col("trial") == max(sorted(scores), key=scores.get))
    labels = best_members.select("node", "community")
    internal_edges = (
        graph.filter("trial = 0 AND a < b")
        .join(labels.toDF("a", "community"), "a")
        .join(labels.toDF("b", "community"), ["b", "community"])
    )
    components = connected_components(best_members, internal_edges).toDF(
        "node", "community"
    )
    return best_members.select("node", "volume").join(components, "node")


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum weights per directed edge and give every node a self-loop, with weight 0 by default."""
    with_loops = edges.selectExpr(
        "trial", "a", "stack(2, b, weight, a, 0L) AS (b, weight)"
    )
    return materialise(
        with_loops.groupBy("trial", "a", "b").agg(F.sum("weight").alias("weight"))
    )


def _singleton_communities(graph: DataFrame) -> DataFrame:
    volumes = graph.groupBy("trial", "a").agg(F.sum("weight").alias("volume"))
    return volumes.selectExpr("trial", "a AS node", "volume", "a AS community")


def _relabel(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its community label."""
    labels = members.select("trial", "node", "community").toDF(
        "trial", column, "_community"
    )
    joined = df.join(labels, ["trial", column])
    return joined.withColumn(column, col("_community")).select(*df.columns)


def _optimise_modularity(
    graph: DataFrame, members: DataFrame, total_weight: int
) -> tuple[DataFrame, dict[int, int]]:
    """Move nodes until convergence, and return the assignments and each trial's modularity.

    Moves that improve modularity individually can reduce it when combined. In that case the
    iteration is retried with half as many nodes, down to the single best move, which always
    improves it.
    """
    with cached(repartition_across_cores(graph, "a")) as partitioned_graph:
        checkpoints = [_find_best_moves(partitioned_graph, members, total_weight)]
        best = _evaluate_trials(checkpoints[-1])
        for attempt in count():
            moved = [
                _apply_moves(state, attempt)
                for state in best.values()
                if state.best_gain > 0
            ]
            if not moved:
                break
            checkpoints.append(
                _find_best_moves(partitioned_graph, _union_trials(moved), total_weight)
            )
            for trial, new in _evaluate_trials(checkpoints[-1]).items():
                old = best[trial]
                improved = new.modularity > old.modularity
                best[trial] = (
                    replace(new, share=1)
                    if improved
                    else replace(old, share=old.share / 2)
                )
    best_members = materialise(_union_trials(state.nodes for state in best.values()))
    release_checkpoints(*checkpoints)
    return best_members, {trial: state.modularity for trial, state in best.items()}


def _union_trials(trials: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, trials).select(*_MEMBER_COLUMNS)


def _evaluate_trials(nodes: DataFrame) -> dict[int, _TrialEvaluation]:
    metrics = nodes.groupBy("trial").agg(
        F.sum("modularity"), F.max(struct("gain", "node"))
    )
    return {
        trial: _TrialEvaluation(
            nodes.filter(col("trial") == trial), int(modularity), int(gain), node
        )
        for trial, modularity, (gain, node) in metrics.collect()
    }


def _apply_moves(state: _TrialEvaluation, attempt: int) -> DataFrame:
    """Move the highest-gain node and a sample of the others to their target communities.

    Two singletons that target each other would just swap labels. To prevent this, a singleton is
    sampled only if its target is larger, or the same size with a smaller label, and at twice the
    usual rate to compensate.
    """
    multiplier = expr("CASE WHEN NOT is_alone THEN 1 WHEN is_upwards THEN 2 ELSE 0 END")
    draw = pmod(xxhash64("node", "trial", lit(attempt)), lit(2**32)) / 2**32
    should_move = (draw < state.share * multiplier) | (col("node") == state.best_mover)
    community = when(should_move, col("target")).otherwise(col("community"))
    return state.nodes.select("trial", "node", "volume", community.alias("community"))


def _find_best_moves(
    graph: DataFrame, members: DataFrame, total_weight: int
) -> DataFrame:
    """Find each node's best move by scoring its current and neighbouring communities.

    Scores are modularity scaled by ``total_weight`` squared, so they are integers and their sums
    don't depend on row order. A node's self-loop identifies its current community.
    """
    size_expr = "sum(volume) OVER (PARTITION BY trial, community) AS size"
    assignments = members.selectExpr("trial", "node AS b", "community", size_expr)
    candidates = (
        graph.join(assignments, ["trial", "b"])
        .groupBy("trial", "a", "community", "size")
        .agg(
            expr("bool_or(a = b) AS is_own"),
            expr("sum(if(a = b, weight, 0)) AS loop"),
            expr("sum(if(a = b, 0, weight)) AS tie"),
        )
        .selectExpr(
            "*",
            "CAST(sum(loop + tie) OVER (PARTITION BY trial, a) AS DECIMAL(18)) AS volume",
            f"CAST({total_weight} AS DECIMAL(18)) AS total",
        )
        .selectExpr(
            "*", "tie * total - volume * if(is_own, size - volume, size) AS score"
        )
    )
    best_moves = candidates.groupBy("trial", "a", "volume", "total").agg(
        expr("max(if(is_own, struct(score, community, size, loop), NULL)) AS own"),
        expr("max(struct(score, is_own, community, size)) AS best"),
    )
    return materialise(
        best_moves.selectExpr(
            "trial",
            "a AS node",
            "CAST(volume AS BIGINT) AS volume",
            "own.community",
            "best.community AS target",
            "own.size = volume AS is_alone",
            "(best.size, own.community) > (own.size, best.community) AS is_upwards",
            "own.score + own.loop * total - volume * volume AS modularity",
            "2 * (best.score - own.score) AS gain",
        )
    )
