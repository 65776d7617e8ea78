"""Shortest paths over a network of station links, and the resulting load on each link.

All start stations are searched in parallel by iterative joins that extend routes one hop at a time
(Bellman-Ford). Each reachable station stores only its predecessor, not the full path. Rows are
partitioned by start station, so iterations need no shuffle while Spark can broadcast the links.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nullif, zeroifnull

from spokewise.operators.evaluation import repartition_across_cores
from spokewise.operators.ranking import top_per_key
from spokewise.schemas import END, PAIR, START
from spokewise.workspace import materialise, release_checkpoints, replace_checkpoint

# Sum lengths as integers so that ties do not depend on floating-point summation order.
_NANOMETRES_PER_KM = 1e12
_STEPS_PER_WRITE = 8


def shortest_routes(
    starts: DataFrame, links: DataFrame, *network_keys: str
) -> DataFrame:
    """Compute ``route_km`` and predecessor ``previous_id`` for each start and reachable station.

    ``links`` has the two station ids of each directed link and its length ``km``, which may be 0.
    ``starts`` has a start station id. To search several networks at once, both must also have the
    ``network_keys`` columns. A start that appears in a link reaches itself, with no predecessor.

    Ties in distance are broken by fewest hops, then by smallest predecessor id.
    """
    keys = [*network_keys, START]
    origin_keys = [*network_keys, "origin"]
    length = F.round(col("km") * _NANOMETRES_PER_KM).cast("long")
    edges = links.select(*network_keys, *PAIR, length).toDF(
        *origin_keys, "target", "length"
    )
    # Only newly improved routes are extended along edges. Self-loops preserve all existing routes.
    nodes = edges.selectExpr(
        *network_keys, "explode(array(origin, target)) AS origin"
    ).distinct()
    transitions = materialise(
        edges.selectExpr("*", "1 AS step", "true AS is_new").union(
            nodes.selectExpr("*", "origin", "0L", "0", "explode(array(true, false))")
        )
    )

    def relax_edges(routes: DataFrame) -> DataFrame:
        # Every route has a match. The left join only stops Spark from broadcasting the routes while
        # they are still small, which would lose their partitioning.
        grouped = routes.join(transitions, [*origin_keys, "is_new"], "left").groupBy(
            *keys, "target"
        )
        min_cost = "min(cost + length)"
        is_improved = f"NOT {min_cost} <=> min(if(step = 0, cost, NULL))"
        hop_count = f"if({is_improved}, max(links + step), min(links + step))"
        return grouped.agg(*map(expr, (min_cost, hop_count, is_improved))).toDF(
            *routes.columns
        )

    seed_exprs = f"{START} AS origin", "0L AS cost", "0 AS links", "true AS is_new"
    seeds = starts.select(*keys).distinct().selectExpr("*", *seed_exprs)
    routes = materialise(
        seeds.join(transitions, origin_keys, "left_semi").select(*seeds.columns)
    )
    while not routes.filter("is_new").isEmpty():
        routes = replace_checkpoint(routes, _run_steps(routes, relax_edges))
    candidates = (
        repartition_across_cores(routes, START)
        .join(transitions.filter("is_new"), origin_keys)
        .filter("step = 1 OR links = 0")
        .selectExpr(*keys, "target", "cost + length", "links + step", "origin")
        .toDF(*keys, END, "cost", "links", "origin")
    )
    last_links = top_per_key(
        candidates, [END, *keys], ["cost", "links", "origin"], 1, "rank"
    )
    result = last_links.select(
        *keys,
        END,
        (col("cost") / _NANOMETRES_PER_KM).alias("route_km"),
        nullif("origin", END).alias("previous_id"),
    )
    result = replace_checkpoint(routes, result)
    release_checkpoints(transitions)
    return result


def link_loads(routes: DataFrame, load_col: str, *network_keys: str) -> DataFrame:
    """For each link in use, sum ``load_col`` over all routes that traverse it.

    ``routes`` is the full output of ``shortest_routes`` plus the integer column ``load_col``. Loads
    propagate back towards the start station and are summed where routes merge. Zero loads propagate
    too, so a station that receives nothing in an iteration is final and can be skipped afterwards.
    """
    keys = [*network_keys, START]

    def propagate_loads(loads: DataFrame) -> DataFrame:
        retained = f"{END}, previous_id, total, NULL"
        propagated = "previous_id, NULL, moving, moving"
        return (
            loads.selectExpr(*keys, f"stack(2, {retained}, {propagated})")
            .toDF(*loads.columns)
            .filter(
                f"{END} != {START} AND (previous_id IS NOT NULL OR moving IS NOT NULL)"
            )
            .groupBy(*keys, END)
            .agg(F.max("previous_id"), F.sum("total"), F.sum("moving"))
            .toDF(*loads.columns)
        )

    load = zeroifnull(load_col).cast("long")
    seeds = routes.select(
        *keys, END, "previous_id", load.alias("total"), load.alias("moving")
    )
    checkpoints = [materialise(_run_steps(seeds, propagate_loads))]
    while not (pending := checkpoints[-1].filter("moving IS NOT NULL")).isEmpty():
        checkpoints.append(materialise(_run_steps(pending, propagate_loads)))
    return (
        reduce(DataFrame.union, checkpoints)
        .filter("moving IS NULL AND total != 0")
        .groupBy(col("previous_id").alias(START), END)
        .agg(F.sum("total").alias(load_col))
    )


def _run_steps(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    state = repartition_across_cores(state, START)
    for _ in range(_STEPS_PER_WRITE):
        state = step(state)
    return state
