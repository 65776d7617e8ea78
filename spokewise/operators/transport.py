"""Near-optimal bike rebalancing, solved as a transportation problem by column generation.

Bikes move from sources (``giver``, in surplus) to sinks (``taker``, in deficit). To avoid a cross
join, each period is solved over a few candidate moves per station. The solution gives every station
a dual price, and an omitted move can only improve the plan if its reduced cost is negative, that
is, if it costs less than the price increase along it. Spark searches a bounding-box tree for such
moves. By duality, their potential savings bound the optimality gap, so they are added until the
gap is within tolerance.
"""

import math
import sys
from collections import defaultdict
from functools import reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    conv,
    desc,
    explode,
    expr,
    floor,
    last,
    lit,
    row_number,
    sequence,
    shiftright,
    sqrt,
    when,
)

from spokewise.functions.coordinates import to_ecef, wrap_longitude
from spokewise.functions.geodesic import geodesic_km
from spokewise.operators.evaluation import (
    repartition_across_cores,
    with_columns_no_pushdown,
)
from spokewise.operators.ranking import top_per_key
from spokewise.schemas import END_POINT, START_POINT
from spokewise.workspace import materialise, release_checkpoints, replace_checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVE_KEYS = ["period", "giver", "taker"]
_CANDIDATE_COLUMNS = [*_MOVE_KEYS, "supply", "demand", "km"]
_MILLIMETRES_PER_KM = 1e6
_Z_ORDER_BITS = 20
_BITS_PER_LEVEL = 3
_NEW_MOVES_PER_STATION = 4


def plan_rebalancing_moves(
    surpluses: DataFrame, period_col: str, max_ratio: float
) -> DataFrame:
    """Plan moves that clear each period's surpluses within ``max_ratio`` of the minimum total km.

    ``surpluses`` has one row per period and ``station_id``, with its ``latitude``, ``longitude``
    and signed ``surplus``. Each period's surpluses must sum to 0. A ratio of 1 gives the optimal
    plan, to within a millimetre per bike. A task holds only one period's candidate moves.
    """
    if max_ratio < 1:
        raise ValueError("no plan is cheaper than the cheapest")
    stations = materialise(
        _rank_by_z_order(surpluses.withColumnRenamed(period_col, "period"))
    )
    levels = math.ceil(
        (stations.agg(F.max("rank")).first()[0] or 1).bit_length() / _BITS_PER_LEVEL
    )
    sink_cells = materialise(_assign_sinks_to_cells(stations, levels))
    # Split the tolerance: half ignores marginal improvements, and half covers the remaining gap.
    cost_factor = math.sqrt(max_ratio)
    candidates = materialise(
        _with_move_distance(_initial_candidate_moves(stations), stations)
    )
    converged = []
    while not converged or not candidates.isEmpty():
        plans = replace_checkpoint(candidates, _solve(candidates))
        savings = materialise(
            _find_improving_moves(plans, stations, sink_cells, levels, cost_factor)
        )
        unconverged = materialise(
            _find_unconverged_periods(plans, savings, cost_factor / max_ratio)
        )
        converged.append(
            plans.join(unconverged, "period", "left_anti").filter("bikes > 0")
        )
        expanded = plans.select(*_CANDIDATE_COLUMNS).union(
            _select_best_candidates(savings)
        )
        candidates = replace_checkpoint(
            savings, expanded.join(unconverged, "period", "left_semi")
        )
    release_checkpoints(stations, sink_cells, candidates)
    moves = reduce(DataFrame.unionByName, converged).select(*_MOVE_KEYS, "bikes", "km")
    return moves.toDF(
        period_col, "from_station_id", "to_station_id", "bikes", "distance_km"
    )


def _rank_by_z_order(surpluses: DataFrame) -> DataFrame:
    """Rank each period's sources and sinks separately along a Z-order curve.

    ``before`` is the cumulative supply or demand of the stations with a lower ``rank``.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    y, x = (
        floor((degrees + 180) / 360 * 2**_Z_ORDER_BITS)
        for degrees in (latitude, wrap_longitude(longitude))
    )
    # Parsing binary digits as base 4 inserts a zero between the bits, ready for interleaving.
    spread_y, spread_x = (conv(F.bin(cell), 4, 10).cast("long") for cell in (y, x))
    period_window = Window.partitionBy("period").orderBy(
        2 * spread_y + spread_x, "station_id"
    )
    side_window = period_window.partitionBy("period", "gives")
    imbalanced = surpluses.filter("surplus != 0").withColumn(
        "gives", col("surplus") > 0
    )
    return imbalanced.withColumns(
        {
            "rank": row_number().over(side_window) - 1,
            "facing_rank": row_number().over(period_window)
            - row_number().over(side_window),
            "before": F.abs(F.sum("surplus").over(side_window) - col("surplus")),
            "point": to_ecef(latitude, longitude),
        }
    )


def _initial_candidate_moves(stations: DataFrame) -> DataFrame:
    """Generate initial candidates from Z-order neighbours and the northwest corner rule.

    Moves between neighbours tend to be short. The northwest corner rule matches the n-th unit of
    supply to the n-th unit of demand, which guarantees a feasible plan.
    """
    running_window = Window.partitionBy("period").orderBy("before")
    source, sink = (
        last(when(side, col("station_id")), ignorenulls=True).over(running_window)
        for side in (col("gives"), ~col("gives"))
    )
    centre = col("facing_rank")
    nearby_ranks = sequence(
        centre - _NEW_MOVES_PER_STATION, centre + _NEW_MOVES_PER_STATION - 1
    )
    counterparts = stations.selectExpr(
        "period", "NOT gives AS gives", "rank", "station_id AS other"
    )
    neighbours = (
        stations.select(
            "period", "gives", "station_id", explode(nearby_ranks).alias("rank")
        )
        .join(counterparts, ["period", "gives", "rank"])
        .selectExpr(
            "period", "if(gives, station_id, other)", "if(gives, other, station_id)"
        )
    )
    return (
        stations.select("period", source, sink)
        .union(neighbours)
        .toDF(*_MOVE_KEYS)
        .distinct()
    )


def _with_move_distance(moves: DataFrame, stations: DataFrame) -> DataFrame:
    lookup = stations.select(
        "period", "station_id", "latitude", "longitude", F.abs("surplus")
    )
    joined = moves.join(
        lookup.toDF("period", "giver", *START_POINT, "supply"), _MOVE_KEYS[:2]
    ).join(lookup.toDF("period", "taker", *END_POINT, "demand"), _MOVE_KEYS[::2])
    return with_columns_no_pushdown(joined, km=geodesic_km()).drop(
        *START_POINT, *END_POINT
    )


def _assign_sinks_to_cells(stations: DataFrame, levels: int) -> DataFrame:
    """Return one row per sink and tree level, with the ``cell`` that contains the sink."""
    level = explode(sequence(lit(0), lit(levels - 1))).alias("level")
    sinks = stations.filter("NOT gives").select(
        "period", "station_id", "point", "rank", level
    )
    cell = expr(f"shiftright(rank, level * {_BITS_PER_LEVEL})")
    return sinks.withColumnRenamed("station_id", "taker").withColumn("cell", cell)


def _find_improving_moves(
    plans: DataFrame,
    stations: DataFrame,
    sink_cells: DataFrame,
    levels: int,
    cost_factor: float,
) -> DataFrame:
    """Find moves with a positive ``saving``: the price increase minus ``cost_factor`` times cost.

    Each source's search prunes boxes whose maximum price cannot outweigh their minimum distance.
    """
    source_prices, sink_prices = (
        plans.select("period", side, f"{side}_price").distinct()
        for side in ("giver", "taker")
    )
    bounds = (
        expr(f"{agg}(point.{a}) AS {agg}_{a}") for agg in ("min", "max") for a in "xyz"
    )
    cells = (
        sink_cells.join(sink_prices, ["period", "taker"])
        .groupBy("period", "level", "cell")
        .agg(
            *bounds,
            F.max("taker_price").alias("taker_price"),
            F.min("taker").alias("taker"),
        )
        .withColumn("parent", shiftright("cell", _BITS_PER_LEVEL))
    )
    gaps = (
        expr(f"greatest(min_{a} - point.{a}, point.{a} - max_{a}, 0D)") for a in "xyz"
    )
    min_km = sqrt(sum(gap * gap for gap in gaps))

    def compute_saving(cost_mm: Column) -> Column:
        return col("taker_price") - col("giver_price") - cost_factor * cost_mm

    points = stations.select("period", col("station_id").alias("giver"), "point")
    sources = source_prices.join(points, ["period", "giver"])
    frontier = repartition_across_cores(sources, "period").withColumn("cell", lit(0))
    for level in reversed(range(levels)):
        frontier = (
            frontier.select(*sources.columns, col("cell").alias("parent"))
            .join(cells.filter(col("level") == level), ["period", "parent"])
            .filter(compute_saving(min_km * _MILLIMETRES_PER_KM - 1) > 0)
        )
    moves = _with_move_distance(
        frontier.select(*_MOVE_KEYS, "giver_price", "taker_price"), stations
    )
    return moves.withColumn("saving", compute_saving(_cost_in_millimetres())).filter(
        "saving > 0"
    )


def _find_unconverged_periods(
    plans: DataFrame, savings: DataFrame, min_fraction: float
) -> DataFrame:
    """Find periods where potential savings could cut cost below ``min_fraction`` of the plan's."""
    per_source = savings.groupBy("period", "giver").agg(
        -F.max(col("saving") * col("supply"))
    )
    tolerances = plans.select(
        "period", col("bikes") * _cost_in_millimetres() * (1 - min_fraction)
    )
    slack_terms = tolerances.union(per_source.drop("giver")).toDF("period", "slack")
    return (
        slack_terms.groupBy("period")
        .agg(F.sum("slack").alias("slack"))
        .filter("slack < 0")
    )


def _select_best_candidates(savings: DataFrame) -> DataFrame:
    by_saving_ratio = [
        desc(col("saving") / (_cost_in_millimetres() + 1)),
        "giver",
        "taker",
    ]
    top_per_source, top_per_sink = (
        top_per_key(
            savings, ["period", side], by_saving_ratio, _NEW_MOVES_PER_STATION, "rank"
        )
        for side in ("giver", "taker")
    )
    return top_per_source.union(top_per_sink).select(*_CANDIDATE_COLUMNS).distinct()


def _cost_in_millimetres() -> Column:
    return ceil(col("km") * _MILLIMETRES_PER_KM)


def _solve(candidates: DataFrame) -> DataFrame:
    """Solve each period over its candidates, adding the flow (``bikes``) and the dual prices."""

    def solve_period(moves: pa.Table) -> pa.Table:
        moves = moves.sort_by([("giver", "ascending"), ("taker", "ascending")])
        problem = moves.select(
            ["giver", "taker", "cost", "supply", "demand"]
        ).to_pydict()
        for name, values in _solve_min_cost_flow(*problem.values()).items():
            moves = moves.append_column(name, pa.array(values, pa.int64()))
        return moves

    with_cost = repartition_across_cores(
        candidates.withColumn("cost", _cost_in_millimetres()), "period"
    )
    schema = f"{with_cost.schema.toDDL()}, bikes BIGINT, giver_price BIGINT, taker_price BIGINT"
    return with_cost.groupBy("period").applyInArrow(solve_period, schema)


def _solve_min_cost_flow(
    sources, sinks, costs, supplies, demands
) -> dict[str, list[int]]:
    """Run successive shortest paths, stopping each search at the first sink with unmet demand."""
    supply = dict(zip(sources, supplies))
    unmet_demand = dict(zip(sinks, demands))
    if sum(supply.values()) != sum(unmet_demand.values()):
        raise ValueError("the surpluses of a period must sum to 0")
    flow, prices = [0] * len(costs), defaultdict(int)
    # The residual graph has a forward edge for every move and a reverse edge for those with flow.
    residual_graph = defaultdict(dict)
    for edge, (source_id, sink_id, cost) in enumerate(zip(sources, sinks, costs)):
        residual_graph[source_id][edge] = sink_id, cost
    for source, excess in supply.items():
        while excess:
            sink, path = _find_augmenting_path(
                source, residual_graph, prices, unmet_demand
            )
            bottleneck = min(
                excess, unmet_demand[sink], *(flow[edge] for edge in path[1::2])
            )
            excess, unmet_demand[sink] = (
                excess - bottleneck,
                unmet_demand[sink] - bottleneck,
            )
            for position, edge in enumerate(path):
                flow[edge] += -bottleneck if position % 2 else bottleneck
                residual_graph[sinks[edge]][edge] = sources[edge], -costs[edge]
                if not flow[edge]:
                    del residual_graph[sinks[edge]][edge]
    source_prices, sink_prices = (
        [prices[node] for node in side] for side in (sources, sinks)
    )
    return {"bikes": flow, "giver_price": source_prices, "taker_price": sink_prices}


def _find_augmenting_path(
    source, residual_graph, prices, unmet_demand
) -> tuple[int, list[int]]:
    """Run Dijkstra on reduced costs, updating ``prices`` in place to keep those non-negative."""
    queue = [(0, source)]
    distances = {source: 0}
    predecessors = {}
    settled = {}
    while True:
        distance, node = heappop(queue)
        if unmet_demand.get(node):
            break
        if node not in settled:
            settled[node] = base_cost = distance + prices[node]
            for edge, (target, cost) in residual_graph[node].items():
                if (tentative := base_cost + cost - prices[target]) < distances.get(
                    target, math.inf
                ):
                    distances[target], predecessors[target] = tentative, (node, edge)
                    heappush(queue, (tentative, target))
    prices.update(
        {visited: base_cost - distance for visited, base_cost in settled.items()}
    )
    sink, path = node, []
    while node != source:
        node, edge = predecessors[node]
        path.append(edge)
    return sink, path
