"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is written to shared storage, which truncates lineage and limits the cost of a lost
executor to one iteration. Only a few totals per iteration are collected to the driver. Neighbourhoods
are always reduced by partial aggregation and never collected, and edges are materialized first so
that Spark can estimate join sizes and split skewed joins.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.common import salted_join
from roadflow.scratch import checkpoint, materialize

# A new path must improve on a known one by more than the floating-point error from summation order.
_TOLERANCE_FACTOR = 1 + 1e-12
_MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_FRONTIERS = 32


def shortest_paths(
    initial_paths: DataFrame,
    edges: DataFrame,
    limit: float | None = None,
    patience: int = 32,
) -> DataFrame:
    """Find the shortest path from each ``origin`` to every ``node`` reachable within a cost of ``limit``.

    ``initial_paths`` and the result have ``origin``, ``node``, ``cost`` and ``previous``. ``edges`` has
    ``source``, ``target`` and a non-negative ``weight``. Each iteration extends the paths improved in
    the previous one by one edge. A search that exceeds ``patience`` iterations is following long chains,
    so every later iteration also adds shortcut edges of twice the length along them (path doubling).

    Each iteration checkpoints only its frontier and re-aggregates only the known paths to the nodes
    it reaches. Stored frontiers are compacted once there are ``_MAX_FRONTIERS`` of them.
    """
    keys = ["origin", "node"]

    def select_shortest(*path_dfs: DataFrame) -> DataFrame:
        best_path_sql = f"min(struct(if(improved, cost * {_TOLERANCE_FACTOR}D, cost) AS bid, improved, cost, previous)) AS path"
        paths = (
            reduce(lambda a, b: a.union(b), path_dfs)
            .groupBy(*keys)
            .agg(F.expr(best_path_sql))
        )
        return paths.select(*keys, "path.cost", "path.improved", "path.previous")

    edges = shortcuts = materialize(
        edges.selectExpr("source", "target", "weight", "source AS last_node")
    )
    candidates = initial_paths.selectExpr(*keys, "cost", "true AS improved", "previous")
    known_paths = []
    key_bytes = F.expr(
        "coalesce(sum(octet_length(to_json(struct(origin, node)))), 0) AS bytes"
    )
    for iteration in count(1):
        candidates, metrics = checkpoint(select_shortest(candidates), key_bytes)
        if known_paths:
            reached = candidates.select(*keys)
            reached = (
                F.broadcast(reached)
                if metrics["bytes"] <= _MAX_BROADCAST_BYTES
                else reached
            )
            prior_paths = reduce(lambda a, b: a.union(b), known_paths).join(
                reached, keys, "semi"
            )
            candidates, metrics = checkpoint(
                select_shortest(candidates, prior_paths).filter("improved"), key_bytes
            )
        known_paths.append(candidates.withColumn("improved", F.lit(False)))
        if not metrics["bytes"]:
            return select_shortest(*known_paths).drop("improved")
        if len(known_paths) >= _MAX_FRONTIERS:
            known_paths = [materialize(select_shortest(*known_paths))]
        if iteration > patience and not shortcuts.isEmpty():
            shortcuts = materialize(_build_two_hop_edges(shortcuts))
            edges = edges.union(shortcuts)
        frontier = (
            F.broadcast(candidates)
            if 2 * metrics["bytes"] <= _MAX_BROADCAST_BYTES
            else candidates
        )
        candidates = frontier.join(edges, F.expr("node = source")).selectExpr(
            "origin",
            "target AS node",
            "cost + weight AS cost",
            "true AS improved",
            "last_node AS previous",
        )
        if limit is not None:
            candidates = candidates.filter(F.col("cost") <= limit)


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    """Combine consecutive edges into shortcuts, using only nodes with out-degree <= 2 to limit fan-out."""
    chain_nodes = edges.groupBy("source").count().filter("count <= 2")
    chain_edges = edges.join(chain_nodes, "source", "semi")
    return (
        chain_edges.alias("a")
        .join(
            chain_edges.alias("b"),
            F.expr("a.target = b.source AND b.target <> a.source"),
        )
        .selectExpr(
            "a.source", "b.target", "a.weight + b.weight AS weight", "b.last_node"
        )
    )


def component_roots(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map each non-root ``node`` to the minimum node (``root``) of its connected component.

    ``edges`` has ``source``, ``target`` and the ``group_keys`` columns; each group is a separate
    graph. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which flatten even long chains in a few iterations.
    """
    keys = [*group_keys, "node"]
    pointers = materialize(
        edges.selectExpr(
            *group_keys,
            "greatest(source, target) AS node",
            "least(source, target) AS other",
        )
    )
    while True:
        # Large-star: redirect each node's incoming pointers to its minimum neighbour.
        parents = pointers.groupBy(*keys).agg(F.min("other").alias("parent"))
        large_star = pointers.join(
            parents.withColumnRenamed("node", "other"), [*group_keys, "other"], "left"
        ).selectExpr(
            *keys, "coalesce(parent, other) AS other", "parent IS NOT NULL AS moved"
        )
        # Small-star: point each node and its targets at the minimum of those targets.
        min_neighbours = large_star.groupBy(*keys).agg(F.min("other").alias("least"))
        small_star = (
            large_star.join(min_neighbours, keys)
            .groupBy(
                *group_keys,
                F.expr("if(other = least, node, other) AS node"),
                F.expr("least AS other"),
            )
            .agg(F.expr("bool_or(moved OR other <> least) AS moved"))
        )
        # A checkpoint would retain its size estimate, which self-joins square on every iteration.
        pointers = materialize(small_star)
        if pointers.filter("moved").isEmpty():
            return pointers.selectExpr(*keys, "other AS root")
        pointers = pointers.drop("moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, passes: int
) -> DataFrame:
    """Compute a ``score`` for each ``node`` with ``passes`` iterations of personalized PageRank.

    ``nodes`` has ``node`` and a non-negative ``weight``; all zeros means uniform weights.
    ``edges`` has distinct ``source`` and ``target`` pairs of those nodes. Rank not propagated along
    an edge is redistributed to all nodes in proportion to their weight.
    """
    source_shares = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(salted_join(edges, source_shares, "source"))
    state, metrics = checkpoint(
        nodes.select("node", "weight"),
        F.expr("sum(weight) AS weight"),
        F.expr("count(*) AS nodes"),
    )
    weight = (
        F.col("weight") / metrics["weight"]
        if metrics["weight"]
        else F.lit(1 / max(metrics["nodes"], 1))
    )
    scores = state.select("node", weight.alias("weight"), weight.alias("score"))
    for _ in range(passes):
        contributions = scores.join(weighted_edges, F.expr("node = source")).selectExpr(
            "target", "0D", "score * share"
        )
        state, metrics = checkpoint(
            scores.selectExpr("node", "weight", "0D AS received")
            .union(contributions)
            .groupBy("node")
            .agg(F.expr("sum(weight) AS weight"), F.expr("sum(received) AS received")),
            F.expr("1 - coalesce(sum(received), 0) AS rest"),
        )
        scores = state.selectExpr(
            "node", "weight", f"received + weight * {metrics['rest']}D AS score"
        )
    return scores.select("node", "score")


def harmonic_fill(
    known_values: DataFrame, edges: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Interpolate the ``value`` of each unknown ``node`` connected to a known one as its neighbours' mean.

    ``known_values`` has ``node`` and ``value``; ``edges`` has each ``source`` and ``target`` in both
    directions. The linear system is solved by the conjugate gradient method, which needs about n
    iterations for a chain of n unknown nodes, where repeated averaging would need n squared. The
    Chronopoulos and Gear (1989) variant needs only one global reduction per iteration. It stops when
    no node differs from its neighbours' mean by more than ``tolerance`` times the largest value.
    """
    edges_from_unknown = materialize(
        edges.join(known_values.selectExpr("node AS source"), "source", "anti").join(
            known_values.selectExpr("node AS target", "value AS fixed"),
            "target",
            "left",
        )
    )
    interior_edges = edges_from_unknown.filter("fixed IS NULL").select(
        "source", "target"
    )
    state = (
        edges_from_unknown.groupBy(F.col("source").alias("node"))
        .agg(
            F.expr("count(*) AS degree"),
            F.expr("coalesce(sum(fixed), 0) AS residual"),
            F.expr("count(fixed) > 0 AS reached"),
        )
        .selectExpr("*", "0D AS value", "0D AS direction", "0D AS effect")
    )
    # ``response`` is the system matrix times the preconditioned residual, and ``effect`` is the matrix
    # times the search ``direction``. ``reached`` is propagated to exclude nodes with no path to a known one.
    previous_norm, alpha = math.inf, 1.0
    while True:
        messages = state.join(interior_edges, F.expr("node = source")).selectExpr(
            "target AS node", "residual / degree AS inflow", "reached AS touched"
        )
        state_aggs = [F.expr(f"max({name}) AS {name}") for name in state.columns[1:]]
        state, metrics = checkpoint(
            state.unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *state_aggs,
                F.expr("max(residual) - coalesce(sum(inflow), 0) AS response"),
                F.expr("count_if(touched) > 0 AS touched"),
            ),
            F.expr("coalesce(sum(residual * residual / degree), 0) AS norm"),
            F.expr("sum(response * residual / degree) AS curvature"),
            F.expr(
                f"max(abs(residual) / degree) > {tolerance}D * max(abs(value)) AS unsettled"
            ),
            F.expr("count_if(touched AND NOT reached) AS spreading"),
        )
        if not metrics["unsettled"] and not metrics["spreading"]:
            # Clamp the approximation to the range of the known values, which bounds the exact solution.
            lower_bound, upper_bound = map(
                F.lit, edges_from_unknown.agg(F.min("fixed"), F.max("fixed")).first()
            )
            value = F.least(F.greatest("value", lower_bound), upper_bound)
            return state.filter("reached").select("node", value.alias("value"))

        if metrics["unsettled"]:
            beta = metrics["norm"] / previous_norm
            alpha = metrics["norm"] / (
                metrics["curvature"] - beta * metrics["norm"] / alpha
            )
            previous_norm = metrics["norm"]
        else:
            beta = alpha = 0.0
        state = state.selectExpr(
            "node",
            "degree",
            f"residual - {alpha}D * (response + {beta}D * effect) AS residual",
            "reached OR touched AS reached",
            f"value + {alpha}D * (residual / degree + {beta}D * direction) AS value",
            f"residual / degree + {beta}D * direction AS direction",
            f"response + {beta}D * effect AS effect",
        )
