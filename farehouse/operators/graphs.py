"""Graph algorithms implemented as iterative joins and aggregations.

Nodes and edges stay distributed and adjacency lists are never collected, so partial aggregation
handles a high-degree node like any other hot key. Each iteration ends with a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from farehouse.runtime import broadcast_if_small, materialize, materialize_and_measure

_STEPS_PER_CYCLE = 8
_MAX_CYCLES = 200


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over distinct edges (``source``, ``target``, positive integer ``price``).

    For each pair of distinct nodes connected by a path, returns the minimum ``price``, the fewest
    ``legs`` at that price, and the ``fewest_legs`` at any price. Iteration k extends only the paths
    improved in iteration k - 1, so the first iteration to reach a price does so with the fewest legs.
    """
    direct_paths = edges.filter("source != target").select("source", "target", "price")
    paths = materialize(
        direct_paths.selectExpr(
            "*", "1 AS legs", "1 AS fewest_legs", "true AS improved"
        )
    )
    next_hops = broadcast_if_small(
        paths.selectExpr("source AS target", "target AS next", "price AS next_price")
    )
    min_aggs = [
        F.min(name).alias(name)
        for name in ("price", "legs", "fewest_legs", "new_price", "new_legs")
    ]
    is_improved = coalesce(col("new_price") < col("price"), isnull("price"))
    best_path_cols = [
        least("price", "new_price").alias("price"),
        when(is_improved, col("new_legs")).otherwise(col("legs")).alias("legs"),
        coalesce("fewest_legs", "new_legs").alias("fewest_legs"),
        is_improved.alias("improved"),
    ]
    while True:
        extended_paths = (
            paths.filter("improved")
            .join(next_hops, "target")
            .filter("source != next")
            .selectExpr(
                "source",
                "next AS target",
                "price + next_price AS new_price",
                "legs + 1 AS new_legs",
            )
        )
        candidates = paths.unionByName(extended_paths, allowMissingColumns=True)
        paths, metrics = materialize_and_measure(
            candidates.groupBy("source", "target")
            .agg(*min_aggs)
            .select("source", "target", *best_path_cols),
            improved=count_if("improved"),
        )
        if not metrics["improved"]:
            return paths.drop("improved")


def connected_components(edges: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` in the edges (``source``, ``target``) with the minimum node of its component.

    Edges are undirected, and each group is a separate graph. Uses the alternating star contraction
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration count
    grows with the logarithm of a component's size rather than with its diameter.
    """

    def get_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
        return links.groupBy(*group_by, col("high").alias(node_col)).agg(
            F.min("low").alias("lowest")
        )

    def is_star_forest(links: DataFrame) -> bool:
        ends = links.select(
            *group_by, posexplode(array("low", "high")).alias("is_high", "node")
        )
        degrees = ends.groupBy(*group_by, "node").agg(
            F.max("is_high").alias("is_high"), count("*").alias("links")
        )
        return degrees.filter("is_high = 1 AND links > 1").isEmpty()

    high = greatest("source", "target").alias("high")
    low = least("source", "target").alias("low")
    pairs = materialize(edges.select(*group_by, high, low).distinct())
    links = pairs.filter("high != low")
    while not is_star_forest(links):
        # Link each node's higher neighbours to its minimum neighbour (large-star), then its lower ones (small-star).
        linked = links.join(
            broadcast_if_small(get_min_neighbours(links, "low")),
            [*group_by, "low"],
            "left",
        ).select(*group_by, "high", coalesce("lowest", "low").alias("low"))
        links = materialize(
            linked.join(get_min_neighbours(linked, "high"), [*group_by, "high"])
            .select(
                *group_by,
                explode(array("high", "low")).alias("high"),
                col("lowest").alias("low"),
            )
            .filter("high != low")
            .distinct()
        )
    nodes = pairs.select(
        *group_by, explode(array("high", "low")).alias("high")
    ).withColumn("low", col("high"))
    return get_min_neighbours(nodes.unionByName(links), "node").withColumnRenamed(
        "lowest", "component"
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges (``source``, ``target``, ``weight``).

    Scores sum to 1, and dangling nodes distribute their score across all nodes. Scores are therefore
    proportional to the solution of ``rank = 1 + flow(rank)``, where ``flow`` propagates each node's
    value along its edges, scaled by ``damping``, so no step needs a global sum.

    Each cycle propagates the residual for a few steps, then weights those steps to minimise the
    remaining residual (restarted GMRES). This needs a third of the shuffles of power iteration.
    Converges when no node's residual exceeds ``tolerance`` relative to its rank. ``edges`` is read several times.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(0.0).alias("stays"),
    )
    # Self-loops carry each node's previous values through a step, which avoids a self-join.
    links = broadcast_if_small(
        transitions.union(nodes.select("node", "node", lit(0.0), lit(1.0)))
    )

    flows = [f"flow_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    gram_expr = array(
        *(
            expr(f"zeroifnull(sum({a} * {b} / greatest(rank, 1)))")
            for a in flows
            for b in flows
        )
    )
    state = nodes.select("node", lit(0.0).alias("rank"), lit(1.0).alias(flows[0]))
    for _ in range(_MAX_CYCLES):
        for step in range(_STEPS_PER_CYCLE):
            carried_cols = [
                expr(f"sum(stays * {name}) AS {name}")
                for name in ("rank", *flows[: step + 1])
            ]
            next_flow = expr(f"sum(share * {flows[step]}) AS {flows[step + 1]}")
            state = (
                state.join(links, "node")
                .groupBy(col("target").alias("node"))
                .agg(*carried_cols, next_flow)
            )
        state, metrics = materialize_and_measure(state, gram=gram_expr)
        rank_weights, residual_weights = _solve_min_residual_weights(
            np.reshape(metrics["gram"], (len(flows), -1))
        )
        state = state.select(
            "node",
            (col("rank") + _weighted_sum(flows, rank_weights)).alias("rank"),
            _weighted_sum(flows, residual_weights).alias(flows[0]),
        )
        max_residual, rank_sum = state.selectExpr(
            f"max(abs({flows[0]}) / greatest(rank, 1))", "sum(rank)"
        ).first()
        if (max_residual or 0.0) <= tolerance:
            return state.select("node", (col("rank") / rank_sum).alias("score"))
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}.")


def _solve_min_residual_weights(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flow's least-squares weight in the rank update and in the remaining residual.

    Adding flow k to the ranks replaces it with flow k + 1 in the residual.
    ``gram`` is the Gram matrix (pairwise inner products) of the flows.
    """
    size = len(gram)
    diff_matrix = np.eye(size, size - 1) - np.eye(size, size - 1, k=-1)
    base_residual = np.eye(size)[-1]
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    adjustment = np.linalg.lstsq(
        normal_matrix, diff_matrix.T @ gram @ base_residual, rcond=1e-12
    )[0]
    return np.append(1 + adjustment, 0.0), base_residual - diff_matrix @ adjustment


def _weighted_sum(columns: Sequence[str], weights: np.ndarray) -> Column:
    return sum(
        col(name) * float(weight) for name, weight in zip(columns, weights, strict=True)
    )
