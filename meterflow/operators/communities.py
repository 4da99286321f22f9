"""Louvain-style community detection by modularity optimization."""

import itertools
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import select_and_rename
from meterflow.sources.scratch import IterationCheckpointer, materialize


@dataclass(frozen=True)
class _MoveEvaluation:
    """Community assignments with each node's best move in the ``wanted`` and ``gain`` columns."""

    nodes: DataFrame
    modularity: float
    open_gain: float
    best_node: Any


def detect_communities(
    edges: DataFrame, initial_assignments: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Optimize modularity, starting from the ``group`` of each ``node`` in ``initial_assignments``.

    Edges have a ``weight`` and must be listed in both directions. Alternates between moving nodes
    and merging communities until no single move or merge gains more than ``tolerance``.
    """
    assignments, _ = _move_nodes(edges, initial_assignments, tolerance)
    while True:
        community_edges = materialize(
            edges.join(
                select_and_rename(assignments, node="source", group="from"), "source"
            )
            .join(select_and_rename(assignments, node="target", group="to"), "target")
            .groupBy(F.col("from").alias("source"), F.col("to").alias("target"))
            .agg(F.sum("weight").alias("weight")),
            "group-links",
        )
        singletons = assignments.select(
            F.col("group").alias("node"), "group"
        ).distinct()
        merged, has_changed = _move_nodes(community_edges, singletons, tolerance)
        if not has_changed:
            return assignments
        reassigned = assignments.join(
            select_and_rename(merged, node="group", group="merged"), "group"
        )
        reassigned = select_and_rename(reassigned, node="node", merged="group")
        assignments, _ = _move_nodes(edges, reassigned, tolerance)


def _move_nodes(
    edges: DataFrame, assignments: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move nodes between communities until the total remaining gain is at most ``tolerance``.

    Simultaneous moves can conflict, so a step is accepted only if it increases modularity.
    Otherwise it is retried with fewer nodes, down to the single best move, which always improves it.
    """
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, metrics = IterationCheckpointer("degrees").save(
        degrees.join(assignments, "node"), volume=F.sum("degree")
    )
    if not metrics["volume"]:
        return assignments, False
    initial = current = _evaluate_moves(edges, nodes, metrics["volume"])
    move_fraction = 0.75
    for attempt in itertools.count():
        if current.open_gain <= tolerance:
            break
        is_sampled = F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(2**20)) < int(
            move_fraction * 2**20
        )
        should_move = (F.col("gain") > 0) & (
            is_sampled | (F.col("node") == current.best_node)
        )
        reassigned = current.nodes.withColumn(
            "group", F.when(should_move, F.col("wanted")).otherwise(F.col("group"))
        )
        candidate = _evaluate_moves(
            edges, reassigned.select("node", "degree", "group"), metrics["volume"]
        )
        if candidate.modularity > current.modularity:
            current = candidate
            move_fraction = min(2 * move_fraction, 0.75)
        else:
            move_fraction /= 4
    return current.nodes.select("node", "group"), current is not initial


def _evaluate_moves(edges: DataFrame, nodes: DataFrame, volume: int) -> _MoveEvaluation:
    """Compare each node's edge weight to adjacent communities with that expected from the degrees.

    ``volume`` is the sum of all degrees. The modularity excludes self-loops, which contribute the
    same amount to every assignment.
    """
    degree = F.col("degree")
    is_own_community = F.col("group") == F.col("other")
    community_volumes = nodes.groupBy(F.col("group").alias("other")).agg(
        F.sum(degree).alias("volume")
    )

    def modularity_term(community_volume: Column) -> Column:
        return (F.col("tie") - degree / volume * community_volume) / volume

    insertion_gain = 2 * modularity_term(
        F.col("volume") - F.when(is_own_community, degree).otherwise(0)
    )
    best_move = F.max(F.struct(insertion_gain.alias("pull"), "other"))
    # A zero-weight self-loop ensures each node's own community is among its candidates.
    self_loops = nodes.selectExpr("node as source", "node as target", "0L as weight")
    scored_nodes, metrics = IterationCheckpointer("grouping").save(
        edges.filter(F.col("source") != F.col("target"))
        .unionByName(self_loops)
        .join(select_and_rename(nodes, node="target", group="other"), "target")
        .groupBy(F.col("source").alias("node"), "other")
        .agg(F.sum("weight").alias("tie"))
        .join(community_volumes, "other")
        .join(nodes, "node")
        .groupBy("node", "degree", "group")
        .agg(
            best_move["other"].alias("wanted"),
            (best_move["pull"] - F.max(F.when(is_own_community, insertion_gain))).alias(
                "gain"
            ),
            F.max(F.when(is_own_community, modularity_term(F.col("volume")))).alias(
                "contribution"
            ),
        ),
        modularity=F.sum("contribution"),
        open_gain=F.sum("gain"),
        best_node=F.max_by("node", F.struct("gain", "node")),
    )
    return _MoveEvaluation(scored_nodes, **metrics)
