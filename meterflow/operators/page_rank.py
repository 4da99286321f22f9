"""PageRank over weighted edges from ``source`` to ``target``, with periodic checkpointing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.scratch import IterationCheckpointer, materialize

_WALK_STEPS_PER_SAVE = 8
_LINKS_PER_SALT = 100_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with ``weight_out``, ``weight_in`` and stationary probability ``score``.

    With probability ``damping``, the random walk follows an edge chosen in proportion to its
    ``weight``. Otherwise, and always from a dangling node, it teleports to a random node. Iteration
    stops when no score changes by more than the relative ``tolerance``.
    """
    nodes, metrics = IterationCheckpointer("nodes").save(
        _compute_node_weights(edges), size=F.count("*")
    )
    if not metrics["size"]:
        return nodes.select(
            "node", "weight_out", "weight_in", F.lit(0.0).alias("score")
        )
    transitions = materialize(_build_transitions(edges, nodes, damping), "moves")
    checkpointer = IterationCheckpointer("scores", keep=2)
    scores = nodes.withColumn("score", F.lit(1.0))
    score, teleport_prob = F.col("score"), 1 - damping
    while True:
        for _ in range(_WALK_STEPS_PER_SAVE):
            scores = _update_scores(scores, transitions, teleport_prob)
        scores, score_metrics = checkpointer.save(
            scores,
            mass=F.sum(score),
            jumping=F.sum(
                score * F.when(F.col("is_dead_end"), 1).otherwise(teleport_prob)
            ),
            change=F.max(F.abs(1 - F.col("earlier") / score)),
        )
        if score_metrics["change"] <= tolerance:
            normalized = scores.select(
                "node", (score / score_metrics["mass"]).alias("score")
            )
            return nodes.select("node", "weight_out", "weight_in").join(
                normalized, "node"
            )
        # Rescale to balance outgoing and incoming teleport mass, removing the slowest-decaying error.
        scores = scores.withColumn(
            "score",
            score * (teleport_prob * metrics["size"] / score_metrics["jumping"]),
        )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    is_outgoing = F.col("end") == 0
    return (
        edges.select(
            "weight", F.posexplode(F.array("source", "target")).alias("end", "node")
        )
        .groupBy("node")
        .agg(
            F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0)).alias(
                "weight_out"
            ),
            F.sum(F.when(is_outgoing, 0).otherwise(F.col("weight"))).alias("weight_in"),
            (F.floor(F.count_if(is_outgoing) / _LINKS_PER_SALT) + 1).alias("salts"),
        )
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute transition probabilities, salting nodes with a high out-degree.

    A zero-probability self-loop per node keeps every node present across iterations.
    """
    transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "salts").alias("salt"),
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("chance"),
    )
    self_loops = nodes.selectExpr(
        "node as source",
        "0L as salt",
        "node as target",
        "0D as chance",
        "salts as own_salts",
        "weight_out = 0 as is_dead_end",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _update_scores(
    scores: DataFrame, transitions: DataFrame, teleport_prob: float
) -> DataFrame:
    """Run one iteration. Self-loops would converge slowest, so they are solved in closed form."""
    is_self_loop = F.col("source") == F.col("target")
    inflow = F.sum(
        F.when(is_self_loop, 0.0).otherwise(F.col("chance") * F.col("score"))
    )
    self_loop_prob = F.sum(F.when(is_self_loop, F.col("chance")))
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    return (
        scores.select(F.col("node").alias("source"), salt, "score")
        .join(transitions, ["source", "salt"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            ((teleport_prob + inflow) / (1 - self_loop_prob)).alias("score"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("earlier"),
            F.max("own_salts").alias("salts"),
            F.max("is_dead_end").alias("is_dead_end"),
        )
    )
