"""Connected components and shortest paths, implemented as iterative joins and aggregations.

Edges have a ``source`` and a ``target``. Every iteration is checkpointed to shared storage,
which truncates lineage and allows recovery from the last checkpoint if an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import select_and_rename
from meterflow.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``.

    Edges must be listed in both directions, and every node must have a self-loop. Labels also
    propagate to the current label's node (hooking), followed by one round of pointer jumping, so
    long chains converge in few iterations.
    """
    checkpointer = IterationCheckpointer("components", keep=2)
    labels, _ = checkpointer.save(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("component")
        )
    )
    while True:
        candidate_labels = (
            edges.join(
                select_and_rename(labels, node="source", component="held"), "source"
            )
            .join(
                select_and_rename(labels, node="target", component="offered"), "target"
            )
            .withColumn("node", F.explode(F.array("source", "held")))
            .groupBy("node")
            .agg(
                F.expr("min(offered) as via"),
                F.expr("bool_or(held != offered) as is_split"),
            )
        )
        next_labels = candidate_labels.join(
            select_and_rename(labels, node="via", component="component"), "via"
        )
        labels, metrics = checkpointer.save(next_labels, split=F.count_if("is_split"))
        if not metrics["split"]:
            return labels.select("node", "component")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and its ``hops`` for each ``node`` reachable from ``sources``.

    Ties are broken by fewest hops. Edge ``cost`` must be positive. Each iteration relaxes only the
    outgoing edges of nodes that improved in the previous one.
    """
    checkpointer = IterationCheckpointer("paths", keep=2)
    distance = F.struct("cost", "hops")
    paths = sources.selectExpr("node", "0L as cost", "0 as hops", "true as is_new")
    while True:
        candidate_paths = (
            select_and_rename(
                paths.filter("is_new"), node="source", cost="so_far", hops="hops"
            )
            .join(edges, "source")
            .selectExpr("target as node", "so_far + cost as cost", "hops + 1 as hops")
        )
        best_paths = (
            paths.withColumn("earlier", distance)
            .unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min(distance).alias("best"), F.min("earlier").alias("earlier"))
            .select(
                "node",
                "best.*",
                (~F.col("best").eqNullSafe(F.col("earlier"))).alias("is_new"),
            )
        )
        paths, metrics = checkpointer.save(best_paths, improved=F.count_if("is_new"))
        if not metrics["improved"]:
            return paths.drop("is_new")
