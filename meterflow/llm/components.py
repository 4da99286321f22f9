"""Connected components of linked documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.corpus import BROADCAST_IDS
from meterflow.llm.tasks import Batches, Columns, map_partitions
from meterflow.operators.graph import connected_components
from meterflow.sources.scratch import IterationCheckpointer, broadcast_if_small

# Maximum number of edges that a task contracts at a time.
LINKS_PER_TASK = 1_000_000


class ConnectedComponents:
    """Connected components of a graph with ``count`` edges between ``doc_id`` and ``other``.

    Each partition contracts its edges to star graphs, which distributed pointer jumping merges.
    """

    def __init__(self, links: DataFrame, count: int):
        checkpointer = IterationCheckpointer("stars")
        stars, _ = checkpointer.save(
            map_partitions(links, _contract_edges, "node bigint, component bigint")
        )
        endpoints = F.explode(F.array("node", "component"))
        symmetric_edges_with_loops = stars.withColumn("source", endpoints).withColumn(
            "target", endpoints
        )
        labels = connected_components(
            symmetric_edges_with_loops.select("source", "target")
        )
        checkpointer.discard()
        # Roots label themselves. Without them, the edge count bounds the number of nodes.
        self._labels = broadcast_if_small(
            labels.filter("node != component"), count, BROADCAST_IDS
        )

    def label(self, rows: DataFrame, node: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the smallest id reachable from ``node``, including its own."""
        joined = rows.join(self._labels.toDF(node, output_col), node, "left")
        return joined.withColumn(output_col, F.coalesce(output_col, node))


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= LINKS_PER_TASK:
            yield _union_find(buffer[:LINKS_PER_TASK])
            buffer = buffer[LINKS_PER_TASK:]
    if buffer:
        yield _union_find(buffer)


def _union_find(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique([links["doc_id"], links["other"]], return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return {"node": nodes, "component": nodes[roots]}
