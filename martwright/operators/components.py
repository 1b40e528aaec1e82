"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and no iteration increases the edge count. Between
iterations each task also applies path compression to its local edges, which saves most of the iterations.
Once the remaining edges fit in a single chunk, a final path compression completes the result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martwright.locations import OwnedLocation, new_scratch_folder
from martwright.operators.joins import lookup_join


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = 500_000,
    scratch: OwnedLocation | None = None,
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    `edges` has two columns of the same type; direction, duplicates, self-loops and edges with a null are ignored.
    A task holds about `edges_per_chunk` edges in memory at a time. The result is read from `scratch`, if provided.
    """
    scratch = scratch or new_scratch_folder(edges.sparkSession)
    valid_edges = edges.toDF("a", "b").filter("a != b")
    pointers = valid_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    previous_checkpoint = None
    while True:
        checkpoint = scratch.unique_child()
        pointers = checkpoint.keep(_compress_paths(pointers, edges_per_chunk))
        if previous_checkpoint:
            previous_checkpoint.remove()
        if pointers.count() < edges_per_chunk:
            return scratch.keep(_compress_paths(pointers.coalesce(1), edges_per_chunk))
        if _has_converged(pointers):
            return pointers
        pointers = _small_star(_large_star(pointers))
        previous_checkpoint = checkpoint


def _large_star(pointers: DataFrame) -> DataFrame:
    """Point every node at the minimum node that its root points at."""
    min_roots = pointers.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(pointers, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Point every node, and all of its roots, at the minimum of those roots."""
    min_roots = pointers.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(pointers, min_roots, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(pointers: DataFrame) -> bool:
    """Return True if each node has exactly one root and no root has an outgoing edge."""
    endpoints = pointers.selectExpr("stack(2, node, 1, root, 0) AS (member, points)")
    node_stats = endpoints.groupBy("member").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return node_stats.filter("points = 1 AND links > 1").isEmpty()


def _compress_paths(pointers: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Within each chunk of edges, point every node directly at its minimum reachable node."""

    # Both helpers are nested so they are serialized with the task; executors do not need this package installed.
    def compress_chunk(batches):
        chunk = pa.Table.from_batches(batches)
        node_ids = (
            pa.chunked_array(chunk["node"].chunks + chunk["root"].chunks)
            .unique()
            .sort()
        )
        nodes, roots = (
            pc.index_in(column, node_ids).to_numpy() for column in chunk.columns
        )
        parent = np.arange(len(node_ids))
        while (parent[nodes] != parent[roots]).any():
            endpoints = parent[nodes], parent[roots]
            np.minimum.at(parent, np.maximum(*endpoints), np.minimum(*endpoints))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pa.record_batch(
            [node_ids.take(non_roots), node_ids.take(parent[non_roots])],
            names=["node", "root"],
        )

    def compress_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield compress_chunk(buffer)
                buffer = []
        if buffer:
            yield compress_chunk(buffer)

    return pointers.mapInArrow(compress_partition, pointers.schema.toNullable())
