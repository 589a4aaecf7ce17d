"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join
from linkready.scaling.scratch import materialize, materialize_counted

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    `edges` has columns `a` and `b`. The result has columns `node` and `component`, and excludes
    nodes that have only self-loops.

    Each iteration contracts the graph by merging nodes into pseudo-randomly chosen neighbours.
    This removes a constant fraction of the nodes regardless of topology, so even a long chain
    takes O(log n) iterations. Adjacency lists are never collected, so high-degree nodes are safe.
    Once at most `edges_per_task` edges remain, a single task labels the remaining graph. Set it
    to 0 to use contraction only and avoid running Python on the executors.
    """
    merge_maps = []
    edges, n_edges = materialize_counted(_canonicalize_edges(edges), "edges")
    while n_edges > edges_per_task:
        merge_map = materialize(
            _find_merge_targets(edges, seed=len(merge_maps)), "merges"
        )
        merge_maps.append(merge_map)
        edges, n_edges = materialize_counted(
            _canonicalize_edges(_relabel_edges(edges, merge_map)), "edges"
        )

    labels = (
        _label_in_single_task(edges) if n_edges else edges.toDF("node", "component")
    )
    if not merge_maps:
        return materialize(labels, "components")
    for merge_map in reversed(merge_maps):
        joined_df = lookup_join(
            merge_map, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(component, target) AS component"),
            "components",
        )
    min_nodes = labels.groupBy("component").agg(F.expr("min(node) AS least"))
    return lookup_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "least AS component"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS target",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64(target, {seed})) AS target"))
    )


def _relabel_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return edges.selectExpr("new_a AS a", "new_b AS b")


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["a"].chunks + table["b"].chunks)
        ).sort()
        a, b = (
            pc.index_in(table[endpoint], nodes).to_numpy() for endpoint in ("a", "b")
        )
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )
