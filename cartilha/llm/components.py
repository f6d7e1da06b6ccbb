"""Connected components by distributed union-find.

Tasks run union-find on bounded batches of edges and point each node at the smallest node of its
local component. A join then points it at its grandparent (pointer jumping). The two steps alternate
until the edges form stars, which takes a logarithmic number of rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). A hub's children are never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from cartilha.llm.corpus import checkpoint_stage

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each `node` with its `parent`, the smallest node in its connected component.

    `edges` has the same two columns and is treated as undirected. The smallest node of a component
    gets no row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    node, parent = col("node"), col("parent")
    oriented_columns = [
        greatest(node, parent).alias("node"),
        least(node, parent).alias("parent"),
    ]
    edges = checkpoint_stage(edges.filter(node != parent).select(*oriented_columns))
    n_tasks = edges.count() // edges_per_task + 1

    def run_local_union_find(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= 2 * edges_per_task:
                yield _union_find(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _union_find(np.hstack(buffer))

    while True:
        edges = checkpoint_stage(
            edges.repartition(node)
            .coalesce(n_tasks)
            .mapInArrow(run_local_union_find, EDGE_SCHEMA)
        )
        parent_marker = struct(
            parent.alias("node"), lit(None).cast("long").alias("parent")
        )
        children = checkpoint_stage(
            edges.select(inline(array(struct(node, parent), parent_marker)))
            .groupBy(node)
            .agg(
                F.min(parent).alias("parent"),
                ((F.min(parent) != F.max(parent)) | bool_or(parent.isNull())).alias(
                    "moving"
                ),
            )
            .filter(parent.isNotNull())
            .coalesce(n_tasks)
        )
        if children.filter("moving").isEmpty():
            return children.drop("moving")
        grandparents = children.select(
            node.alias("parent"), parent.alias("grandparent")
        )
        edges = edges.join(grandparents, "parent", "left")
        edges = edges.select(node, coalesce("grandparent", "parent").alias("parent"))


def with_component(df: DataFrame, parents: DataFrame) -> DataFrame:
    """Add a `component` column: the parent of `node`, or the node itself if it has none."""
    joined = df.join(parents, "node", "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) array of edges to star graphs with the same connected components."""
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_child], nodes[roots[is_child]]], ["node", "parent"]
    )
