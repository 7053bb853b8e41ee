"""Group near-duplicates into the connected components of their similarity graph."""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.operators.graphs import connected_components
from floodmark.operators.joins import salted_join
from floodmark.storage.scratch import materialize

LINKS_IN_MEMORY = 2**18


def sparsify_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce the edge count while preserving connectivity. Each array has shape `(2, n_edges)`.

    Tasks apply this to their output, so a dense component of n nodes emits only about n edges.
    """
    buffer, n_buffered = [], 0
    for batch in filter(np.size, edge_batches):
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered > LINKS_IN_MEMORY:
            forest = _spanning_forest(np.hstack(buffer))
            buffer, n_buffered = [forest], forest.shape[1]
            if n_buffered > LINKS_IN_MEMORY // 2:
                yield forest
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _spanning_forest(np.hstack(buffer))


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `root`, `n_nodes` and `leader` of each `node`'s connected component.

    `leader` is the minimum of the column `first` within the component.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left")
    members = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = materialize(
        members.groupBy("root")
        .agg(F.min("first").alias("leader"), F.count("*").alias("n_nodes"))
        .where("n_nodes > 1")
    )
    sizes = components.withColumnRenamed("n_nodes", "count")
    return salted_join(members, components, ["root"], key_counts=sizes).withColumns(
        {
            "leader": F.coalesce("leader", "first"),
            "n_nodes": F.coalesce("n_nodes", F.lit(1)),
        }
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(0), endpoints.min(0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]
