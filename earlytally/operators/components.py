"""Connected components of a graph with integer node ids, computed by iterative contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.workspace import Store, materialize_as_table


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = 1_000_000,
    store: Store = materialize_as_table,
) -> DataFrame:
    """Label each `node` in the edge list `(a, b)` with a `component` id, which is one of that component's nodes.

    Each iteration maps every node to a representative and drops the resulting self-loops. Representatives are chosen
    by a reseeded hash, so the graph shrinks by a steady fraction regardless of id order and the number of iterations
    is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    No task collects a node's adjacency list, and all joins are between materialized tables, so AQE can handle skew.
    """
    edges = store(edges)
    mappings = []
    for iteration in count():
        mapping = store(_representatives(edges, iteration, edges_per_chunk))
        mappings.append(mapping)
        edges = store(_contract(edges, mapping))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = mappings.pop().join(final_labels, "component", "left")
        labels = store(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            endpoint,
        )
    relabeled = edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return relabeled.filter("a != b").distinct()


def _representatives(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single chunk of edges.

    Processing chunks instead of single edges adds no shuffle, and resolves a small remaining graph in one iteration.
    """

    # Nested so that they are serialized with the task and executors do not need this package installed.
    def label_chunk(batches):
        import numpy as np
        import pyarrow as pa

        chunk = pa.Table.from_batches(batches)
        ids = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        hashes = np.concatenate(
            [chunk["hash_a"].to_numpy(), chunk["hash_b"].to_numpy()]
        )
        nodes, first_indices, endpoint_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[
            endpoint_indices
        ].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "component": nodes[root]})

    def label_partition(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield label_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield label_chunk(chunk)

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    candidates = hashed.mapInArrow(label_partition, "node bigint, component bigint")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(component, xxhash64({seed}, component)) AS component")
    )
