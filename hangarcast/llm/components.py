"""Connected components by partition-aware contraction (after Park, Park, Myaeng and Kang 2016).

Nodes are hash-partitioned into shards, and each edge is sent to the shards of both endpoints. Each
shard replaces its edges with equivalent two-level trees: a node points to the smallest connected
node in the same shard, which points to the smallest connected node overall. This repeats until
convergence. The root of a large component thus has one edge per shard rather than one per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.kernels.arrays import (
    offsets_to_row_ids,
    argsort_pairs,
    run_offsets,
    sorted_unique,
)
from hangarcast.llm.tables import WorkTables, deliver, compute_shard_count

EDGES_PER_SHARD = 200_000


def connected_components(
    edges: DataFrame,
    n_edges: int,
    tables: WorkTables,
    shard_links: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    ``edges`` has about ``n_edges`` rows of ``(node, parent)``. Each iteration takes one shuffle
    and is materialized in ``tables``.
    """
    n_shards = compute_shard_count(tables.spark, n_edges, shard_links)
    previous_edges = None
    shard_ids = [
        F.pmod(F.xxhash64(name), F.lit(n_shards)).cast("int")
        for name in ("node", "parent")
    ]
    while True:
        sharded_edges = edges.select(
            "node",
            "parent",
            F.array(*shard_ids).alias("homes"),
            F.explode(F.array_distinct(F.array(*shard_ids))).alias("shard"),
        )
        shards = deliver(sharded_edges, "shard", n_shards).groupBy("shard")
        contracted = shards.applyInArrow(
            _contract, "node long, parent long, root long, new boolean"
        )
        edges, metrics = tables.keep_measured(contracted, new=F.count_if("new"))
        if previous_edges is not None:
            tables.drop(previous_edges)
        previous_edges = edges
        if n_shards == 1 or not metrics["new"]:
            return edges.filter(F.isnotnull("root")).select(
                "node", F.col("root").alias("parent")
            )


def _contract(edges: pa.Table) -> pa.Table:
    """Contract one shard's edges. ``root`` is set for local nodes, and ``new`` flags any change."""
    endpoints = np.column_stack(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()]
    ).ravel()
    nodes, first_seen, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    shard_ids = edges["homes"].combine_chunks().flatten().to_numpy()[first_seen]
    lower, upper = np.sort(node_indices.reshape(-1, 2)).T
    roots = _find_component_roots(lower, upper, len(nodes))

    order = argsort_pairs(roots, shard_ids)
    group_offsets = run_offsets(roots[order], shard_ids[order])
    indices = np.arange(len(nodes))
    local_roots = np.empty_like(order)
    local_roots[order] = order[group_offsets[:-1]][offsets_to_row_ids(group_offsets)]
    children = np.flatnonzero(roots != indices)
    parents = np.where(local_roots == indices, roots, local_roots)[children]

    input_edge_keys = sorted_unique((upper * len(nodes) + lower)[lower != upper])
    changed = not np.array_equal(input_edge_keys, children * len(nodes) + parents)
    is_remote = shard_ids[children] != edges["shard"][0].as_py()
    return pa.table(
        {
            "node": nodes[children],
            "parent": nodes[parents],
            "root": pa.array(nodes[roots[children]], mask=is_remote),
            "new": np.full(len(children), changed),
        }
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Find each node's smallest connected node using vectorized union-find with path compression."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
