"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into a spanning forest. A node seen by several tasks
gets several roots, and the edges between those roots form the next, smaller graph. Each edge is
partitioned by one of its endpoints, chosen by hash, so a chain of any length shrinks by a constant
factor per iteration. A high-degree node's edges are split across tasks that each emit one edge for it.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.lookup import join_lookup
from fieldledger.operators.staging import stage

# Number of edges a task buffers in memory before merging them and clearing the buffer.
EDGES_IN_MEMORY = 2_000_000
# Target edges per task once the edge count is known. Larger partitions merge more per iteration.
EDGES_PER_TASK = 250_000


def compute_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _build_spanning_forest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    src, dst = pa.Table.from_batches(batches).columns
    nodes = pa.chunked_array(src.chunks + dst.chunks).unique().sort()
    endpoint_indices = [
        pc.index_in(endpoints, value_set=nodes).to_numpy() for endpoints in (src, dst)
    ]
    roots = nodes.take(compute_component_roots(*endpoint_indices, len(nodes)))
    return pa.table({"node": nodes, "root": roots}).to_batches(max_chunksize=65_536)


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_IN_MEMORY:
            yield from _build_spanning_forest(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield from _build_spanning_forest(buffer)


def _collect_roots_by_node(
    edges: DataFrame, seed: int, partitions: int | None
) -> DataFrame:
    """Return each node with its sorted roots, at most one per merged batch of edges."""
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in edges.columns]
    node_type = edges.dtypes[0][1]
    sort_keys = [F.least(*hashes), F.greatest(*hashes), *edges.columns]
    # Sorting keeps a node's edges in one batch and makes task retries deterministic.
    partitioned_df = edges.repartitionByRange(
        *([partitions] if partitions else []), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    forest_df = partitioned_df.mapInArrow(
        _merge_partition_edges, f"node {node_type}, root {node_type}"
    )
    return forest_df.groupBy("node").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def connected_components(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Label every `node` with its `component`, the smallest node that it is connected to.

    `edges` must have two columns of the same type and no nulls. Add a self-loop to include an isolated
    node in the result. Each iteration is staged, so losing an executor recomputes at most one iteration.
    """
    edges = edges.distinct()
    num_partitions = partitions
    iteration_labels = []
    for seed in count():
        staged = stage(
            _collect_roots_by_node(edges, seed, num_partitions),
            {"edges_left": F.sum(F.size("roots") - 1)},
        )
        iteration_labels.append(
            staged.rows.select("node", F.get("roots", 0).alias("component"))
        )
        if not (remaining_edges := staged.figures["edges_left"]):
            break
        num_partitions = partitions or math.ceil(remaining_edges / EDGES_PER_TASK)
        other_roots = F.slice("roots", 2, F.size("roots"))
        edges = staged.rows.select(
            F.get("roots", 0).alias("one"), F.explode(other_roots).alias("other")
        ).distinct()

    labels_df = iteration_labels.pop()
    for previous_df in reversed(iteration_labels):
        relabeled_df = join_lookup(
            previous_df,
            labels_df.toDF("component", "moved_to"),
            "component",
            spread_by="node",
        )
        labels_df = stage(
            relabeled_df.select(
                "node", F.ifnull("moved_to", "component").alias("component")
            )
        ).rows
    return labels_df
