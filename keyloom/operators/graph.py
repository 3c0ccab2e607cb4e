"""Connected components of an undirected graph given as (src, dst) edges with string or numeric node IDs.

Label propagation takes one Spark job per hop, which is impractical for long chains. Instead, each
task finds the components of bounded-size subgraphs locally, and Spark merges the results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join, rebalance_by
from keyloom.sources.scratch import materialize, materialize_counted

# Maximum number of directed edges that a task holds in memory at a time.
EDGES_PER_SUBGRAPH = 1 << 20


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed (src, dst) edges."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def connected_components(
    edges: DataFrame, piece_size: int = EDGES_PER_SUBGRAPH, with_route: bool = False
) -> DataFrame:
    """Return (node, component) for every node in `edges`; the component ID is an arbitrary member node.

    `with_route` adds `route`, a sort key that keeps most neighbours close together within a component.
    """
    *lower_levels, top_level = _contract_graph(edges, piece_size, with_route)
    columns = ["node", "component", "route"] if with_route else ["node", "component"]
    components = top_level.withColumns(
        {"component": F.col("parent"), "route": F.array("place")}
    ).select(*columns)
    for level in reversed(lower_levels):
        joined = lookup_join(
            level, components.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        if with_route:
            joined = joined.withColumn(
                "route", F.concat(F.coalesce("route", F.array()), F.array("place"))
            )
        components = materialize(
            joined.withColumn("component", F.coalesce("component", "parent")).select(
                *columns
            )
        )
    return components


def components_with_sizes(
    edges: DataFrame, piece_size: int = EDGES_PER_SUBGRAPH
) -> DataFrame:
    """Return (node, smallest, size) for every node in `edges`, giving its component's minimum node and size."""
    components = connected_components(edges, piece_size)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(components, component_stats, ["component"]).drop("component")


def with_singletons(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `smallest` and `size` to rows with a distinct `node`; nodes missing from `components` are singletons."""
    defaults = {
        "smallest": F.coalesce("smallest", "node"),
        "size": F.coalesce("size", F.lit(1)),
    }
    return nodes.join(components, "node", "left").withColumns(defaults)


def union_find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run in-memory union-find on nodes numbered from 0, returning the minimum node of each node's component."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _contract_graph(
    edges: DataFrame, piece_size: int, with_dfs_order: bool
) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning (node, parent, place) for each iteration.

    A node gets one root from each subgraph it appears in. One root becomes its parent, and edges from
    that parent to the other roots form the next, smaller graph. Root priorities are re-randomized on
    every iteration, so even a sorted chain shrinks by a constant fraction of its nodes.
    """
    levels = []
    directed_edges = rebalance_by(symmetrize_edges(edges), "src")
    while True:
        node_roots = (
            _find_subgraph_roots(
                directed_edges, len(levels), piece_size, with_dfs_order
            )
            .groupBy("node")
            .agg(
                F.collect_set("root").alias("roots"),
                F.min(F.struct("root", "place")).alias("first"),
            )
        )
        level = node_roots.select(
            "node", F.col("first.root").alias("parent"), "first.place", "roots"
        )
        level, num_edges_left = materialize_counted(level, F.size("roots") - 1)
        levels.append(level.drop("roots"))
        if not num_edges_left:
            return levels
        root_edges = level.select(
            F.col("parent").alias("src"), F.explode("roots").alias("dst")
        )
        directed_edges = symmetrize_edges(
            root_edges.filter(F.col("src") != F.col("dst")).distinct()
        )
        # If the remaining edges fit in one subgraph, use a single partition so the next iteration is the last.
        directed_edges = (
            directed_edges.repartition(1)
            if 2 * num_edges_left <= piece_size
            else rebalance_by(directed_edges, "src")
        )


def _find_subgraph_roots(
    directed_edges: DataFrame, iteration: int, piece_size: int, with_dfs_order: bool
) -> DataFrame:
    """Return (node, root, place) per node and subgraph; `place` is the DFS position from the root, if requested."""

    def process_subgraph(batches):
        subgraph = pa.Table.from_batches(batches)
        encoded_nodes = pa.concat_arrays(
            subgraph["src"].chunks + subgraph["dst"].chunks
        ).dictionary_encode()
        endpoints = encoded_nodes.indices.to_numpy()
        num_nodes = len(encoded_nodes.dictionary)
        priority = np.empty(num_nodes, np.int64)
        priority[endpoints] = np.concatenate(
            [subgraph["src_priority"].to_numpy(), subgraph["dst_priority"].to_numpy()]
        )
        by_priority = np.argsort(priority, kind="stable")
        node_ids = encoded_nodes.dictionary.take(by_priority)
        src, dst = np.split(np.argsort(by_priority)[endpoints], 2)
        roots = union_find_roots(num_nodes, src, dst)
        positions = (
            _compute_dfs_order(src, dst, np.unique(roots))
            if with_dfs_order
            else np.zeros(num_nodes, np.int32)
        )
        return pa.record_batch(
            {"node": node_ids, "root": node_ids.take(roots), "place": positions}
        )

    def process_partition(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= piece_size:
                yield process_subgraph(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield process_subgraph(buffer)

    # Sorting keeps a node's edges in one subgraph and makes the subgraphs deterministic across task retries.
    sorted_edges = directed_edges.sortWithinPartitions("src", "dst")
    prioritized = sorted_edges.withColumns(
        {f"{end}_priority": F.xxhash64(F.lit(iteration), end) for end in ("src", "dst")}
    )
    node_type = dict(directed_edges.dtypes)["src"]
    return prioritized.mapInArrow(
        process_partition, f"node {node_type}, root {node_type}, place int"
    )


def _compute_dfs_order(
    src: np.ndarray, dst: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Number each root's DFS tree in preorder, with smaller subtrees first so they stay close to their parent."""
    endpoints = np.concatenate([src, dst])
    # CSR adjacency: the neighbours of node n are neighbours[offsets[n] : offsets[n + 1]].
    neighbours = np.concatenate([dst, src])[
        np.argsort(endpoints, kind="stable")
    ].tolist()
    offsets = [0, *np.bincount(endpoints).cumsum().tolist()]
    parents = {}
    stack = [(root, None) for root in roots.tolist()]
    while stack:
        node, parent = stack.pop()
        if node not in parents:
            parents[node] = parent
            stack += [
                (neighbour, node)
                for neighbour in neighbours[offsets[node] : offsets[node + 1]]
            ]

    subtree_sizes = [1] * len(parents)
    for node, parent in reversed(parents.items()):
        if parent is not None:
            subtree_sizes[parent] += subtree_sizes[node]
    positions = [0] * len(subtree_sizes)
    free_range_end = list(subtree_sizes)
    for node in sorted(parents, key=subtree_sizes.__getitem__, reverse=True):
        if (parent := parents[node]) is not None:
            free_range_end[node] = free_range_end[parent]
            positions[node] = free_range_end[parent] = (
                free_range_end[parent] - subtree_sizes[node]
            )
    return np.array(positions, np.int32)
