"""Multi-source shortest paths from a set of seed nodes, over a (src, dst) edge list."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.numbers import integer_divide
from keyloom.operators.frames import union_all
from keyloom.operators.graph import (
    EDGES_PER_SUBGRAPH,
    symmetrize_edges,
    connected_components,
)
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize, materialize_counted


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, piece_size: int = EDGES_PER_SUBGRAPH
) -> DataFrame:
    """Return the nearest seed of every reachable node, as (node, hops, seed).

    `seeds` must be distinct. Ties in hop count go to the smallest seed.

    Arcs (directed edges) are partitioned into bounded blocks that keep connected regions together. A block's
    boundary nodes (`ports`) are its seeds and the nodes it shares with other blocks. Each iteration searches only
    the blocks in which a shared node's distance improved, and writes only the shared nodes it improves in turn.
    The number of iterations therefore depends on block crossings rather than hops. All other nodes are written
    once, by a final search from all boundary nodes.
    """
    seeds = materialize(
        seeds.select("node", F.lit(0).alias("hops"), F.col("node").alias("seed"))
    )
    arcs = _partition_arcs(materialize(edges), seeds, piece_size)
    ports, pending_count = materialize_counted(
        _find_boundary_nodes(arcs, seeds), F.col("is_shared")
    )

    distance_dfs = [seeds]
    frontier = seeds.withColumn("found_in", F.lit(None))
    while pending_count:
        updated_ports = ports.join(frontier, "node").filter(
            ~F.col("block").eqNullSafe(F.col("found_in"))
        )
        active_blocks, pending_count = materialize_counted(
            updated_ports.select("block").distinct()
        )
        if pending_count:
            active_ports = ports.join(active_blocks, "block").join(
                _select_nearest_seed(union_all(distance_dfs)), "node", "left"
            )
            updates = _search_blocks(
                arcs.join(active_blocks, "block"), active_ports, only_news=True
            )
            frontier, pending_count = materialize_counted(updates)
            distance_dfs.append(frontier.drop("found_in"))

    all_distances = _search_blocks(
        arcs,
        ports.join(_select_nearest_seed(union_all(distance_dfs)), "node"),
        only_news=False,
    )
    return _select_nearest_seed(all_distances.drop("found_in").unionByName(seeds))


def _select_nearest_seed(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(F.struct("hops", "seed")).alias("best"))
        .select("node", "best.*")
    )


def _partition_arcs(edges: DataFrame, seeds: DataFrame, piece_size: int) -> DataFrame:
    """Return (src, dst, block) for seeded components, in route order and in blocks of up to `piece_size` arcs."""
    node_components = connected_components(edges, piece_size, with_route=True)
    degrees = symmetrize_edges(edges).groupBy(F.col("src").alias("node")).count()
    component_stats = (
        node_components.join(degrees, "node")
        .join(seeds, "node", "left")
        .groupBy("component")
        .agg(F.sum("count").alias("arcs"), F.count("seed").alias("seeds"))
    )
    reachable_nodes = lookup_join(
        node_components, materialize(component_stats.filter("seeds > 0")), ["component"]
    )
    arcs = lookup_join(
        symmetrize_edges(edges),
        materialize(reachable_nodes.withColumnRenamed("node", "src")),
        ["src"],
    )

    # Split a component across partitions only if it has too many arcs for one task.
    sort_key = F.struct("route", "src", "dst")
    partitioned_arcs = arcs.repartitionByRange(
        "component", F.when(F.col("arcs") > piece_size, sort_key)
    )
    block_id = integer_divide(F.monotonically_increasing_id(), piece_size)
    return materialize(
        partitioned_arcs.sortWithinPartitions("component", sort_key).select(
            "src", "dst", block_id.alias("block")
        )
    )


def _find_boundary_nodes(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(node, block, is_shared) for each block that a seed or a node of several blocks is in."""
    node_blocks = arcs.select(F.explode(F.array("src", "dst")).alias("node"), "block")
    nodes = (
        node_blocks.groupBy("node")
        .agg(F.collect_set("block").alias("blocks"))
        .join(seeds, "node", "left")
    )
    is_shared = (F.size("blocks") > 1).alias("is_shared")
    return nodes.filter(is_shared | F.isnotnull("seed")).select(
        "node", F.explode("blocks").alias("block"), is_shared
    )


def _search_blocks(arcs: DataFrame, ports: DataFrame, only_news: bool) -> DataFrame:
    """Run Dijkstra's algorithm in each block, starting from the known distances of its boundary nodes (`ports`).

    Return every node reached or, if `only_news` is set, only the boundary nodes whose (hops, seed) improved.
    """

    def run_dijkstra(key, block_arcs, block_ports):
        block_id = key[0].as_py()
        adjacency = defaultdict(list)
        for src, dst in zip(
            block_arcs["src"].to_pylist(), block_arcs["dst"].to_pylist()
        ):
            adjacency[src].append(dst)
        port_distances = list(
            zip(*(block_ports[name].to_pylist() for name in ("hops", "seed", "node")))
        )
        queue, distances = (
            sorted(port for port in port_distances if port[0] is not None),
            {},
        )
        while queue:
            hops, seed, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = (hops, seed)
                for neighbour in adjacency.get(node, ()):
                    if neighbour not in distances:
                        heapq.heappush(queue, (hops + 1, seed, neighbour))
        if only_news:
            prev_distances = {node: (hops, seed) for hops, seed, node in port_distances}
            distances = {
                node: distance
                for node, distance in distances.items()
                if prev_distances.get(node, distance) != distance
            }
        rows = [
            {"node": node, "hops": hops, "seed": seed, "found_in": block_id}
            for node, (hops, seed) in distances.items()
        ]
        fields = {
            "node": pa.string(),
            "hops": pa.int32(),
            "seed": pa.string(),
            "found_in": pa.int64(),
        }
        return pa.Table.from_pylist(rows, pa.schema(fields))

    # Both sides share the same lineage, so rename the key to avoid an ambiguous column reference.
    ports = ports.withColumnRenamed("block", "port_block")
    cogrouped = arcs.groupBy("block").cogroup(ports.groupBy("port_block"))
    return cogrouped.applyInArrow(
        run_dijkstra, "node string, hops int, seed string, found_in bigint"
    )
