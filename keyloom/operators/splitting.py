"""Size-bounded clustering of a graph whose edges (src, dst) have an integer `strength`."""

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.frames import union_all
from keyloom.operators.graph import EDGES_PER_SUBGRAPH, connected_components
from keyloom.operators.skew import lookup_join
from keyloom.sources.scratch import materialize, materialize_counted

# A node may represent a cluster already formed by stronger edges, so each endpoint carries a size.
_EDGE_COLUMNS = ["strength", "src", "src_size", "dst", "dst_size"]


def bounded_components(
    edges: DataFrame, max_size: int, max_edges_per_task: int = EDGES_PER_SUBGRAPH
) -> DataFrame:
    """Add edges by descending strength and return (node, smallest, size) for each node's last cluster within `max_size`.

    Edges of equal strength are added together. Nodes that never belong to such a cluster are omitted.

    A component with at most `max_edges_per_task` edges runs in one task. A larger one is bisected by strength: its
    stronger edges are added first, then the weaker ones are applied between the resulting clusters. The result is the same.
    """
    is_oversized = F.col("size") > max_size
    edges = materialize(
        edges.withColumns({"src_size": F.lit(1), "dst_size": F.lit(1)}).select(
            *_EDGE_COLUMNS
        )
    )
    clusters = None
    while True:
        members, pending_count = materialize_counted(_components(edges), is_oversized)
        merges = [members.filter(~is_oversized)]
        if pending_count:
            oversized_members = members.filter(is_oversized).select(
                F.col("node").alias("src"), "smallest"
            )
            component_edges = materialize(
                lookup_join(edges, oversized_members, ["src"])
            )
            component_stats = component_edges.groupBy("smallest").agg(
                (F.count("*") <= max_edges_per_task).alias("fits"),
                F.min("strength").alias("weakest"),
                F.max("strength").alias("strongest"),
            )
            # If all edges have equal strength, the component exceeds the limit in one step and yields no cluster.
            needs_bisection = ~F.col("fits") & (F.col("weakest") < F.col("strongest"))
            component_stats, pending_count = materialize_counted(
                component_stats, needs_bisection
            )
            edges_with_stats = lookup_join(
                component_edges, component_stats, ["smallest"]
            )
            merges.append(_split_components(edges_with_stats.filter("fits"), max_size))
        if pending_count:
            new_clusters, edges = _bisect_by_strength(
                edges_with_stats.filter(needs_bisection), max_size
            )
            merges.append(new_clusters)
        clusters = (
            union_all(merges)
            if clusters is None
            else materialize(_apply_merges(clusters, union_all(merges)))
        )
        if not pending_count:
            return clusters.filter(F.col("size") > 1)


def _components(edges: DataFrame) -> DataFrame:
    """Return (node, smallest, size) for every endpoint. A node's own size is the largest recorded on its edges."""
    endpoints = edges.selectExpr(
        "stack(2, src, src_size, dst, dst_size) AS (node, own_size)"
    )
    members = connected_components(edges).join(
        endpoints.groupBy("node").agg(F.max("own_size").alias("own_size")), "node"
    )
    members = materialize(members)
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("smallest"), F.sum("own_size").alias("size")
    )
    return lookup_join(members, component_stats, ["component"]).select(
        "node", "smallest", "size"
    )


def _bisect_by_strength(edges: DataFrame, max_size: int) -> tuple[DataFrame, DataFrame]:
    """Add the upper half of each component's strength range. Return the clusters within `max_size` and the remaining edges.

    A cluster that is already oversized continues with only its strong edges. A weak edge into such a cluster stops
    its other endpoint from growing, so it becomes a self-loop that marks that endpoint as oversized.
    """
    is_strong = F.col("strength") > F.col("weakest") + F.shiftright(
        F.col("strongest") - F.col("weakest"), 1
    )
    strong = materialize(edges.filter(is_strong).select(*_EDGE_COLUMNS))
    weak = edges.filter(~is_strong).select(*_EDGE_COLUMNS)
    clusters = materialize(_components(strong))
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            materialize(weak),
            clusters.withColumnRenamed("node", endpoint),
            [endpoint],
            "left",
        )
        remapped = {
            endpoint: F.coalesce("smallest", endpoint),
            f"{endpoint}_size": F.greatest("size", f"{endpoint}_size"),
        }
        weak = joined.withColumns(remapped).select(*_EDGE_COLUMNS)
    src_fits = F.col("src_size") <= max_size
    dst_fits = F.col("dst_size") <= max_size
    weak = weak.filter(
        F.when(src_fits & dst_fits, F.col("src") != F.col("dst")).otherwise(
            src_fits | dst_fits
        )
    )
    weak = weak.withColumns(
        {
            "src": F.when(src_fits, F.col("src")).otherwise(F.col("dst")),
            "dst": F.when(dst_fits, F.col("dst")).otherwise(F.col("src")),
        }
    )
    oversized_members = clusters.filter(F.col("size") > max_size).select(
        F.col("node").alias("src")
    )
    remaining_edges = weak.unionByName(
        lookup_join(strong, oversized_members, ["src"], "left_semi")
    )
    return clusters.filter(F.col("size") <= max_size), materialize(remaining_edges)


def _apply_merges(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply merges to existing clusters, each identified by its smallest node, and to unclustered nodes."""
    relabeled = clusters.join(
        merges.toDF("smallest", "new_smallest", "new_size"), "smallest", "left"
    )
    relabeled = relabeled.select(
        "node", F.coalesce("new_smallest", "smallest"), F.coalesce("new_size", "size")
    )
    return merges.join(clusters, "node", "left_anti").union(relabeled)


def _split_components(edges: DataFrame, max_size: int) -> DataFrame:
    """Add each component's edges by descending strength, assigning each node to its last cluster within `max_size`."""

    def split_component(component):
        sorted_edges = sorted(
            zip(*(component[name].to_pylist() for name in _EDGE_COLUMNS))
        )[::-1]
        cluster_by_node, node_sizes, assignments = {}, {}, {}
        for _, tied_edges in groupby(sorted_edges, key=lambda edge: edge[0]):
            affected_nodes = []
            for _, src, src_size, dst, dst_size in tied_edges:
                for node, size in ((src, src_size), (dst, dst_size)):
                    node_sizes[node] = max(size, node_sizes.get(node, 0))
                smaller, larger = sorted(
                    (cluster_by_node.setdefault(node, [node]) for node in (src, dst)),
                    key=len,
                )
                if smaller is not larger:
                    larger += smaller
                    cluster_by_node |= dict.fromkeys(smaller, larger)
                affected_nodes.append(src)
            for cluster in map(cluster_by_node.get, affected_nodes):
                if (
                    len(cluster) <= max_size
                    and (size := sum(map(node_sizes.get, cluster))) <= max_size
                ):
                    assignments |= dict.fromkeys(
                        cluster, {"smallest": min(cluster), "size": size}
                    )
        fields = {"node": pa.string(), "smallest": pa.string(), "size": pa.int64()}
        return pa.Table.from_pylist(
            [{"node": node, **cluster} for node, cluster in assignments.items()],
            pa.schema(fields),
        )

    return edges.groupBy("smallest").applyInArrow(
        split_component, "node string, smallest string, size bigint"
    )
