"""Group near-duplicate documents using SuperMinHash LSH, exact Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no further
work. Nodes that share a band fall into the same bucket. Buckets can be huge, so their pairs are never materialized:

1. Compare each member with the bucket's smallest (the pivot), and merge verified edges into connected components.
2. A bucket is resolved if its non-pivot members are now in one component. In the other buckets, prune members
   that share too few shingles with all other components combined to reach the threshold with any of them.
3. Split the remainder into tiles of bounded size. Each task compares the members outside the bucket's main
   component with all others in its tile, and returns only edges that merge two components.

The resulting components are the same as if every pair in every bucket had been verified.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.llm.arrays import from_list_array, segment_sum, to_list_array
from keyloom.llm.frames import (
    broadcast_if_few,
    skew_join_aggregate,
    stage,
    checkpoint_and_count,
    generate_temp_name,
    with_computed_columns,
)
from keyloom.llm.minhash import (
    compute_band_keys,
    compute_set_fingerprints,
    rows_per_band,
    compute_shingle_sets,
    super_minhash,
)
from keyloom.llm.words import from_bytes
from keyloom.operators.graph import connected_components

# Intermediate tables are small relative to the corpus, so coalesce them to avoid one tiny file per partition.
_DOCUMENTS_PER_FILE = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the near-duplicate criterion and the candidate pair search.

    `miss_rate` bounds the LSH false negative rate at the Jaccard `threshold`; more similar pairs are missed
    far less often. A tile holds about twice `tile_shingles` shingles, and its size does not affect the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signature_size: int = 160
    miss_rate: float = 1e-5
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie above 0 and at most at 1"
            )

    def holds(self, intersection_size, size, other_size):
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic on columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * (ratio.denominator + ratio.numerator)
            >= (size + other_size) * ratio.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id, kept) per input (doc_id, text); other columns are ignored.

    `component_id` is the smallest id in the connected component, and `kept` marks the rows with that id. Rows with
    no words or a null id never match and are always kept. Duplicate rows get identical results, and rows that
    share only an id are evaluated independently.
    """
    groups = _assign_groups(docs, similarity).withColumn(
        "component_id", F.coalesce("winner.doc_id", "doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the one row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties are broken by the smaller text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_groups(docs, similarity).filter(F.col("winner").isNotNull())
    row_counts = members.groupBy(
        "row", (F.col("row") == F.col("winner")).alias("wins")
    ).count()
    duplicates, num_duplicates = checkpoint_and_count(
        row_counts.filter("NOT wins OR count > 1")
    )

    def join_docs(row_keys: DataFrame, how: str) -> DataFrame:
        id_col = generate_temp_name()
        hash_col = generate_temp_name()
        condition = (F.col("doc_id") == F.col(id_col)) & (
            F.xxhash64("text") == F.col(hash_col)
        )
        return docs.join(
            broadcast_if_few(
                row_keys.select("row.*").toDF(id_col, hash_col), num_duplicates
            ),
            condition,
            how,
        )

    unique_docs = join_docs(duplicates, "left_anti")
    repeated_canonical_keys = duplicates.filter("wins")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(repeated_canonical_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, key (`row`) and canonical row key (`winner`, null for singletons)."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches, num_docs = checkpoint_and_count(_compute_sketches(texts, similarity))
    num_files = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_docs / _DOCUMENTS_PER_FILE),
    )
    nodes = (
        sketches.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
        )
    )
    nodes = stage(
        nodes.coalesce(num_files).withColumn("node", F.monotonically_increasing_id())
    )

    matched = nodes.join(
        _find_components(texts, nodes, similarity, num_files), "node", "left"
    )
    matched = matched.filter("copies > 1 OR component IS NOT NULL").coalesce(num_files)
    matched = stage(
        matched.select(
            "fingerprint", "row", F.coalesce("component", "node").alias("component")
        )
    )
    canonical_rows = matched.groupBy("component").agg(F.min("row").alias("winner"))
    canonical_lookup = skew_join_aggregate(matched, canonical_rows, "component").select(
        "fingerprint", "winner"
    )
    return sketches.join(canonical_lookup, "fingerprint", "left").select(
        "row.doc_id", "n_shingles", "row", "winner"
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (row, n_shingles, fingerprint, bands). The fingerprint is null for rows with no shingles or no id."""
    band_size = rows_per_band(
        similarity.signature_size, similarity.threshold, similarity.miss_rate
    )

    def sketch_chunk(chunk):
        shingles, bounds = compute_shingle_sets(chunk, similarity.shingle_words)
        bands = compute_band_keys(
            super_minhash(shingles, bounds, similarity.signature_size), band_size
        )
        row_offsets = np.arange(len(chunk) + 1)
        fingerprint = from_bytes(
            compute_set_fingerprints(shingles, bounds), 16 * row_offsets, pa.binary()
        )
        return (
            np.diff(bounds),
            fingerprint,
            to_list_array(bands.ravel(), bands.shape[1] * row_offsets),
        )

    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return with_computed_columns(
        texts, sketch_chunk, "n_shingles long, fingerprint binary, bands array<long>"
    ).select(
        F.struct("doc_id", "text_hash").alias("row"),
        "n_shingles",
        F.when(is_matchable, F.col("fingerprint")).alias("fingerprint"),
        "bands",
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, num_files: int
) -> DataFrame:
    """Return (node, component) for nodes with at least one near-duplicate edge."""
    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    smallest_node = F.min_by("node", F.shiftleft("size", 32) + F.hash("node"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), smallest_node.alias("pivot"))
        .filter("n > 1")
    )
    members, num_memberships = checkpoint_and_count(
        skew_join_aggregate(members, buckets, "bucket")
    )
    # The membership count is an upper bound on both the bucketed nodes and the (node, pivot) pairs.
    maybe_broadcast = partial(broadcast_if_few, most_rows=num_memberships)
    sets = _compute_node_shingles(
        texts,
        nodes.join(maybe_broadcast(members.select("node")), "node", "left_semi"),
        similarity,
    )

    non_pivots = members.filter("node != pivot")
    pairs = non_pivots.select(
        F.col("node").alias("src"), F.col("pivot").alias("dst")
    ).distinct()
    components = connected_components(
        _verify_candidate_pairs(maybe_broadcast(pairs), sets, similarity)
    )

    labeled = (
        non_pivots.filter("n > 2").join(components, "node", "left").coalesce(num_files)
    )
    labeled = stage(
        labeled.select(
            "bucket", "node", "size", F.coalesce("component", "node").alias("component")
        )
    )
    unresolved, num_unresolved = _find_unresolved_buckets(labeled, num_files)
    if num_unresolved:
        unresolved_sets = sets.join(
            maybe_broadcast(unresolved.select("node", "component").distinct()), "node"
        )
        candidates = _prune_by_similarity_bound(
            unresolved, unresolved_sets, similarity
        ).select(*labeled.columns)
        unresolved, num_unresolved = _find_unresolved_buckets(
            stage(candidates.coalesce(num_files)), num_files
        )
    if not num_unresolved:
        return components
    unresolved_sets = sets.join(
        maybe_broadcast(unresolved.select("node")), "node", "left_semi"
    )
    return connected_components(
        _bridges(unresolved, unresolved_sets, similarity).union(components)
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, shingles) for `nodes`. Sets are recomputed to avoid storing them for the whole corpus."""

    def shingle_chunk(chunk):
        return [to_list_array(*compute_shingle_sets(chunk, similarity.shingle_words))]

    node_keys, num_nodes = checkpoint_and_count(nodes.select("node", "row.*"))
    node_texts = texts.join(
        broadcast_if_few(node_keys, num_nodes), ["doc_id", "text_hash"]
    )
    sets, num_sets = checkpoint_and_count(
        with_computed_columns(node_texts, shingle_chunk, "shingles array<long>").select(
            "node", "shingles"
        )
    )
    return sets if num_sets == num_nodes else stage(sets.dropDuplicates(["node"]))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs_with_sets = pairs.join(sets.toDF("src", "one"), "src").join(
        sets.toDF("dst", "other"), "dst"
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("one", "other"), "one", "other")
    )
    return pairs_with_sets.filter(similarity.holds(*sizes)).select("src", "dst")


def _find_unresolved_buckets(
    members: DataFrame, num_files: int
) -> tuple[DataFrame, int]:
    """Return the members of multi-component buckets, joined with bucket statistics, and the number of such buckets.

    Buckets with identical members are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("weight"),
        F.min("size").alias("least_size"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.max("weight").alias("main_weight"),
        F.max_by("component", "weight").alias("main"),
        F.min("least_size").alias("least_size"),
        F.bit_xor("nodes").alias("nodes"),
    )
    unresolved = bucket_stats.filter("weight > main_weight").dropDuplicates(
        ["nodes", "weight"]
    )
    unresolved, num_unresolved = checkpoint_and_count(unresolved.coalesce(num_files))
    return (
        members.join(broadcast_if_few(unresolved, num_unresolved), "bucket"),
        num_unresolved,
    )


def _prune_by_similarity_bound(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose Jaccard upper bound, from all shingles shared with other components, meets the threshold."""
    node_shingles = sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("crosses")
    )
    exclusive_shingles = skew_join_aggregate(
        node_shingles, shingle_flags.filter("crosses"), "shingle", "left_anti"
    )
    with_counts = members.join(
        exclusive_shingles.groupBy("node").count(), "node", "left"
    )
    return with_counts.filter(
        similarity.holds(
            F.col("size") - null_to_zero("count"), F.col("size"), F.col("least_size")
        )
    )


def _bridges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (src, dst) between components. Each tile emits fewer edges than it has members."""

    def find_tile_edges(tile):
        shingles, bounds = from_list_array(tile["shingles"])
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        sizes = np.diff(bounds)
        is_query = tile["asks"].to_numpy()
        component = tile["component"].to_numpy().copy()
        edges = []
        for query in np.flatnonzero(is_query):
            is_candidate = ~is_query & (component != component[query])
            if is_candidate.any():
                in_query_set = np.zeros(len(unique_shingles), bool)
                in_query_set[shingle_ids[bounds[query] : bounds[query + 1]]] = True
                is_similar = similarity.holds(
                    segment_sum(in_query_set[shingle_ids], bounds), sizes, sizes[query]
                )
                matched_components = np.unique(component[is_candidate & is_similar])
                edges += [(component[query], dst) for dst in matched_components]
                component[np.isin(component, matched_components)] = component[query]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    def hash_to_block(num_blocks):
        return F.pmod(F.xxhash64("node"), num_blocks)

    def explode_blocks(num_blocks):
        return F.explode(F.sequence(F.lit(0), num_blocks - 1))

    num_row_blocks = F.ceil(
        (F.col("weight") - F.col("main_weight")) / similarity.tile_shingles
    )
    num_col_blocks = F.ceil(F.col("weight") / similarity.tile_shingles)
    member_cols = ["bucket", "node", "component"]
    queries = members.filter("component != main").select(
        *member_cols,
        hash_to_block(num_row_blocks),
        explode_blocks(num_col_blocks),
        F.lit(True),
    )
    tiles = queries.union(
        members.select(
            *member_cols,
            explode_blocks(num_row_blocks),
            hash_to_block(num_col_blocks),
            F.lit(False),
        )
    )
    tiles = tiles.toDF(*member_cols, "down", "across", "asks").join(sets, "node")
    return tiles.groupBy("bucket", "down", "across").applyInArrow(
        find_tile_edges, "src long, dst long"
    )
