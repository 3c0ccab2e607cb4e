"""Identity resolution: clusters of linked keys and the datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import subscriber_number
from keyloom.functions.text import blank_to_null, trim
from keyloom.model import DAILY_HARDWARE, DAILY_PROFILE, DEFAULT_DAY, ENTRY_COLUMNS
from keyloom.operators.cells import latest, select_cells
from keyloom.operators.distances import find_nearest_seeds
from keyloom.operators.graph import with_singletons
from keyloom.operators.links import (
    build_identity_clusters,
    linked_components,
    member_pairs,
    shared_identifiers,
    shared_identifiers_before_and_after,
)
from keyloom.plans.loads.index import extract_index_entries
from keyloom.plans.upkeep.erasure import NUMBER, read_erasure_requests
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

CLUSTERS = "identity_clusters"

# Personal fields that describe the owner rather than an individual phone line.
OWNER_FIELDS = ("name", "birth", "company", "address", "idcard")


def identity_clusters(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Write every indexed key with its cluster ID (the smallest key in the cluster) and the cluster size."""
    return (
        Outputs(spark, out)
        .table(CLUSTERS)
        .replace(build_identity_clusters(Inputs(spark, source).index()))
    )


def cluster_daily_update(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Rewrite the clusters with one day's handsets and SIMs added, and return the keys whose cluster ID changed.

    Clusters can split as well as merge, since a value shared by more keys may be reclassified as a placeholder.
    """
    inputs = Inputs(spark, source)
    indexed = inputs.index().select(*ENTRY_COLUMNS)
    incoming = extract_index_entries(inputs, [DAILY_HARDWARE], day).select(
        *ENTRY_COLUMNS
    )
    old_components, new_components = map(
        linked_components, shared_identifiers_before_and_after(indexed, incoming)
    )
    all_entries = indexed.withColumn("was_indexed", F.lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    keys = all_entries.groupBy(F.col("phonenum").alias("node")).agg(
        F.bool_or("was_indexed").alias("was_indexed")
    )
    old_id = F.when(F.col("was_indexed"), F.col("smallest"))
    old_clusters = with_singletons(keys, old_components).select(
        "node", old_id.alias("old_cluster_id")
    )
    clusters = with_singletons(old_clusters, new_components).toDF(
        "phonenum", "old_cluster_id", "cluster_id", "cluster_size"
    )
    written = Outputs(spark, out).table(CLUSTERS).replace(clusters)
    reassigned = written.filter(
        ~F.col("old_cluster_id").eqNullSafe(F.col("cluster_id"))
    )
    return reassigned.select(
        "phonenum", "old_cluster_id", F.col("cluster_id").alias("new_cluster_id")
    )


def golden_profiles(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Write one golden record per cluster, using each field's latest non-blank current value across its keys."""
    inputs = Inputs(spark, source)
    owner_cells = select_cells(inputs.cells(), DAILY_PROFILE.family, OWNER_FIELDS)
    current_profiles = owner_cells.groupBy(F.col("row_key").alias("phonenum")).agg(
        *[
            latest(F.when(F.col("qualifier") == name, F.col("value"))).alias(name)
            for name in OWNER_FIELDS
        ]
    )
    members = build_identity_clusters(inputs.index()).join(
        current_profiles, "phonenum", "left"
    )
    latest_values = [
        latest(blank_to_null(trim(f"{name}.value")), [f"{name}.ts"])["value"].alias(
            name
        )
        for name in OWNER_FIELDS
    ]
    records = members.groupBy("cluster_id").agg(
        F.count("*").alias("key_count"), *latest_values
    )
    return Outputs(spark, out).table("golden_profiles").replace(records)


def link_distance(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the keys connected to subscribers who requested erasure, with the hop count and nearest requester."""
    inputs = Inputs(spark, source)
    keys = inputs.index().select(F.col("phonenum").alias("node")).distinct()
    seeds = keys.withColumn(NUMBER, subscriber_number("node")).join(
        read_erasure_requests(inputs), NUMBER, "left_semi"
    )
    edges = (
        member_pairs(shared_identifiers(inputs.index()), "src", "dst")
        .select("src", "dst")
        .distinct()
    )
    return find_nearest_seeds(edges, seeds).toDF("phonenum", "hops", "nearest_seed")
