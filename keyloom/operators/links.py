"""Links between subscriber keys that share an identifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank
from keyloom.model import ENTRY_COLUMNS, MAX_HOLDERS, VALUE_COLUMNS
from keyloom.operators.graph import components_with_sizes, with_singletons
from keyloom.operators.skew import collect_top_n_per_group
from keyloom.sources.scratch import materialize


def shared_identifiers(entries: DataFrame) -> DataFrame:
    """Return (attriname, attrivalue, members) for each value that links keys, with `members` sorted.

    At most `MAX_HOLDERS` + 1 holders are collected per value, which is enough to detect a placeholder.
    """
    holders = _filter_identifiers(entries).distinct()
    return _filter_linking_groups(
        collect_top_n_per_group(
            holders, VALUE_COLUMNS, ["phonenum"], MAX_HOLDERS + 1, members="phonenum"
        )
    )


def shared_identifiers_before_and_after(
    entries: DataFrame, new_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `members` of `shared_identifiers` before and after adding `new_entries`, in a single pass."""
    combined = _filter_identifiers(entries).withColumn("is_new", F.lit(False))
    combined = combined.unionByName(
        _filter_identifiers(new_entries).withColumn("is_new", F.lit(True))
    )
    holders = combined.groupBy(*ENTRY_COLUMNS).agg(F.bool_and("is_new").alias("is_new"))
    # Sort existing holders first so that new ones never displace them from the top N.
    groups = collect_top_n_per_group(
        holders,
        VALUE_COLUMNS,
        ["is_new", "phonenum"],
        MAX_HOLDERS + 1,
        before=F.when(~F.col("is_new"), F.col("phonenum")),
        after="phonenum",
    )
    groups = materialize(groups.filter(F.size("after") >= 2).select("before", "after"))
    return tuple(
        _filter_linking_groups(groups.select(F.col(snapshot).alias("members")))
        for snapshot in ("before", "after")
    )


def member_pairs(groups: DataFrame, first_column: str, second_column: str) -> DataFrame:
    """Explode each small `members` array into pairs in array order: at most 45 for a linking value's ten holders."""
    exploded = groups.select("*", F.posexplode("members").alias("_place", first_column))
    later_members = F.slice("members", F.col("_place") + 2, F.size("members"))
    return exploded.withColumn(second_column, F.explode(later_members)).drop(
        "members", "_place"
    )


def linked_components(groups: DataFrame) -> DataFrame:
    """Run `components_with_sizes` on the grouped keys. Star edges from each group's first member are sufficient."""
    other_members = F.slice("members", 2, F.size("members"))
    edges = groups.select(
        F.col("members")[0].alias("src"), F.explode(other_members).alias("dst")
    ).distinct()
    return components_with_sizes(edges)


def build_identity_clusters(entries: DataFrame) -> DataFrame:
    """Return (phonenum, cluster_id, cluster_size) for every key; the cluster ID is the cluster's smallest key."""
    nodes = entries.select(F.col("phonenum").alias("node")).distinct()
    clusters = with_singletons(nodes, linked_components(shared_identifiers(entries)))
    return clusters.toDF("phonenum", "cluster_id", "cluster_size")


def _filter_identifiers(entries: DataFrame) -> DataFrame:
    """Drop non-identifying entries: blank values, and names, which unrelated people can share."""
    return entries.filter(
        (F.col("attriname") != "Name") & ~is_blank(F.col("attrivalue"))
    ).select(*ENTRY_COLUMNS)


def _filter_linking_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(F.size("members").between(2, MAX_HOLDERS))
