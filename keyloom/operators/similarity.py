"""An exact set-similarity self-join, based on the prefix filter of Xiao et al. (PPJoin, WWW 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.links import member_pairs
from keyloom.operators.ordering import with_offset
from keyloom.operators.skew import lookup_join, many_to_many_join
from keyloom.sources.scratch import materialize

# Tolerance applied to the bounds so that floating-point error never excludes a borderline pair.
_EPSILON = 1e-9

# A member that occurs in more sets than this generates a candidate only if the sets share a second member too.
_MAX_SINGLE_SIGNATURE_FREQUENCY = 16
# Larger sets would have too many member pairs, so they use single-member signatures. Neither limit affects results.
_MAX_PAIRED_MEMBERS = 64


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return (key_a, key_b, shared_count, similarity) for set pairs with Jaccard similarity of at least `threshold`.

    `members` holds distinct (key, member). Sets with fewer than `min_size` members are excluded.

    Members are ordered by ascending frequency. Two sets are compared only if they share a member early
    enough in that order for the remaining members to reach the threshold. Placeholders sort last, so they
    count towards similarity without pairing all sets that contain them. When one shared member cannot meet
    the threshold, sets that share a frequent member are compared only if they also share a second.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    shared = _shared_members(materialize(members), min_size)
    candidates = _generate_candidate_pairs(shared, threshold, min_size)

    # Probe from the smaller set of each pair, so the cost stays bounded even if the other set is huge.
    memberships = shared.select("key", "member")
    probes = many_to_many_join(
        candidates, memberships.toDF("small", "member"), ["small"]
    )
    matches = lookup_join(
        probes,
        memberships.toDF("large", "member"),
        ["large", "member"],
        "left_semi",
        costly=True,
    )
    overlap = F.col("shared_count")
    return (
        matches.groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared_count"))
        .select(
            F.least("small", "large").alias("key_a"),
            F.greatest("small", "large").alias("key_b"),
            overlap,
            (overlap / (F.col("sizes") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _shared_members(members: DataFrame, min_size: int) -> DataFrame:
    """Return (key, member, holders, size, reach) for shared members; `reach` counts this and later members."""
    set_sizes = (
        members.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = (
        members.groupBy("member")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared = lookup_join(members, materialize(frequencies), ["member"])
    shared = lookup_join(shared, materialize(set_sizes), ["key"], costly=True)
    ordered = with_offset(shared, ["holders", "member"], within=["key"])
    suffix_length = (F.col("total") - F.col("offset")).alias("reach")
    return materialize(
        ordered.select("key", "member", "holders", "size", suffix_length)
    )


def _build_signatures(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build (key, member, size, reach) signatures for the larger and smaller sets of pairs sharing two or more members.

    A pair is joined on its first shared member if that member is rare or either set is large. Otherwise its
    first two shared members are hashed into one `member`, whose `reach` is that of the second plus one.
    """
    is_frequent = F.col("holders") > _MAX_SINGLE_SIGNATURE_FREQUENCY
    is_small = F.col("size") <= _MAX_PAIRED_MEMBERS
    rarest_first = F.sort_array(
        F.collect_list(F.struct("reach", "member")), asc=False
    ).alias("members")
    pairs = member_pairs(
        shared.filter(is_frequent & is_small).groupBy("key", "size").agg(rarest_first),
        "first",
        "second",
    )
    pairs = pairs.select(
        "key",
        F.xxhash64("first.member", "second.member"),
        "size",
        F.col("second.reach") + 1,
    )

    # Small sets hash their frequent members into a separate join key that matches only large sets.
    member = F.col("member")
    hashed_member = F.xxhash64("member")
    larger_side_key = F.when(is_frequent & is_small, hashed_member).otherwise(member)
    smaller_side_key = F.explode(
        F.when(is_frequent & ~is_small, F.array(member, hashed_member)).otherwise(
            F.array(member)
        )
    )
    single_signatures = (
        shared.select("key", join_key.alias("member"), "size", "reach")
        for join_key in (larger_side_key, smaller_side_key)
    )
    return tuple(side.union(pairs) for side in single_signatures)


def _generate_candidate_pairs(
    shared: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return candidate pairs as (small, large, sizes), where `sizes` is the sum of the two set sizes."""

    def min_overlap(total_size: Column) -> Column:
        return total_size * (threshold / (1 + threshold)) - _EPSILON

    size = F.col("size")
    suffix_length = F.col("reach")
    needs_two_matches = 2 * min_size * threshold / (1 + threshold) - _EPSILON > 1
    larger_side, smaller_side = (
        _build_signatures(shared)
        if needs_two_matches
        else (shared.drop("holders"),) * 2
    )
    smaller_side = smaller_side.filter(suffix_length >= min_overlap(2 * size))
    larger_side = larger_side.filter(
        suffix_length
        >= min_overlap(size + F.greatest(size * threshold, F.lit(min_size)))
    )
    joined = many_to_many_join(
        larger_side.toDF("large", "member", "large_size", "large_reach"),
        smaller_side.toDF("small", "member", "small_size", "small_reach"),
        ["member"],
    ).withColumn("sizes", F.col("small_size") + F.col("large_size"))
    is_ordered = F.struct(
        F.col("small_size").alias("size"), F.col("small").alias("key")
    ) < F.struct(F.col("large_size").alias("size"), F.col("large").alias("key"))
    candidates = joined.filter(
        is_ordered
        & (F.least("small_reach", "large_reach") >= min_overlap(F.col("sizes")))
    )
    return materialize(candidates.select("small", "large", "sizes").distinct())
