"""Skew-resistant joins and rankings for data where one key accounts for a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.frames import union_all
from keyloom.operators.sketches import frequent_items
from keyloom.sources.scratch import materialize

# Keys below this share of the rows are never treated as hot, which caps the number of hot keys at 4,000.
_MIN_HOT_KEY_SHARE = 0.0005

# Salt buckets are this many times smaller than a partition, because several can hash to the same partition.
_SALTS_PER_PARTITION = 32

_RANK_SALTS = 1024


class _HotKey(NamedTuple):
    hash: int
    side: int
    salts: int


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A lookup under the session's broadcast threshold is left for Spark to broadcast. Otherwise a single
    sketch pass over the join keys of `df` finds the hot keys. Their rows are salted in proportion to
    their frequency, and only their lookup rows are replicated. Adaptive query execution is no substitute:
    it does not split a join whose lookup side comes directly from an aggregation, as most here do.

    `how` is "inner", "left", "left_semi" or "left_anti". Set `costly` to materialize `df` before
    sketching it, so that the join does not recompute it.
    """
    if can_broadcast(lookup):
        return df.join(lookup, list(on), how)
    if costly:
        df = materialize(df)
    return _make_salted_join(on, [df])(df, lookup, how)


def lookup_joiner(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function of (subset, how) that runs `lookup_join` on subsets of `df`, reusing a single sketch."""
    if can_broadcast(lookup):
        return lambda subset, how: subset.join(lookup, list(on), how)
    join = _make_salted_join(on, [df])
    return lambda subset, how: join(subset, lookup, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two potentially skewed DataFrames, salting each hot key on the side where it is more frequent."""
    if can_broadcast(left) or can_broadcast(right):
        return left.join(right, list(on))
    return _make_salted_join(on, [left, right])(left, right, "inner")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    Spark applies a rank filter of up to 1,000 both before and after the shuffle, so each task
    emits at most `n` rows per group regardless of group size. For a larger `n`, each group is
    salted and an extra shuffle first limits the rows in each salt bucket.
    """

    def rank_and_limit(input_df: DataFrame, *salt_columns: str) -> DataFrame:
        ranked = input_df.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*keys, *salt_columns).orderBy(*order_by)
            ),
        )
        return ranked.filter(F.col("rank") <= n).drop(*salt_columns)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(_RANK_SALTS))
        df = rank_and_limit(df.withColumn("_lane", salt), "_lane")
    return rank_and_limit(df)


def collect_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    **columns: Column | str,
) -> DataFrame:
    """Return one row per group, collecting each of `columns` from its first `n` rows, in order and skipping nulls."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    collected = {
        name: F.collect_list(column).over(window) for name, column in columns.items()
    }
    return (
        top_n_per_group(df, keys, order_by, n)
        .withColumns(collected)
        .filter("rank = 1")
        .select(*keys, *columns)
    )


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by `columns`, splitting oversized partitions and coalescing small ones."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *columns)
    return df.repartitionByRange(*columns, F.xxhash64(*df.columns))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _make_salted_join(
    on: Sequence[str], skewed: Sequence[DataFrame]
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Build a join function of (left, right, how) that salts the left side's hot keys, or both sides' if both are given."""
    # Reserve one bit of the hash to encode the join side on which a key is counted.
    key_hash = F.shiftright(
        F.xxhash64(*[F.col(name).cast(skewed[0].schema[name].dataType) for name in on]),
        1,
    )
    hot_keys = _find_hot_keys(skewed, key_hash)
    if not hot_keys:
        return lambda left, right, how: left.join(right, list(on), how)
    num_salts = F.try_element_at(
        F.expr(f"map({', '.join(f'{key.hash}L, {key.salts}' for key in hot_keys)})"),
        key_hash,
    )

    def with_salt(df: DataFrame, side: int) -> DataFrame:
        salted_hashes = [key.hash for key in hot_keys if key.side == side]
        replicated_hashes = [key.hash for key in hot_keys if key.side != side]
        salts = F.array(F.lit(0))
        if replicated_hashes:
            salts = F.when(
                key_hash.isin(replicated_hashes), F.sequence(F.lit(0), num_salts - 1)
            ).otherwise(salts)
        if salted_hashes:
            # The partition id spreads exact duplicates too. Unlike rand(), it is stable across task retries.
            salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
            salts = F.when(key_hash.isin(salted_hashes), F.array(salt)).otherwise(salts)
        return df.withColumn("_salt", F.explode(salts))

    return (
        lambda left, right, how: with_salt(left, 0)
        .join(with_salt(right, 1), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(sides: Sequence[DataFrame], key_hash: Column) -> list[_HotKey]:
    """Return the keys that would fill at least half a shuffle partition on one side, most frequent first."""
    num_partitions = int(sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = union_all(
        df.select((key_hash * 2 + side).alias("item")) for side, df in enumerate(sides)
    )
    min_share = max(_MIN_HOT_KEY_SHARE, 0.5 / num_partitions)
    frequent = frequent_items(
        items.withColumn("whole", F.lit(0)), "item", ["whole"], min_share
    ).collect()
    hot_keys = {}
    for row in sorted(frequent, key=lambda row: -row.estimate):
        hash_value, side = divmod(row.item, 2)
        num_salts = math.ceil(
            _SALTS_PER_PARTITION * num_partitions * row.estimate / row.total
        )
        hot_keys.setdefault(hash_value, _HotKey(hash_value, side, num_salts))
    return list(hot_keys.values())
