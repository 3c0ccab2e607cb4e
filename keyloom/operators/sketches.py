"""Bounded-size sketches for frequent items, distinct counts and set membership."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every input task emits a sketch per group. They are first merged into this many salt buckets, so that no
# single task has to receive them all.
_NUM_SALTS = 64

# 2^14 registers: at most 16 KB for a standard error of 0.8%.
_HLL_BITS = 14

# Each key sets six bits in one 64-bit word; at four keys per word, the false positive rate is 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _group_by_salted(df: DataFrame, group_by: Sequence[str]):
    return df.withColumn("_lane", F.spark_partition_id() % _NUM_SALTS).groupBy(
        *group_by, "_lane"
    )


def frequent_items(
    df: DataFrame, item_column: str, group_by: Sequence[str], min_support: float
) -> DataFrame:
    """Return (*group_by, item_column, estimate, total) for items that make up at least `min_support` of their group.

    The estimation error is less than `min_support` / 6 of the exact total. Items somewhat below
    `min_support` may also be returned, but none below half of it.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = _group_by_salted(df, group_by).agg(
        F.expr(f"approx_top_k_accumulate({item_column}, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count(item_column).alias("total"),
    )
    merged = partial_sketches.groupBy(*group_by).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged.select(
        *group_by, "total", F.expr(f"inline(approx_top_k_estimate(sketch, {top_k}))")
    )
    frequent = top_items.filter(F.col("count") >= 0.75 * min_support * F.col("total"))
    return frequent.select(
        *group_by,
        F.col("item").alias(item_column),
        F.col("count").alias("estimate"),
        "total",
    )


def build_distinct_sketches(
    df: DataFrame, group_by: Sequence[str], **column_sets: Sequence[str]
) -> DataFrame:
    """Compute each group's `row_count` and one mergeable HyperLogLog sketch per column set."""
    # Hashing first lets several columns count as one item, and keeps empty strings from being skipped.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS).alias(name)
        for name, columns in column_sets.items()
    ]
    partial_sketches = _group_by_salted(df, group_by).agg(
        F.count("*").alias("row_count"), *sketches
    )
    return merge_sketches(partial_sketches, group_by, list(column_sets))


def merge_sketches(
    summaries: DataFrame, group_by: Sequence[str], sketch_columns: Sequence[str]
) -> DataFrame:
    """Merge rows from `build_distinct_sketches` into coarser groups, or with rows from later loads."""
    merged = [F.hll_union_agg(name).alias(name) for name in sketch_columns]
    return summaries.groupBy(*group_by).agg(
        F.sum("row_count").alias("row_count"), *merged
    )


def bloom_filter_word_count(key_count: int) -> int:
    """Return the number of 64-bit words in a Bloom filter sized for `key_count` keys."""
    return max(1024, math.ceil(key_count / _KEYS_PER_WORD))


def _word_and_bits(key_column: str, num_words: int) -> dict[str, Column]:
    bit_positions = F.xxhash64(key_column, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    bit_masks = [
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(bit_positions, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(_BITS_PER_KEY)
    ]
    return {
        "word": F.pmod(F.xxhash64(key_column), F.lit(num_words).cast("bigint")),
        "_bits": reduce(Column.bitwiseOR, bit_masks),
    }


def build_bloom_filter(df: DataFrame, key_column: str, num_words: int) -> DataFrame:
    """Build a Bloom filter of a column as a (word, bits) table, so that it never has to fit on one machine."""
    return (
        df.withColumns(_word_and_bits(key_column, num_words))
        .groupBy("word")
        .agg(F.bit_or("_bits").alias("bits"))
    )


def probe_bloom_filter(
    df: DataFrame,
    key_column: str,
    bloom_filter: DataFrame,
    num_words: int,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, which is false only for keys absent from the filter. Keys in `df` must be distinct."""
    probed = df.withColumns(_word_and_bits(key_column, num_words)).join(
        bloom_filter, "word", "left"
    )
    might_contain = F.col("bits").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    return probed.select(*df.columns, might_contain.alias(output_column))
