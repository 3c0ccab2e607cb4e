"""Candidate pairs of keys that may belong to the same owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank
from keyloom.model import VALUE_COLUMNS
from keyloom.operators.links import member_pairs, shared_identifiers
from keyloom.operators.similarity import find_similar_sets
from keyloom.sources.inputs import Inputs, Source


def linked_key_pairs(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each pair of linked keys with the count and attribute names of their shared identifiers."""
    pairs = member_pairs(
        shared_identifiers(Inputs(spark, source).index()), "key_a", "key_b"
    )
    return pairs.groupBy("key_a", "key_b").agg(
        F.count("*").alias("shared_count"),
        F.sort_array(F.collect_set("attriname")).alias("attrinames"),
    )


def similar_keys(
    spark: SparkSession,
    source: Source | str,
    threshold: float = 0.3,
    min_values: int = 3,
) -> DataFrame:
    """Return all key pairs whose sets of indexed values have a Jaccard similarity of at least `threshold`.

    Unlike linking, this includes names and placeholders. Blank values and keys with too few values are excluded.
    """
    documents = Inputs(spark, source).index().filter(~is_blank(F.col("attrivalue")))
    # Represent each value by a 64-bit hash. A collision only matters among the few values of a single key pair.
    members = documents.select(
        F.col("phonenum").alias("key"), F.xxhash64(*VALUE_COLUMNS).alias("member")
    ).distinct()
    return find_similar_sets(members, threshold, min_values)
