"""Prefix and fuzzy searches over indexed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import ascii_lower
from keyloom.model import VALUE_COLUMNS
from keyloom.operators.search import join_on_prefix, join_within_one_edit
from keyloom.operators.skew import collect_top_n_per_group, lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import materialize

VALUES_PER_TERM = 10


def prefix_lookup(
    spark: SparkSession, source: Source | str, max_values: int = VALUES_PER_TERM
) -> DataFrame:
    """Count the indexed values and documents matching each prefix term, and list the first `max_values` values.

    Prefixes are matched literally, without wildcards. An empty term matches nothing.
    """
    inputs = Inputs(spark, source)
    prefix_keys = ["attriname", "prefix"]
    terms = inputs.terms("prefix").withColumnRenamed("attrivalue", "prefix")
    prefixes = terms.filter(F.col("prefix") != "").select(*prefix_keys).distinct()
    documents = join_on_prefix(inputs.index().select(*VALUE_COLUMNS), prefixes)
    matches = materialize(
        documents.groupBy(*prefix_keys, "attrivalue").agg(
            F.count("*").alias("document_count")
        )
    )

    counts = matches.groupBy(*prefix_keys).agg(
        F.count("*").alias("value_count"),
        F.sum("document_count").alias("document_count"),
    )
    first_values = collect_top_n_per_group(
        matches, prefix_keys, ["attrivalue"], max_values, first_values="attrivalue"
    )
    results = lookup_join(
        terms, counts.join(first_values, prefix_keys), prefix_keys, "left"
    )
    return results.select(
        "term_id",
        *[null_to_zero(name).alias(name) for name in ("value_count", "document_count")],
        F.coalesce("first_values", F.array()).alias("first_values"),
    )


def fuzzy_name_lookup(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the indexed names within edit distance 1 of each fuzzy term, with their distinct key counts.

    Matching is case-insensitive for ASCII letters. An edit inserts, deletes or substitutes one character.
    """
    inputs = Inputs(spark, source)
    is_non_empty = F.col("attrivalue") != ""
    terms = (
        inputs.terms("fuzzy")
        .filter(is_non_empty)
        .select("term_id", ascii_lower("attrivalue").alias("term"))
    )
    names = (
        inputs.index()
        .filter((F.col("attriname") == "Name") & is_non_empty)
        .groupBy("attrivalue")
        .agg(F.count_distinct("phonenum").alias("key_count"))
        .withColumn("text", ascii_lower("attrivalue"))
    )
    matches = join_within_one_edit(terms.select("term").distinct(), names)
    return lookup_join(terms, matches, ["term"]).select(
        "term_id", "attrivalue", "distance", "key_count"
    )
