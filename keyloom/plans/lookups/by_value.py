"""Lookups by exact attribute value.

Each distinct value is looked up once, and the result is joined back to the terms that requested it.
Matching is case-sensitive, and a term with a missing label or value matches nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.model import ENTRY_COLUMNS, VALUE_COLUMNS
from keyloom.operators.cells import pivot_current_fields
from keyloom.operators.frames import filter_not_null
from keyloom.operators.ordering import MAX_TIMESTAMP, as_of
from keyloom.operators.skew import (
    collect_top_n_per_group,
    lookup_join,
    many_to_many_join,
    top_n_per_group,
)
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import materialize

HITS_PER_TERM = 10

# Profile fields returned with each hit, mapped to their column families.
HIT_FIELDS = {
    "name": "s_profile",
    "company": "s_profile",
    "email": "s_vid",
    "model": "s_hardware",
}


def reverse_lookup(
    spark: SparkSession, source: Source | str, hits: int = HITS_PER_TERM
) -> DataFrame:
    """Return the matching key count, most recently seen keys and last-seen date for each exact term."""
    inputs = Inputs(spark, source)
    terms = inputs.terms("exact")
    matching_keys = _find_matching_keys(inputs, terms)
    counts = matching_keys.groupBy(*VALUE_COLUMNS).agg(
        F.count("*").alias("key_count"), F.max("date").alias("last_date")
    )
    recent_keys = collect_top_n_per_group(
        matching_keys, VALUE_COLUMNS, _newest_first(), hits, phonenums="phonenum"
    )
    results = lookup_join(
        terms, counts.join(recent_keys, list(VALUE_COLUMNS)), VALUE_COLUMNS, "left"
    )
    return results.select(
        "term_id",
        null_to_zero("key_count").alias("key_count"),
        F.coalesce("phonenums", F.array()).alias("phonenums"),
        "last_date",
    )


def lookup_with_profile(
    spark: SparkSession, source: Source | str, hits: int = HITS_PER_TERM
) -> DataFrame:
    """Return the most recently seen keys for each exact term, enriched with their current `HIT_FIELDS` values."""
    inputs = Inputs(spark, source)
    terms = inputs.terms("exact")
    top_hits = materialize(
        top_n_per_group(
            _find_matching_keys(inputs, terms), VALUE_COLUMNS, _newest_first(), hits
        )
    )
    keys = materialize(top_hits.select(F.col("phonenum").alias("row_key")).distinct())
    cells = lookup_join(
        inputs.cells().filter(F.col("qualifier").isin(*HIT_FIELDS)),
        keys,
        ["row_key"],
        "left_semi",
    )
    profiles = pivot_current_fields(cells, HIT_FIELDS).withColumnRenamed(
        "row_key", "phonenum"
    )
    enriched_hits = lookup_join(
        terms, lookup_join(top_hits, profiles, ["phonenum"], "left"), VALUE_COLUMNS
    )
    return enriched_hits.select(
        "term_id", F.col("rank").alias("hit_no"), "phonenum", *HIT_FIELDS
    )


def reverse_lookup_as_of(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the latest matching key as of each exact term's timestamp, and the date the value was next seen.

    Handsets and accounts can change owners, so the most recent key is not always the relevant one.
    """
    inputs = Inputs(spark, source)
    terms = inputs.terms("exact").withColumn(
        "date", F.coalesce("as_of", F.lit(MAX_TIMESTAMP))
    )
    documents = materialize(
        _filter_index_by_terms(inputs, terms).select(*ENTRY_COLUMNS, "date")
    )
    matches = as_of(
        documents,
        filter_not_null(terms, *VALUE_COLUMNS),
        VALUE_COLUMNS,
        "date",
        tie_break=F.min,
    )
    results = lookup_join(terms, matches, [*VALUE_COLUMNS, "date"], "left")
    return results.select(
        "term_id", "event.phonenum", "event.date", F.col("next_time").alias("next_date")
    )


def reverse_lookup_all_terms(spark: SparkSession, source: Source | str) -> DataFrame:
    """For each request with two or more distinct exact terms, return the keys that match all of them.

    Requests for the same set of values are evaluated as one query. Only keys matching its rarest value are
    checked against the other conditions, so a common placeholder value does not inflate the candidate set.
    """
    inputs = Inputs(spark, source)
    conditions = inputs.terms("exact").select("request_id", *VALUE_COLUMNS).distinct()
    matching_keys = _find_matching_keys(inputs, conditions)
    requests = materialize(_answerable_requests(conditions, matching_keys))

    # Deduplicate identical queries, using the lowest request ID as the representative.
    queries = requests.groupBy("question", "condition_count", *VALUE_COLUMNS).agg(
        F.min("request_id").alias("request_id")
    )
    candidates = materialize(
        many_to_many_join(matching_keys, queries, VALUE_COLUMNS).drop(
            *VALUE_COLUMNS, "date"
        )
    )
    matches = lookup_join(
        many_to_many_join(candidates, conditions, ["request_id"]),
        matching_keys,
        ENTRY_COLUMNS,
        costly=True,
    )
    per_key = matches.groupBy("question", "condition_count", "phonenum").agg(
        F.count("*").alias("met_count"), F.max("date").alias("last_date")
    )
    full_matches = materialize(
        per_key.filter(F.col("met_count") == F.col("condition_count"))
    )
    results = many_to_many_join(requests, full_matches, ["question", "condition_count"])
    return results.select("request_id", "phonenum", "condition_count", "last_date")


def _answerable_requests(conditions: DataFrame, matching_keys: DataFrame) -> DataFrame:
    """Return multi-condition requests where every condition has a match, with their rarest value and `question`.

    `question` is a 192-bit fingerprint of the condition set, computed without collecting a request's conditions.
    """
    key_counts = matching_keys.groupBy(*VALUE_COLUMNS).agg(
        F.count("*").alias("holder_count")
    )
    requests = (
        lookup_join(conditions, key_counts, VALUE_COLUMNS, "left")
        .groupBy("request_id")
        .agg(
            F.array(
                *[
                    F.bit_xor(F.xxhash64(F.lit(seed), *VALUE_COLUMNS))
                    for seed in range(3)
                ]
            ).alias("question"),
            F.count("*").cast("int").alias("condition_count"),
            F.count("holder_count").alias("held_count"),
            F.min(F.struct("holder_count", *VALUE_COLUMNS)).alias("rarest"),
        )
    )
    answerable = requests.filter(
        "condition_count >= 2 AND held_count = condition_count"
    )
    return answerable.select(
        "request_id",
        "question",
        "condition_count",
        *[f"rarest.{name}" for name in VALUE_COLUMNS],
    )


def _filter_index_by_terms(inputs: Inputs, terms: DataFrame) -> DataFrame:
    return lookup_join(
        inputs.index(),
        terms.select(*VALUE_COLUMNS).distinct(),
        VALUE_COLUMNS,
        "left_semi",
    )


def _find_matching_keys(inputs: Inputs, terms: DataFrame) -> DataFrame:
    """Return (phonenum, attriname, attrivalue, date) for each key matching a requested value, with its latest date.

    The result is materialized so that reusing it does not rescan the index.
    """
    return materialize(
        _filter_index_by_terms(inputs, terms)
        .groupBy(*ENTRY_COLUMNS)
        .agg(F.max("date").alias("date"))
    )


def _newest_first() -> list[Column]:
    return [F.desc("date"), F.asc("phonenum")]
