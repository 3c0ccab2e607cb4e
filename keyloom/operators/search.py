"""Prefix and fuzzy search as equi-joins, so that a term is compared only with candidate matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.numbers import integer_divide
from keyloom.operators.skew import lookup_join, many_to_many_join
from keyloom.sources.scratch import materialize

# Segments per string for the edit-distance search. Shorter strings get one segment per character.
_NUM_SEGMENTS = 8


def _floor_log2(number: Column) -> Column:
    return F.length(F.bin(number)) - 1


def _power_of_two_prefix(text_column: str, exponent: Column) -> Column:
    return F.left(text_column, F.call_function("shiftleft", F.lit(1), exponent))


def join_on_prefix(values: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join rows (attriname, attrivalue, ...) to each of `prefixes` that their value starts with, adding `prefix`.

    `prefixes` holds distinct, non-empty (attriname, prefix). Each is indexed by its longest leading
    substring of power-of-two length. A value probes the index with its own such substrings to find
    candidate prefix lengths, so the work is linear in the value's length.
    """
    prefix_length = F.length("prefix")
    prefix_index = materialize(
        prefixes.groupBy(
            "attriname",
            F.xxhash64(
                _power_of_two_prefix("prefix", _floor_log2(prefix_length))
            ).alias("_head"),
        ).agg(F.collect_set(prefix_length).alias("_lengths"))
    )
    value_length = F.length("attrivalue")
    probes = (
        values.filter(value_length > 0)
        .withColumn(
            "_exponent", F.explode(F.sequence(F.lit(0), _floor_log2(value_length)))
        )
        .withColumn(
            "_head", F.xxhash64(_power_of_two_prefix("attrivalue", F.col("_exponent")))
        )
    )
    candidate_length = F.col("_length")
    candidates = (
        lookup_join(probes, prefix_index, ["attriname", "_head"])
        .withColumn("_length", F.explode("_lengths"))
        .filter(
            (candidate_length <= value_length)
            & (_floor_log2(candidate_length) == F.col("_exponent"))
        )
        .select(*values.columns, F.left("attrivalue", candidate_length).alias("prefix"))
    )
    return lookup_join(
        candidates, prefixes, ["attriname", "prefix"], "left_semi", costly=True
    )


def _with_segment_masks(df: DataFrame, text_column: str) -> DataFrame:
    """Emit one row per segment of a `_length`-character string, with `_mask` hashing the text outside the segment."""
    length = F.col("_length").cast("bigint")
    segment = F.col("_segment")
    num_segments = F.least(length, F.lit(_NUM_SEGMENTS))
    prefix_length = integer_divide(segment * length, num_segments)
    suffix_length = length - integer_divide((segment + 1) * length, num_segments)
    mask = F.xxhash64(
        length,
        segment,
        F.left(text_column, prefix_length.cast("int")),
        F.right(text_column, suffix_length.cast("int")),
    )
    exploded = df.withColumn(
        "_segment", F.explode(F.sequence(F.lit(0), num_segments - 1))
    )
    return exploded.withColumn("_mask", mask).drop("_length", "_segment")


def join_within_one_edit(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join terms and texts that are at most one insertion, deletion or substitution apart, adding `distance`.

    Each input must have distinct rows, with non-empty values in `term` and `text`. A single edit affects
    only one segment of the text, so candidates are joined on the prefix and suffix around each segment
    and then verified by Levenshtein distance. There are no false negatives.
    """
    term_length = F.length("term")
    candidate_lengths = F.explode(
        F.sequence(F.greatest(term_length - 1, F.lit(1)), term_length + 1)
    )
    term_masks = _with_segment_masks(
        terms.withColumn("_length", candidate_lengths), "term"
    )
    text_masks = _with_segment_masks(
        texts.withColumn("_length", F.length("text")), "text"
    )
    candidates = many_to_many_join(text_masks, term_masks, ["_mask"]).withColumn(
        "distance", F.levenshtein("term", "text", 1)
    )
    return candidates.filter(F.col("distance") >= 0).drop("_mask").distinct()
