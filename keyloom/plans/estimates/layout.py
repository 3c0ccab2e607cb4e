"""Statistics for planning the profile store's layout, and a Bloom filter that avoids unnecessary reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import integer_divide
from keyloom.model import DAILY_FEEDS
from keyloom.operators.frames import union_all
from keyloom.operators.ordering import with_offset
from keyloom.operators.sketches import (
    build_bloom_filter,
    bloom_filter_word_count,
    probe_bloom_filter,
)
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.table import Table

KEY_FILTER = "stored_key_filter"

# The relative rank error of the quantiles is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_split_points(
    spark: SparkSession, source: Source | str, num_ranges: int = 32
) -> DataFrame:
    """Return the row keys that split the profile table into `num_ranges` key ranges with equal cell version counts.

    Split n is the key at which the running count reaches n / `num_ranges` of the total; a hot key may repeat.
    Only the key column is read, and only one count per key is sorted.
    """
    cell_counts = (
        Inputs(spark, source)
        .cells()
        .groupBy("row_key")
        .agg(F.count("*").alias("cells"))
    )
    running_counts = with_offset(cell_counts, ["row_key"], weight="cells")

    def count_splits(cell_count: Column) -> Column:
        return integer_divide(cell_count * num_ranges, F.col("total")).cast("int")

    first_split = count_splits(F.col("offset")) + 1
    last_split = F.least(
        count_splits(F.col("offset") + F.col("cells")), F.lit(num_ranges - 1)
    )
    return running_counts.filter(first_split <= last_split).select(
        F.explode(F.sequence(first_split, last_split)).alias("split_no"),
        F.col("row_key").alias("split_key"),
        F.col("total").alias("cell_total"),
    )


def approx_profile_sizes(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each family's record count and record size distribution in bytes, including old versions."""
    cell_bytes = F.octet_length("qualifier").cast("bigint") + F.octet_length("value")
    record_sizes = (
        Inputs(spark, source)
        .cells()
        .groupBy("family", "row_key")
        .agg(F.sum(cell_bytes).alias("bytes"))
    )
    percentiles = (50, 90, 99)
    family_stats = record_sizes.groupBy("family").agg(
        F.count("*").alias("record_count"),
        F.max("bytes").alias("max_bytes"),
        F.percentile_approx(
            "bytes",
            [percentile / 100 for percentile in percentiles],
            _QUANTILE_ACCURACY,
        ).alias("sizes"),
    )
    quantiles = [
        F.col("sizes")[i].alias(f"p{percentile}_bytes")
        for i, percentile in enumerate(percentiles)
    ]
    return family_stats.select("family", "record_count", "max_bytes", *quantiles)


def new_key_prefilter(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored keys and probe it to find the feed keys that are definitely new.

    `maybe_stored` is true for every stored key, with a false positive rate of about 0.4%. Rows for which it is
    false can be inserted without reading the profile table. The filter uses under 4 bytes per stored key.
    """
    inputs = Inputs(spark, source)
    table = Outputs(spark, out).table(KEY_FILTER)
    save_key_filter(inputs.cells(), table)
    keys = union_all(inputs.sightings(feed).select("row_key") for feed in DAILY_FEEDS)
    return check_key_filter(
        keys.groupBy("row_key").agg(F.count("*").alias("row_count")), table
    )


def save_key_filter(cells: DataFrame, table: Table) -> None:
    """Write a Bloom filter of the row keys, sized for their estimated cardinality."""
    num_words = bloom_filter_word_count(
        cells.agg(F.approx_count_distinct("row_key", 0.02)).first()[0]
    )
    # Word indexes compress much better when sorted.
    bloom_filter = build_bloom_filter(
        cells.select("row_key"), "row_key", num_words
    ).sortWithinPartitions("word")
    table.replace(bloom_filter, metrics=[F.lit(num_words).alias("words")])


def check_key_filter(keys: DataFrame, table: Table) -> DataFrame:
    """Add `maybe_stored` to distinct row keys by probing a filter written by `save_key_filter`."""
    (part,) = table.version().parts
    return probe_bloom_filter(
        keys, "row_key", table.read_part(part), part.report["words"], "maybe_stored"
    )
