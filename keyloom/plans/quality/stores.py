"""Data quality reports for the index and the profile table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.identifiers import IDENTIFIER_PATTERNS, verdict
from keyloom.functions.text import trim
from keyloom.model import (
    DAILY_FEEDS,
    ENTRY_COLUMNS,
    HISTORY,
    LABELS,
    MAX_HOLDERS,
    VALUE_COLUMNS,
)
from keyloom.operators.cells import latest, select_searchable_cells
from keyloom.operators.frames import union_all
from keyloom.operators.skew import lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize


def index_id_collisions(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the ids shared by multiple values, with the value that an upsert by id would retain."""
    value_stats_df = (
        Inputs(spark, source)
        .index()
        .groupBy("id", "attrivalue")
        .agg(
            F.count("*").alias("documents"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    id_stats_df = value_stats_df.groupBy("id").agg(
        F.sum("documents").alias("document_count"),
        F.count("*").alias("value_count"),
        latest("attrivalue", order=["last_date"])["value"].alias("kept_value"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return id_stats_df.filter(F.col("value_count") >= 2)


def identifier_checks(spark: SparkSession, source: Source | str) -> DataFrame:
    """Validate the format and check digit of each distinct handset, SIM, bank card and identity card number."""
    identifiers_df = (
        Inputs(spark, source)
        .index()
        .filter(F.col("attriname").isin(*IDENTIFIER_PATTERNS))
    )
    key_counts_df = identifiers_df.groupBy(*VALUE_COLUMNS).agg(
        F.count_distinct("phonenum").alias("key_count")
    )
    return key_counts_df.select(
        *VALUE_COLUMNS,
        verdict(F.col("attriname"), F.col("attrivalue")).alias("verdict"),
        "key_count"
    )


def placeholder_values(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    max_holders: int = MAX_HOLDERS,
) -> DataFrame:
    """Write a stop list of non-identifying values, meaning those shared by more than `max_holders` keys.

    `key_share` is the fraction of keys that have the value, out of all keys with any value for its label.
    """
    documents_df = Inputs(spark, source).index().select(*ENTRY_COLUMNS)
    value_counts_df = documents_df.groupBy(*VALUE_COLUMNS).agg(
        F.count_distinct("phonenum").alias("key_count"),
        F.count("*").alias("document_count"),
    )
    label_counts_df = documents_df.groupBy("attriname").agg(
        F.count_distinct("phonenum").alias("label_keys")
    )
    frequent_values_df = value_counts_df.filter(F.col("key_count") > max_holders)
    placeholders_df = lookup_join(
        frequent_values_df, materialize(label_counts_df), ["attriname"], costly=True
    )
    stop_list_df = placeholders_df.withColumn(
        "key_share", F.col("key_count") / F.col("label_keys")
    ).drop("label_keys")
    return Outputs(spark, out).table("placeholder_values").replace(stop_list_df)


def row_key_salt_balance(spark: SparkSession, source: Source | str) -> DataFrame:
    """Report skew per two-character salt bucket: its cell count relative to the mean, and its largest key."""
    cells_df = (
        Inputs(spark, source).cells().withColumn("bucket", F.substring("row_key", 1, 2))
    )
    key_stats_df = cells_df.groupBy("bucket", "row_key").agg(
        F.count("*").alias("cells"), F.sum(F.octet_length("value")).alias("bytes")
    )
    bucket_stats_df = key_stats_df.groupBy("bucket").agg(
        F.count("*").alias("key_count"),
        F.sum("cells").alias("cell_count"),
        F.sum("bytes").alias("value_bytes"),
        F.min(F.struct(-F.col("cells"), "row_key"))["row_key"].alias("heaviest_key"),
        F.max("cells").alias("heaviest_cells"),
    )
    bucket_stats_df = materialize(bucket_stats_df)
    mean_cell_count = bucket_stats_df.agg(F.avg("cell_count")).scalar()
    return bucket_stats_df.select(
        "bucket",
        "key_count",
        "cell_count",
        "value_bytes",
        (F.col("cell_count") / mean_cell_count).alias("load_ratio"),
        "heaviest_key",
        "heaviest_cells",
    )


def index_profile_consistency(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the attributes whose latest value is missing from one store or differs between the two."""
    inputs = Inputs(spark, source)
    index_df = (
        inputs.index()
        .filter(F.col("attriname").isin(*LABELS.values()))
        .withColumnRenamed("date", "ts")
    )
    comparison_df = (
        union_all([index_df, select_searchable_cells(inputs.cells())], pad=True)
        .groupBy("phonenum", "attriname")
        .agg(
            latest("attrivalue")["value"].alias("index_value"),
            trim(latest("value")["value"]).alias("profile_value"),
        )
    )
    index_value = F.col("index_value")
    profile_value = F.col("profile_value")
    status = F.when(profile_value.isNull(), "index_only").when(
        index_value.isNull(), "profile_only"
    )
    return comparison_df.filter(~index_value.eqNullSafe(profile_value)).withColumn(
        "status", status.otherwise("differs")
    )


def feed_key_coverage(spark: SparkSession, source: Source | str) -> DataFrame:
    """Report whether each known key appears in the feeds, the history, the index and the profile table."""
    inputs = Inputs(spark, source)
    keys_by_source = {
        "in_feeds": union_all(
            inputs.sightings(feed).select("row_key") for feed in DAILY_FEEDS
        ),
        "in_history": union_all(
            inputs.sightings(feed).select("row_key") for feed in HISTORY
        ),
        "in_index": inputs.index().select(F.col("phonenum").alias("row_key")),
        "in_profiles": inputs.cells().select("row_key"),
    }
    keys_df = union_all(
        df.withColumn("place", F.lit(i)) for i, df in enumerate(keys_by_source.values())
    )
    return keys_df.groupBy("row_key").agg(
        *[
            F.bool_or(F.col("place") == i).alias(name)
            for i, name in enumerate(keys_by_source)
        ]
    )
