"""Data quality reports for the daily feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.ids import fingerprint
from keyloom.functions.keys import feed_key_fault, is_feed_key
from keyloom.functions.numbers import null_to_zero, sum_if
from keyloom.functions.text import is_blank, trim
from keyloom.functions.times import SECONDS_PER_DAY, day_start
from keyloom.model import DAILY_FEEDS, Feed
from keyloom.operators.frames import union_feeds, get_string_columns, unpivot_non_null
from keyloom.operators.skew import rebalance_by, top_n_per_group
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

# Delivery metadata columns, which are not part of a row's payload.
TRANSPORT_COLUMNS = ("slots", "collector")

_FEED_DAY_KEYS = ("source_table", "day")


def daily_key_quarantine(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Quarantine the full rows that the loads reject for an invalid key, partitioned by table and day.

    Returns each row's key, time and `reason`, so that the sender can fix it.
    """
    inputs = Inputs(spark, source)
    rows = union_feeds(DAILY_FEEDS, inputs.feed, pad=True).withColumn(
        "reason", feed_key_fault(F.col("phonenum"))
    )
    # Rejected rows are sparse, so rebalance to avoid writing small files from every input task.
    rejected_rows = rebalance_by(
        rows.filter(F.col("reason").isNotNull()), *_FEED_DAY_KEYS
    )
    quarantine = (
        Outputs(spark, out)
        .table("key_quarantine")
        .replace(rejected_rows, partition_by=_FEED_DAY_KEYS)
    )
    return quarantine.select(*_FEED_DAY_KEYS, "phonenum", "time", "reason")


def daily_load_metrics(spark: SparkSession, source: Source | str) -> DataFrame:
    """Break down row counts per table and day into null keys, invalid keys, duplicates and records to load."""
    inputs = Inputs(spark, source)

    def deduplicate_with_counts(feed: Feed) -> DataFrame:
        rows = inputs.feed(feed).drop(*TRANSPORT_COLUMNS)
        return (
            rows.groupBy("day", "phonenum", *fingerprint(rows.columns))
            .count()
            .select("day", "phonenum", "count")
        )

    row_key = F.col("row_key")
    row_count = F.col("count")
    valid_key = F.when(is_feed_key("phonenum"), trim("phonenum"))
    keyed_rows = union_feeds(DAILY_FEEDS, deduplicate_with_counts).withColumn(
        "row_key", valid_key
    )
    per_key = keyed_rows.groupBy(*_FEED_DAY_KEYS, "row_key").agg(
        F.sum(row_count).alias("rows_read"),
        sum_if(F.col("phonenum").isNull(), row_count).alias("null_keys"),
        F.count(row_key).alias("records"),
    )
    return per_key.groupBy(*_FEED_DAY_KEYS).agg(
        F.sum("rows_read").alias("rows_read"),
        F.sum("null_keys").alias("null_keys"),
        sum_if(row_key.isNull(), F.col("rows_read") - F.col("null_keys")).alias(
            "bad_keys"
        ),
        sum_if(row_key.isNotNull(), F.col("rows_read") - F.col("records")).alias(
            "repeats"
        ),
        F.sum("records").alias("records"),
        F.count(row_key).alias("key_count"),
        F.min(row_key).alias("sample_key"),
    )


def field_fill_rates(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count null, blank, literal "null", padded and populated values per table, day and string column."""
    inputs = Inputs(spark, source)

    def get_profiled_columns(feed: Feed) -> list[str]:
        return get_string_columns(inputs.feed(feed).drop("day"))

    def unpivot_values(feed: Feed) -> DataFrame:
        return unpivot_non_null(
            inputs.feed(feed),
            ["day"],
            {name: name for name in get_profiled_columns(feed)},
            "column_name",
            "raw",
        )

    def count_daily_rows(feed: Feed) -> DataFrame:
        daily_counts = inputs.feed(feed).groupBy("day").agg(F.count("*").alias("rows"))
        return daily_counts.withColumn(
            "column_name", F.explode(F.lit(get_profiled_columns(feed)))
        )

    group_keys = [*_FEED_DAY_KEYS, "column_name"]
    text, row_count = F.col("text"), F.col("copies")
    per_value = (
        union_feeds(DAILY_FEEDS, unpivot_values)
        .withColumn("text", trim("raw"))
        .groupBy(*group_keys, "text")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("raw") != text).alias("padded"),
        )
    )
    # Most fields are null, so derive the null count by subtracting non-null values from the daily row count.
    counts = per_value.unionByName(
        union_feeds(DAILY_FEEDS, count_daily_rows), allowMissingColumns=True
    )
    is_filled = ~is_blank(text)
    return counts.groupBy(*group_keys).agg(
        (F.sum("rows") - null_to_zero(F.sum(row_count))).alias("null_count"),
        sum_if(text == "", row_count).alias("blank_count"),
        sum_if(text == "null", row_count).alias("null_word_count"),
        sum_if(is_filled, row_count).alias("filled_count"),
        sum_if(is_filled, F.col("padded")).alias("padded_count"),
        F.count_if(is_filled).alias("distinct_count"),
        (sum_if(is_filled, row_count) / F.sum("rows")).alias("fill_rate"),
    )


def late_arrival_report(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count rows per table and valid arrival day, bucketed by event time relative to that day."""
    inputs = Inputs(spark, source)
    rows = union_feeds(
        DAILY_FEEDS, lambda feed: inputs.feed(feed).select("day", "time")
    )
    event_ts = F.col("time")
    day_start_ts = F.col("start")
    lateness_buckets = {
        "no_time": null_to_zero(event_ts) == 0,
        "ahead": event_ts >= day_start_ts + SECONDS_PER_DAY,
        "on_time": event_ts >= day_start_ts,
        "late_day": event_ts >= day_start_ts - SECONDS_PER_DAY,
        "late_week": event_ts >= day_start_ts - 7 * SECONDS_PER_DAY,
        "late_more": F.lit(True),
    }
    bucket = F.coalesce(
        *[
            F.when(condition, index)
            for index, condition in enumerate(lateness_buckets.values())
        ]
    )
    bucketed = rows.withColumn("start", day_start(F.col("day"))).withColumn(
        "band", bucket
    )
    counts = [
        F.count_if(F.col("band") == index).alias(name)
        for index, name in enumerate(lateness_buckets)
    ]
    return (
        bucketed.groupBy(*_FEED_DAY_KEYS, "start")
        .agg(*counts)
        .filter(day_start_ts.isNotNull())
        .drop("start")
    )


def hot_keys(spark: SparkSession, source: Source | str, count: int = 20) -> DataFrame:
    """Return each feed's top keys by row count, with their share of its rows. These keys cause store hotspots."""
    inputs = Inputs(spark, source)
    rows = union_feeds(
        DAILY_FEEDS, lambda feed: inputs.sightings(feed).select("row_key", "day")
    )
    per_day = rows.groupBy("source_table", "row_key", "day").count()
    group_keys = ["source_table", "row_key"]
    totals = per_day.groupingSets([group_keys, ["source_table"]], *group_keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("day_count")
    )
    # A table's total row has a null key and a count at least as high as any key's, so it always ranks first.
    top_keys = top_n_per_group(
        totals, ["source_table"], [F.desc("row_count"), "row_key"], count + 1
    )
    share = F.col("row_count") / F.max("row_count").over(
        Window.partitionBy("source_table")
    )
    return top_keys.select(
        "source_table",
        (F.col("rank") - 1).alias("key_rank"),
        "row_key",
        "row_count",
        "day_count",
        share.alias("share"),
    ).filter("key_rank > 0")
