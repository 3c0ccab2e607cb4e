"""Data quality reports for the upstream systems that produce the feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.ids import fingerprint
from keyloom.functions.keys import repair_key, feed_key_fault, is_feed_key
from keyloom.functions.numbers import null_to_zero, integer_divide
from keyloom.functions.times import SECONDS_PER_DAY, day_start
from keyloom.model import DAILY_FEEDS, DAILY_HARDWARE, Feed
from keyloom.operators.frames import filter_not_null, union_feeds, union_all
from keyloom.operators.skew import lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import materialize


def daily_key_corrections(spark: SparkSession, source: Source | str) -> DataFrame:
    """Suggest a corrected row key for each malformed but recoverable phone number in the feeds.

    If `is_loaded` is true, loads accept the malformed number and store its rows under a non-canonical key;
    otherwise they drop the rows. `is_stored` indicates whether the suggested key exists in the profile table.
    """
    inputs = Inputs(spark, source)
    raw_keys_df = union_all(
        inputs.feed(feed).select("phonenum") for feed in DAILY_FEEDS
    )
    repairable_df = filter_not_null(
        raw_keys_df.withColumn("row_key", repair_key("phonenum")), "row_key"
    )
    corrections_df = materialize(
        repairable_df.groupBy("phonenum", "row_key").agg(
            F.count("*").alias("row_count")
        )
    )
    stored_keys_df = (
        inputs.cells().select("row_key", F.lit(True).alias("is_stored")).distinct()
    )
    return lookup_join(corrections_df, stored_keys_df, ["row_key"], "left").select(
        "phonenum",
        "row_key",
        "row_count",
        is_feed_key("phonenum").alias("is_loaded"),
        F.col("is_stored").isNotNull().alias("is_stored"),
    )


def resend_delays(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count duplicated sightings per feed, grouped by the days between their first and last arrival.

    A daily load only deduplicates within its own day, so duplicates that span days are indexed twice.
    Duplicates match on key, time and fields; rows without a time cannot be distinguished and are excluded.
    """
    inputs = Inputs(spark, source)

    def find_duplicates(feed: Feed) -> DataFrame:
        timestamped_df = (
            inputs.sightings(feed)
            .filter(F.col("time") != 0)
            .withColumn("arrival", day_start(F.col("day")))
        )
        sightings_df = (
            filter_not_null(timestamped_df, "arrival")
            .groupBy("row_key", "time", *fingerprint(feed.fields))
            .agg(
                integer_divide(
                    F.max("arrival") - F.min("arrival"), SECONDS_PER_DAY
                ).alias("span_days"),
                F.count("*").alias("copies"),
            )
        )
        return sightings_df.filter("copies > 1").select("span_days", "copies")

    return (
        union_feeds(DAILY_FEEDS, find_duplicates)
        .groupBy("source_table", "span_days")
        .agg(
            F.count("*").alias("sighting_count"),
            F.sum(F.col("copies") - 1).alias("repeat_count"),
        )
    )


def collector_health(
    spark: SparkSession, source: Source | str, tolerance: float = 4.0
) -> DataFrame:
    """Compare each collector's fault rate for device rows with that of the other collectors on the same day.

    A row is faulty if its key is invalid, or its time is missing, over a day old or in the future.
    `is_suspect` flags collectors whose rate is more than `tolerance` standard errors above the peer rate.
    """
    hardware_df = (
        Inputs(spark, source)
        .feed(DAILY_HARDWARE)
        .withColumn("start", day_start(F.col("day")))
    )
    time, start = null_to_zero("time"), F.col("start")
    is_faulty = (
        feed_key_fault(F.col("phonenum")).isNotNull()
        | (time < start - SECONDS_PER_DAY)
        | (time >= start + SECONDS_PER_DAY)
    )
    collector_stats_df = (
        filter_not_null(hardware_df, "start")
        .groupBy("day", "collector")
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_faulty).alias("fault_count")
        )
    )

    row_count = F.col("row_count")
    fault_count = F.col("fault_count")
    total_rows, total_faults = (
        F.sum(count).over(Window.partitionBy("day"))
        for count in (row_count, fault_count)
    )
    fault_rate = fault_count / row_count
    peer_rate = F.try_divide(total_faults - fault_count, total_rows - row_count)
    # Pooled variance for a two-proportion z-test.
    pooled_rate = total_faults / total_rows
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * total_rows / row_count, total_rows - row_count
    )
    is_suspect = F.coalesce(
        fault_rate - peer_rate > tolerance * F.sqrt(variance), F.lit(False)
    )
    return collector_stats_df.withColumns(
        {"fault_rate": fault_rate, "peer_rate": peer_rate, "is_suspect": is_suspect}
    )
