"""Streaming feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import is_feed_key
from keyloom.functions.text import trim
from keyloom.functions.times import hour_start
from keyloom.model import DAILY_FEEDS
from keyloom.operators.frames import union_feeds
from keyloom.sources.inputs import Source
from keyloom.sources.outputs import Outputs
from keyloom.streaming.runner import (
    Pace,
    StreamInputs,
    read_or_empty,
    run,
    aggregate_with_new_flag,
)

_HOUR_KEYS = ("source_table", "hour_start")
_SCHEMA = "source_table string, hour_start bigint, row_count bigint, rejected_count bigint, key_count bigint"


def stream_hourly_feed_health(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain exact counts of rows, rejected rows and distinct keys per feed and event-time hour.

    Rows without a timestamp are grouped under a null hour. State holds one entry per hour and key, rather
    than a set of keys per hour, so a high-volume hour is distributed across all tasks.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    events = union_feeds(
        DAILY_FEEDS, lambda feed: inputs.feed(feed).select("phonenum", "time")
    ).select(
        "source_table",
        hour_start(F.col("time")).alias("hour_start"),
        F.when(is_feed_key("phonenum"), trim("phonenum")).alias("key"),
    )
    # Each row counts toward both the hourly totals (stored under the empty key) and its own key's entry.
    key = F.col("key")
    exploded_df = events.withColumn("entry", F.explode(F.array(F.lit(""), key))).dropna(
        subset="entry"
    )
    state_df = aggregate_with_new_flag(
        exploded_df,
        [*_HOUR_KEYS, "entry"],
        F.count("*").alias("row_count"),
        F.count_if(key.isNull()).alias("rejected_count"),
    )
    is_total = F.col("entry") == ""
    updates = state_df.filter(is_total | F.col("is_new")).select(
        *_HOUR_KEYS,
        "row_count",
        "rejected_count",
        (~is_total).cast("bigint").alias("key_count")
    )
    table = outputs.table("feed_health")

    def merge_batch(batch_df: DataFrame, load_name: str) -> None:
        if load_name in table.loads():
            # Already counted, but the state store only commits once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        combined_df = batch_df.unionByName(table.read()) if table.exists() else batch_df
        # Totals never decrease and are at least any per-key count, so the maximum is the current hourly total.
        hourly_counts = combined_df.groupBy(*_HOUR_KEYS).agg(
            F.max("row_count").alias("row_count"),
            F.max("rejected_count").alias("rejected_count"),
            F.sum("key_count").alias("key_count"),
        )
        table.publish(table.stage(hourly_counts, load_name))

    run(updates, outputs, "feed-health", pace, table, merge_batch)
    return read_or_empty(table, _SCHEMA)
