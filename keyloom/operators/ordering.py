"""Order-dependent operations that avoid a window over a whole group, which would put a hot key in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero, row_index_in_partition
from keyloom.sources.scratch import materialize

# Timelines are split into buckets of 2^16 seconds. With one row per second, a bucket has at most 65,536
# rows, and 136 years span the same number of buckets.
_TIME_BUCKET_BITS = 16

# Sentinel for "now" in an as-of query: no event has a later timestamp.
MAX_TIMESTAMP = 2**63 - 1


def _preceding_window(
    partition_by: Sequence[str], *order_by: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, the zero-based global row number. `order_by` must not have ties.

    Rows are range-partitioned, numbered within each partition and materialized to fix the boundaries.
    The sizes of preceding partitions are then added from a broadcast of one row per partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    preceding_count = null_to_zero(F.sum("count").over(_preceding_window([], "_range")))
    partition_offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_start"))
    )
    joined = partitioned.join(F.broadcast(partition_offsets), "_range")
    return joined.select(
        *df.columns, (F.col("_start") + F.col("_place")).alias("position")
    )


def with_offset(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add `offset`, the number of preceding rows in the group, and `total`, the group's size.

    With `weight`, that column is summed instead of counting rows. `order_by` must not have ties.

    Rows are range-partitioned and materialized, each partition is summed independently, and the sums of
    preceding partitions are added. Only groups that cross a partition boundary need that correction, and
    a partition has at most two of those, so the broadcast is bounded by the number of partitions.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = ["_range", *within]
    corrections = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .withColumns(
            {
                "_earlier": F.sum("_size").over(_preceding_window(within, "_range")),
                "_total": F.sum("_size").over(Window.partitionBy(*within)),
            }
        )
        .filter(F.col("_size") != F.col("_total"))
    )
    return partitioned.join(F.broadcast(corrections), range_keys, "left").select(
        *df.columns,
        (
            null_to_zero("_earlier")
            + null_to_zero(
                F.sum(row_weight).over(_preceding_window(range_keys, *order_by))
            )
        ).alias("offset"),
        F.coalesce(
            "_total", F.sum(row_weight).over(Window.partitionBy(*range_keys))
        ).alias("total"),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the strictly earlier or later rows of a timeline, computable from partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(self, value: Column, partition_by: Sequence[str], order_by: str) -> Column:
        return self.aggregate(value).over(
            _preceding_window(
                partition_by, F.desc(order_by) if self.looks_ahead else order_by
            )
        )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def count_after() -> RunningAggregate:
    return RunningAggregate(
        F.lit(1),
        F.sum,
        lambda left, right: null_to_zero(left) + null_to_zero(right),
        looks_ahead=True,
    )


def with_running_aggregates(
    timeline: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_filter: Column | bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates over a timeline and return the rows that match `output_filter`.

    Keys must be non-null, with at most one row per key and second. One window runs within each time bucket
    of a key, and another over the key's bucket summaries. Buckets with no output rows contribute only
    through their summary.
    """
    # A nullable bucket would make Spark add a null filter to one side of the join, preventing scan reuse.
    bucketed = timeline.withColumns(
        {
            "_slice": F.shiftright(null_to_zero(time_column), _TIME_BUCKET_BITS),
            "_wanted": F.lit(output_filter),
        }
    )
    bucket_keys = [*keys, "_slice"]
    summaries = bucketed.groupBy(*bucket_keys).agg(
        F.bool_or("_wanted").alias("_needed"),
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()],
    )
    cross_bucket_aggs = summaries.select(
        *bucket_keys,
        "_needed",
        *[
            agg.over(F.col(name), keys, "_slice").alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    )
    running_columns = {
        name: agg.combine(
            F.col(f"_{name}"), agg.over(agg.value, bucket_keys, time_column)
        )
        for name, agg in aggregates.items()
    }
    aggregated = bucketed.join(
        cross_bucket_aggs.filter("_needed"), bucket_keys
    ).withColumns(running_columns)
    return aggregated.filter("_wanted").select(*timeline.columns, *aggregates)


def as_of(
    events: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_break: Callable = F.max,
) -> DataFrame:
    """Run a point-in-time lookup in `events` for each distinct key and timestamp in `queries`.

    Adds `event`, a struct of the timestamp and other columns of the last event at or before the query time,
    and `next_time`, the timestamp of the first event after it. `tie_break` picks among simultaneous events.
    Events and queries are unioned into one timeline, which avoids a pairwise join.
    """
    payload_columns = [
        name for name in events.columns if name not in (*keys, time_column)
    ]
    event_rows = events.select(
        *keys,
        time_column,
        F.struct(time_column, *payload_columns).alias("event"),
        F.lit(False).alias("_asked"),
    )
    query_rows = queries.select(*keys, time_column, F.lit(True).alias("_asked"))
    timeline = (
        event_rows.unionByName(query_rows, allowMissingColumns=True)
        .groupBy(*keys, time_column)
        .agg(tie_break("event").alias("event"), F.max("_asked").alias("_asked"))
    )
    event = F.col("event")
    results = with_running_aggregates(
        timeline,
        keys,
        time_column,
        F.col("_asked"),
        earlier=max_before(event),
        next_time=min_after(event[time_column]),
    )
    return results.select(
        *keys, time_column, F.coalesce(event, "earlier").alias("event"), "next_time"
    )
