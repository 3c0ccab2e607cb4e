"""Day-over-day changes in the feeds.

Rows are reduced to one per key and day before windowing, so window partitions are bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.model import DAILY_FEEDS, DAILY_PROFILE
from keyloom.operators.cells import (
    get_current_cells,
    get_latest_cells,
    select_cells,
    trimmed_cell_values,
)
from keyloom.operators.frames import union_all
from keyloom.operators.skew import rebalance_by
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

# The personal fields that downstream consumers track.
TRACKED_FIELDS = (
    "name",
    "company",
    "address",
    "bankcard",
    "platenum",
    "idcard",
    "telephone",
)


def daily_change_feed(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Write each change that the daily loads make to a tracked field, with old and new values, partitioned by day."""
    inputs = Inputs(spark, source)
    incoming = get_latest_cells(
        inputs.sightings(DAILY_PROFILE),
        trimmed_cell_values(TRACKED_FIELDS),
        keys=["row_key", "day"],
    )
    stored = get_current_cells(
        select_cells(inputs.cells(), DAILY_PROFILE.family, TRACKED_FIELDS)
    )
    # Stored values have a null day, so they sort first.
    values = incoming.unionByName(stored, allowMissingColumns=True)
    old_value = F.lag("value").over(
        Window.partitionBy("row_key", "qualifier").orderBy("day")
    )
    lagged = values.withColumns({"old_value": old_value, "new_value": F.col("value")})
    changes = lagged.filter(
        F.col("day").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
    by_day = rebalance_by(
        changes.select("row_key", "qualifier", "day", "old_value", "new_value"), "day"
    )
    return (
        Outputs(spark, out)
        .table("profile_changes")
        .replace(by_day, partition_by=["day"])
    )


def key_growth(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count keys per day: active, new to the profile table, retained from the previous day, and the running total."""
    inputs = Inputs(spark, source)
    feed_keys = [
        inputs.sightings(feed).select("row_key", "day") for feed in DAILY_FEEDS
    ]
    # Stored keys are treated as active on a null day, which sorts first.
    activity = union_all(
        [*feed_keys, inputs.cells().select("row_key")], pad=True
    ).distinct()
    key_window = Window.partitionBy("row_key").orderBy("day")
    lagged = activity.withColumns(
        {
            "last_day": F.lag("day").over(key_window),
            "is_new": F.row_number().over(key_window) == 1,
        }
    )
    gap_counts = lagged.groupBy("day", "last_day").agg(
        F.count("*").alias("keys"), F.count_if("is_new").alias("new")
    )
    daily_counts = gap_counts.groupBy("day").agg(
        F.sum("keys").alias("active_keys"),
        F.sum("new").alias("new_keys"),
        F.max(F.struct("last_day", "keys")).alias("shortest_gap"),
    )
    day_window = Window.orderBy("day")
    has_retained_keys = F.col("shortest_gap.last_day") == F.lag("day").over(day_window)
    return daily_counts.select(
        "day",
        "active_keys",
        "new_keys",
        F.when(has_retained_keys, F.col("shortest_gap.keys"))
        .otherwise(0)
        .alias("retained_keys"),
        F.sum("new_keys").over(day_window).alias("total_keys"),
    ).dropna(subset="day")
