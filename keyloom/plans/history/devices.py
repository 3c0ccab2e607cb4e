"""Subscriber device history and point-in-time device lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import trim
from keyloom.functions.times import SECONDS_PER_DAY
from keyloom.model import DAILY_HARDWARE, DAILY_VID
from keyloom.operators.frames import filter_not_null
from keyloom.operators.ordering import (
    as_of,
    count_after,
    max_before,
    min_after,
    with_running_aggregates,
)
from keyloom.operators.skew import lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import materialize


def device_history(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each subscriber's devices as consecutive validity periods (SCD Type 2).

    A device that reappears starts a new period. `valid_to` is the start of the next period, or null.
    `sighting_count` counts distinct timestamps.
    """
    sightings = _select_timestamped_values(
        Inputs(spark, source).sightings(DAILY_HARDWARE), "imei"
    ).filter(F.col("imei") != "")
    timeline = sightings.groupBy("row_key", "time").agg(F.max("imei").alias("imei"))
    lagged = with_running_aggregates(
        timeline,
        ["row_key"],
        "time",
        previous=max_before(F.struct("time", "imei")),
        later=count_after(),
    )
    changes = lagged.filter(~F.col("previous.imei").eqNullSafe(F.col("imei")))
    period_starts = materialize(
        changes.select(
            "row_key", "time", "imei", (F.col("later") + 1).alias("remaining")
        )
    )
    periods = with_running_aggregates(
        period_starts,
        ["row_key"],
        "time",
        following=min_after(F.struct("time", "remaining")),
    )
    return periods.select(
        "row_key",
        F.col("time").alias("valid_from"),
        F.col("following.time").alias("valid_to"),
        "imei",
        (F.col("remaining") - null_to_zero("following.remaining")).alias(
            "sighting_count"
        ),
    )


def account_device_as_of(
    spark: SparkSession, source: Source | str, max_age: int = SECONDS_PER_DAY
) -> DataFrame:
    """As-of join each distinct app sighting to the latest device reported at most `max_age` seconds before it."""
    inputs = Inputs(spark, source)
    apps = materialize(
        _select_timestamped_values(inputs.sightings(DAILY_VID), "appname").distinct()
    )
    devices = as_of(
        _select_timestamped_values(inputs.sightings(DAILY_HARDWARE), "imei"),
        apps,
        ["row_key"],
        "time",
    )
    recent_devices = devices.filter(
        F.try_subtract("time", "event.time") <= max_age
    ).select("row_key", "time", "event.imei", F.col("event.time").alias("device_time"))
    joined = lookup_join(apps, recent_devices, ["row_key", "time"], "left")
    return joined.select("row_key", "time", "appname", "imei", "device_time")


def _select_timestamped_values(sightings: DataFrame, field: str) -> DataFrame:
    """Select (row_key, time, trimmed field) from the rows where both `time` and the field are non-null."""
    return filter_not_null(sightings, "time", field).select(
        "row_key", "time", trim(field).alias(field)
    )
