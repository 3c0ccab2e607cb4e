"""Catch-up loads for feed days that have not been processed yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import IndexOptions, ProfileOptions
from keyloom.model import (
    CELL_KEY_COLUMNS,
    DAILY_FEEDS,
    DAILY_HARDWARE,
    INDEXED_FEEDS,
    TRACKED_DEVICE_FIELDS,
    Feed,
)
from keyloom.operators.cells import (
    to_profile_rows,
    get_latest_cells,
    trimmed_cell_values,
)
from keyloom.operators.frames import filter_not_null, union_all
from keyloom.plans.loads.index import load_index
from keyloom.plans.loads.profiles import load_daily_profiles
from keyloom.plans.upkeep.erasure import is_erasure_due, key_erasure
from keyloom.sources.inputs import Inputs, RawDay, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import create_literal_df
from keyloom.sources.table import Table

DEVICE_PROFILES = "device_profiles"
CATCH_UP_REPORT = "catch_up_report"

# Sanity limit (over two centuries of days). More distinct values than this means the day column holds invalid data.
_MAX_DAYS = 100_000


def catch_up_stores(
    spark: SparkSession, source: Source | str, out: str, max_days: int | None = None
) -> list[str]:
    """Load the days missing from the index or the profile table in `out`, oldest first, and return them.

    A store that does not exist in `out` is initialized from the source. Erasure requests are applied first, and
    their receipts exclude those subscribers from all later loads. Each store commits a day atomically with its
    completion marker, so a restart resumes where the last run stopped. The `catch_up_report` table
    records the counts written for each day.
    """
    outputs = Outputs(spark, out)
    index = outputs.index()
    profiles = outputs.profiles()
    if not (index.exists() and profiles.exists()) or is_erasure_due(
        Inputs(spark, outputs.continued(source)), outputs
    ):
        key_erasure(spark, outputs.continued(source), outputs.folder)

    inputs = outputs.inputs(source)
    completed_index_loads = index.loads()
    completed_profile_loads = profiles.loads()
    feed_days = _list_feed_days(inputs, DAILY_FEEDS)
    missing_days = [
        day
        for day in feed_days
        if f"daily-{day}" not in completed_index_loads & completed_profile_loads
    ][:max_days]
    for day in missing_days:
        if f"daily-{day}" not in completed_index_loads:
            load_index(inputs, outputs, INDEXED_FEEDS, day, IndexOptions())
        if f"daily-{day}" not in completed_profile_loads:
            load_daily_profiles(inputs, outputs, day, ProfileOptions())

    index_stats = index.version().loads
    profile_stats = profiles.version().loads
    report_rows = [
        (
            day,
            index_stats[load_name]["rows"],
            profile_stats[load_name]["rows"],
            profile_stats[load_name]["refused"],
        )
        for day in feed_days
        if (load_name := f"daily-{day}") in index_stats and load_name in profile_stats
    ]
    schema = (
        "day string, document_count bigint, cell_count bigint, refused_count bigint"
    )
    outputs.table(CATCH_UP_REPORT).replace(
        create_literal_df(spark, report_rows, schema).coalesce(1)
    )
    return missing_days


def stores_catch_up(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Load all missing days into both stores, and return the document and cell counts per key.

    Existing data is preserved, except for erased subscribers, who are permanently excluded.
    """
    outputs = Outputs(spark, out)
    catch_up_stores(spark, source, outputs.folder)
    documents = (
        outputs.index()
        .read()
        .select(F.col("phonenum").alias("row_key"), F.lit(True).alias("is_document"))
    )
    cells = (
        outputs.profiles()
        .read()
        .select(*CELL_KEY_COLUMNS)
        .distinct()
        .select("row_key", F.lit(False))
    )
    return (
        documents.union(cells)
        .groupBy("row_key")
        .agg(
            F.count_if("is_document").alias("document_count"),
            F.count_if(~F.col("is_document")).alias("cell_count"),
        )
    )


def catch_up(
    spark: SparkSession, source: Source | str, out: str, max_days: int | None = None
) -> list[str]:
    """Load the device feed days missing from the device profile table, oldest first, and return them.

    Each day is committed atomically with its completion marker, so a restart skips completed days
    and retries an incomplete one, and readers never see a partially loaded day.
    """
    outputs = Outputs(spark, out)
    inputs = outputs.inputs(source)
    table = _open_device_profiles(outputs)
    days = _find_missing_days(inputs, table)[:max_days]
    _load_days(inputs, table, days)
    return days


def daily_catch_up_restart(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Catch up in two passes, resuming the second from the table's metadata alone, and return the table.

    Later days overwrite earlier ones regardless of timestamps. The result does not depend on the restart point.
    """
    outputs = Outputs(spark, out)
    inputs = outputs.inputs(source)
    table = _open_device_profiles(outputs)
    days = _find_missing_days(inputs, table)
    _load_days(inputs, table, days[: len(days) // 2])
    catch_up(spark, source, outputs.folder)
    if not table.exists():
        return create_literal_df(
            spark,
            [],
            "row_key string, qualifier string, value string, day string, ts bigint",
        )
    return table.read().select("row_key", "qualifier", "value", "day", "ts")


def _open_device_profiles(outputs: Outputs) -> Table:
    return outputs.table(DEVICE_PROFILES, CELL_KEY_COLUMNS, precedence="day")


def _find_missing_days(inputs: Inputs, table: Table) -> list[str]:
    completed_loads = table.loads()
    return [
        day
        for day in _list_feed_days(inputs, [DAILY_HARDWARE])
        if f"daily-{day}" not in completed_loads
    ]


def _list_feed_days(inputs: Inputs, feeds: Sequence[Feed]) -> list[RawDay]:
    days = (
        filter_not_null(
            union_all(inputs.feed(feed).select("day") for feed in feeds), "day"
        )
        .distinct()
        .take(_MAX_DAYS + 1)
    )
    if len(days) > _MAX_DAYS:
        raise ValueError(f"the feeds name more than {_MAX_DAYS} days")
    return sorted(RawDay(row.day) for row in days)


def _load_days(inputs: Inputs, table: Table, days: Sequence[str]) -> None:
    # Reuse one plan for all days: Spark pushes the day predicate down to the scan.
    cells = get_latest_cells(
        inputs.sightings(DAILY_HARDWARE),
        trimmed_cell_values(TRACKED_DEVICE_FIELDS),
        keys=["row_key", "day"],
    )
    cells = to_profile_rows(cells, DAILY_HARDWARE.family, keep=["day"])
    for day in days:
        table.put(cells.filter(F.col("day") == day), f"daily-{day}")
