"""Merge strategies for the profile table, as alternatives to the default last-write-wins load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import ProfileOptions
from keyloom.model import (
    ACCOUNT_HISTORY,
    CELL_KEY_COLUMNS,
    DAILY_FEEDS,
    DAILY_HARDWARE,
    DAILY_PROFILE,
    DAILY_VID,
    DEFAULT_DAY,
    PROFILE_TABLE,
    RAW_PROFILE,
    TRACKED_DEVICE_FIELDS,
    Feed,
)
from keyloom.operators.cells import (
    raw_cell_values,
    to_profile_rows,
    latest,
    get_latest_cells,
    select_cells,
    trimmed_cell_values,
)
from keyloom.operators.frames import union_all
from keyloom.operators.records import ValidatedRecords
from keyloom.operators.versions import FROM_FEED, FamilyUpdate, merge_versions
from keyloom.plans.loads.profiles import (
    enforce_strict_mode,
    validate_feeds,
    write_quarantine,
)
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.scratch import materialize_counted
from keyloom.sources.table import LOAD

# Default timestamp for events without one, unless the caller overrides it: 31 May 2018, 00:00 UTC.
DEFAULT_LOAD_TIME = 1_527_724_800


def profile_store_upsert(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Upsert one day's account fields, rewriting the profile table with current values only.

    Incoming values overwrite stored ones regardless of timestamps. `action` indicates whether a cell was
    "inserted", "updated", "unchanged" (received with the same value) or "kept" (absent from the feed).
    """
    inputs, store = _open_profile_rewrite(spark, source, out)
    fields = [name for name in inputs.feed(DAILY_VID).columns if name != "day"]
    incoming = to_profile_rows(
        get_latest_cells(inputs.sightings(DAILY_VID, day), trimmed_cell_values(fields)),
        DAILY_VID.family,
    )
    combined = incoming.withColumnRenamed("value", "new").unionByName(
        store.rows, allowMissingColumns=True
    )
    combined = combined.fillna({LOAD: store.table.version().number + 1})
    order = ["ts", LOAD]
    merged = combined.groupBy(*CELL_KEY_COLUMNS).agg(
        latest("new", order).alias("new"), latest("value", order).alias("old")
    )
    new, old = F.col("new"), F.col("old")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new["value"] == old["value"], "unchanged")
        .otherwise("updated")
    )
    resolved = F.coalesce(new, old)
    cells = merged.select(
        *CELL_KEY_COLUMNS,
        *(resolved[name].alias(name) for name in ("value", "ts", LOAD)),
        action.alias("action"),
    )
    return store.replace(cells, notes=["action"]).drop("ts")


def backfill_gap_fill(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Insert the historical personal fields that have no version in the profile table, and return them.

    This is a safe, insert-only alternative to a backfill: historical data never overwrites a stored value.
    """
    inputs, store = _open_profile_rewrite(spark, source, out)
    family = RAW_PROFILE.family
    fields = RAW_PROFILE.fields
    history_cells = get_latest_cells(
        inputs.sightings(RAW_PROFILE), raw_cell_values(fields)
    )
    existing_keys = (
        select_cells(store.rows, family, fields)
        .select("row_key", "qualifier")
        .distinct()
    )
    missing_cells = to_profile_rows(
        history_cells.join(existing_keys, existing_keys.columns, "left_anti"), family
    )
    return store.extend(missing_cells)


def versioned_cell_merge(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str | None = None,
    load_time: int = DEFAULT_LOAD_TIME,
    feed: Feed = DAILY_HARDWARE,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Merge one day or all days of a feed as cells versioned by event time, without type conversion.

    A late-arriving row becomes an older version instead of masking a newer value. On equal timestamps, the feed
    takes precedence over the store. The table records each version's `origin`, so days can be merged individually
    in any order. `fields` defaults to the tracked fields for the device feed and to all fields for other feeds.
    Returns all versions in the feed's column family, with `is_current` set on each cell's latest version.
    """
    inputs, store = _open_profile_rewrite(spark, source, out)
    fields = fields or (
        TRACKED_DEVICE_FIELDS if feed == DAILY_HARDWARE else feed.fields
    )
    is_target_family = F.col("family") == feed.family
    update = _build_timestamped_update(
        inputs.sightings(feed, day), trimmed_cell_values(fields), load_time
    )
    merged = merge_versions(store.rows.filter(is_target_family), {feed.family: update})

    family_part = store.table.stage(merged, notes=["is_current"])
    store.table.publish(
        store.table.stage(store.rows.filter(~is_target_family)), family_part
    )
    origin = F.when(F.col(FROM_FEED), "feed").otherwise("store").alias("origin")
    return store.table.read_part(family_part).select(
        "row_key", "qualifier", "ts", "value", origin, "is_current"
    )


def versioned_profile_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str | None = None,
    load_time: int = DEFAULT_LOAD_TIME,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Convert one day or all days of the feeds to their latest schemas, and merge each value as a timestamped version.

    This enables point-in-time reads of each column family. The load merges into the profile table in `out`, falling
    back to the source's if none exists. Ties are resolved as in `versioned_cell_merge`, so loads are idempotent
    and independent of day order. Invalid records are handled as in `daily_profile_load`. Returns all cell versions
    in the table, with `is_current` set on each cell's latest version.
    """
    outputs = Outputs(spark, out)
    inputs, store = _open_profile_rewrite(
        spark, outputs.continued(source), outputs.folder
    )
    records_by_family = validate_feeds(inputs, feeds, day, options)
    enforce_strict_mode(records_by_family, options)

    updates = {
        family: _build_timestamped_update(
            validated.rows.filter(~validated.is_faulty), validated.values, load_time
        )
        for family, validated in records_by_family.items()
    }
    part = store.table.stage(merge_versions(store.rows, updates), notes=["is_current"])
    write_quarantine(
        outputs,
        f"versioned-{day or 'all'}-{'-'.join(records_by_family)}",
        _get_rejected_records(records_by_family),
    )
    store.table.publish(part)
    return store.table.read_part(part).select(
        *CELL_KEY_COLUMNS, "ts", "value", "is_current"
    )


def profile_full_rebuild(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Rebuild the personal and account column families as if loading the history and then every day in order.

    The result is computed in a single aggregation per family. `origin` indicates whether
    a value came from a "daily" feed or the "raw" history.
    """
    outputs = Outputs(spark, out)
    inputs = outputs.inputs(source)
    profiles = outputs.profiles()
    profiles.begin()
    cells = union_all(
        [
            _rebuild_family(inputs, DAILY_PROFILE, [RAW_PROFILE]),
            _rebuild_family(inputs, DAILY_VID, ACCOUNT_HISTORY),
        ]
    )
    return profiles.replace(cells, notes=["origin"]).drop("family", "ts")


def _open_profile_rewrite(
    spark: SparkSession, source: Source | str, out: str | None
) -> tuple[Inputs, Rewrite]:
    outputs = Outputs(spark, out)
    inputs = outputs.inputs(source)
    return inputs, Rewrite(inputs, outputs, PROFILE_TABLE)


def _build_timestamped_update(
    events: DataFrame, values: Mapping[str, Column], load_time: int
) -> FamilyUpdate:
    return FamilyUpdate(
        events.withColumn(
            "ts", F.when(F.col("ts") == 0, load_time).otherwise(F.col("ts"))
        ),
        values,
    )


def _get_rejected_records(
    records_by_family: Mapping[str, ValidatedRecords],
) -> DataFrame | None:
    """Return a `refusal` struct with a `copies` count for each distinct invalid record, or None if all are valid.

    This uses a separate scan, since splitting valid and invalid rows in one write would make Spark sort all versions.
    """
    invalid_dfs = [
        validated.rows.filter(validated.is_faulty).select(
            validated.refusal.alias("refusal")
        )
        for validated in records_by_family.values()
    ]
    rejection_counts = union_all(invalid_dfs, pad=True).groupBy("refusal").count()
    rejection = F.col("refusal").withField("copies", F.col("count")).alias("refusal")
    rejected_df, row_count = materialize_counted(rejection_counts.select(rejection))
    return rejected_df if row_count else None


def _rebuild_family(
    inputs: Inputs, daily_feed: Feed, history_feeds: Sequence[Feed]
) -> DataFrame:
    # History rows have a null day, which sorts before any other day. `moment` preserves their sub-second precision.
    daily_df = inputs.sightings(daily_feed).withColumns(
        {**trimmed_cell_values(daily_feed.fields), "moment": F.col("time")}
    )
    update_micros = F.unix_micros(F.col("updatetime").cast("timestamp"))
    history_dfs = [
        inputs.sightings(feed).withColumn("moment", update_micros)
        for feed in history_feeds
    ]
    order = ["day", "moment", "ts"]
    cells = get_latest_cells(
        union_all([daily_df, *history_dfs], pad=True),
        raw_cell_values(daily_feed.fields),
        order=order,
    )
    origin = F.when(F.col("day").isNull(), "raw").otherwise("daily")
    return cells.select(
        "row_key",
        F.lit(daily_feed.family).alias("family"),
        "qualifier",
        "value",
        "ts",
        origin.alias("origin"),
    )
