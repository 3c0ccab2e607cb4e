"""Load jobs for the profile table, which stores each subscriber's fields as cells in one column family per feed."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import ProfileOptions
from keyloom.model import ACCOUNT_HISTORY, DAILY_FEEDS, DEFAULT_DAY, RAW_PROFILE, Feed
from keyloom.operators.cells import raw_cell_values, to_profile_rows, get_latest_cells
from keyloom.operators.frames import union_feeds, union_all
from keyloom.operators.records import (
    ValidatedRecords,
    raise_if_invalid,
    validate_against_schema,
    validate_sizes,
)
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

QUARANTINE = "profile_quarantine"


class ProfileLoadResult(NamedTuple):
    """The cells published by a load, and the record count (one record per key and column family)."""

    cells: DataFrame
    records: int


def daily_profile_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Convert one day of all four feeds to their latest schemas, upsert the cells, and return them.

    Every schema is validated against its table before anything is written. If a cell has several values,
    the one from the latest event is used. Fields missing from the day keep their stored values. Records with
    an invalid number or an oversized value go to the `profile_quarantine` table instead, deduplicated and with
    their occurrence count in `copies`.
    """
    outputs = Outputs(spark, out)
    return load_daily_profiles(outputs.inputs(source), outputs, day, options).cells


def backfill_profile_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Upsert the historical personal records using converted keys, and return their cells.

    Unlike daily values, these are stored without trimming or type conversion.
    """
    outputs = Outputs(spark, out)
    return load_history_profiles(
        outputs.inputs(source), outputs, [RAW_PROFILE], options
    ).cells


def backfill_account_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    options: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Upsert both account history tables with equal precedence, and return their cells."""
    outputs = Outputs(spark, out)
    return load_history_profiles(
        outputs.inputs(source), outputs, ACCOUNT_HISTORY, options
    ).cells


def load_daily_profiles(
    inputs: Inputs, outputs: Outputs, day: str, options: ProfileOptions
) -> ProfileLoadResult:
    """Upsert one day of every feed as a single load."""
    return _upsert(
        outputs,
        f"daily-{day}",
        validate_feeds(inputs, DAILY_FEEDS, day, options),
        options,
    )


def validate_feeds(
    inputs: Inputs, feeds: Sequence[Feed], day: str | None, options: ProfileOptions
) -> dict[str, ValidatedRecords]:
    """Validate and convert each feed's events using its family's latest schema; raise if a schema is incompatible."""
    records_by_family = {}
    for feed in feeds:
        schema = inputs.registry.latest(feed.family)
        source_columns = inputs.feed(feed).columns
        schema.check_loadable(source_columns)
        events = inputs.sightings(feed, day).withColumn(
            "source_table", F.lit(feed.table)
        )
        records_by_family[feed.family] = validate_against_schema(
            events, ["source_table", *source_columns], schema, options.max_cell_bytes
        )
    return records_by_family


def load_history_profiles(
    inputs: Inputs, outputs: Outputs, feeds: Sequence[Feed], options: ProfileOptions
) -> ProfileLoadResult:
    """Upsert history tables that share a column family."""
    family, fields = feeds[0].family, feeds[0].fields
    source_columns = ["phonenum", *fields, "updatetime"]
    events = inputs.with_key_and_time(
        union_feeds(feeds, lambda feed: inputs.accepted(feed).select(*source_columns)),
        feeds[0],
    )
    values = {"phonenum": F.col("row_key"), **raw_cell_values([*fields, "time"])}
    validated = validate_sizes(
        events, ["source_table", *source_columns], values, options.max_cell_bytes
    )
    return _upsert(outputs, f"backfill-{family}", {family: validated}, options)


def enforce_strict_mode(
    records_by_family: Mapping[str, ValidatedRecords], options: ProfileOptions
) -> None:
    if options.strict:
        raise_if_invalid(
            union_all(
                (validated.faulty() for validated in records_by_family.values()),
                pad=True,
            )
        )


def write_quarantine(
    outputs: Outputs, load_name: str, rejected_df: DataFrame | None
) -> None:
    """Write a load's rejected records to the quarantine table, replacing any from an earlier run of that load."""
    quarantine = outputs.table(QUARANTINE)
    if rejected_df is not None:
        quarantine.put(rejected_df.select("refusal.*"), load_name)
    elif load_name in quarantine.loads():
        quarantine.put(quarantine.read().limit(0), load_name)


def _upsert(
    outputs: Outputs,
    load_name: str,
    records_by_family: Mapping[str, ValidatedRecords],
    options: ProfileOptions,
) -> ProfileLoadResult:
    """Quarantine the invalid records, then publish the cells of the valid ones. Both come from a single scan."""
    enforce_strict_mode(records_by_family, options)
    incoming = union_all(
        (
            _build_incoming_cells(family, validated)
            for family, validated in records_by_family.items()
        ),
        pad=True,
    )
    metrics = [
        metric
        for family, validated in records_by_family.items()
        for metric in _family_metrics(family, validated.key_qualifier)
    ]
    profiles = outputs.profiles(options.table)
    part, rejected_df = profiles.stage_unless(incoming, "refusal", load_name, metrics)
    write_quarantine(outputs, load_name, rejected_df)
    profiles.add(part)
    return ProfileLoadResult(
        profiles.read_part(part),
        sum(part.report[f"{family}_rows"] for family in records_by_family),
    )


def _build_incoming_cells(family: str, validated: ValidatedRecords) -> DataFrame:
    """Return the latest cells of the valid records, plus one row with a `refusal` per distinct invalid record."""
    records = validated.rows.withColumn("refusal", validated.refusal)
    cells = get_latest_cells(
        records, validated.values, keys=["row_key", "refusal"], count_as="copies"
    )
    cells = cells.filter(
        F.isnull("refusal") | (F.col("qualifier") == validated.key_qualifier)
    )
    cells_with_counts = cells.withColumn(
        "refusal", F.col("refusal").withField("copies", F.col("copies"))
    )
    return to_profile_rows(cells_with_counts, family, keep=["refusal"])


def _family_metrics(family: str, key_qualifier: str) -> list[Column]:
    """Build a family's row count and sample key metrics from its key cells, since each written row has exactly one."""
    is_key_cell = (
        (F.col("family") == family)
        & (F.col("qualifier") == key_qualifier)
        & F.isnull("refusal")
    )
    row_key = F.when(is_key_cell, F.col("row_key"))
    return [
        F.count(row_key).alias(f"{family}_rows"),
        F.min(row_key).alias(f"{family}_sample_key"),
    ]
