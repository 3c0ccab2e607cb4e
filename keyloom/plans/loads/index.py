"""Load jobs for the reverse index, which maps attribute values to subscribers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.config import IndexOptions
from keyloom.model import (
    DEFAULT_DAY,
    DOCUMENT_COLUMNS,
    ENTRY_COLUMNS,
    HISTORY,
    INDEX_TABLE,
    INDEXED_FEEDS,
    Feed,
)
from keyloom.operators.documents import (
    unpivot_attributes,
    unpivot_distinct_attributes,
    to_index_entries,
    with_document_id,
)
from keyloom.operators.frames import union_all
from keyloom.operators.shaping import conform_to_schema
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.table import LOAD, Table


class IndexLoadResult(NamedTuple):
    """The documents published by a load, and the document count per source table."""

    documents: DataFrame
    counts: Mapping[str, int]


def daily_index_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Load one day's device, personal and account events into the index, and return the documents.

    Each searchable value in a row with a valid key becomes one document, conformed to the index's latest
    registered schema. A rerun replaces that day's documents without affecting other loads.
    """
    outputs = Outputs(spark, out)
    return load_index(
        outputs.inputs(source), outputs, INDEXED_FEEDS, day, options
    ).documents


def backfill_index_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Backfill the index from the full history using converted keys, and return the documents.

    A rerun replaces the previous backfill without affecting the daily loads.
    """
    outputs = Outputs(spark, out)
    return load_index(outputs.inputs(source), outputs, HISTORY, None, options).documents


def index_store_upsert(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """Upsert one day into the existing index, deduplicating by document ID.

    Incoming documents take precedence over stored ones, and ties go to the latest date. `action` indicates
    whether an ID was "inserted", "replaced" or "kept".
    """
    outputs = Outputs(spark, out)
    inputs = outputs.inputs(source)
    store = Rewrite(inputs, outputs, INDEX_TABLE)
    incoming = with_document_id(
        extract_index_entries(inputs, INDEXED_FEEDS, day)
    ).withColumn("incoming", F.lit(True))
    stored = store.rows.select(*DOCUMENT_COLUMNS).withColumn("incoming", F.lit(False))
    merged = (
        incoming.unionByName(stored)
        .groupBy("id")
        .agg(
            F.max(
                F.struct("incoming", "date", "attrivalue", "phonenum", "attriname")
            ).alias("winner"),
            F.min("incoming").alias("is_new"),
        )
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("winner.incoming"), "replaced")
        .otherwise("kept")
    )
    documents = merged.select(
        *[f"winner.{name}" for name in ENTRY_COLUMNS],
        "id",
        "winner.date",
        action.alias("action"),
    )
    return store.replace(documents, notes=["action"])


def index_full_rebuild(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Rebuild the index from the history and all days, keeping one document per subscriber, attribute and value."""
    outputs = Outputs(spark, out)
    index = outputs.index()
    index.begin()
    all_entries = extract_index_entries(outputs.inputs(source), INDEXED_FEEDS + HISTORY)
    latest_entries = all_entries.groupBy(*ENTRY_COLUMNS).agg(
        F.max("date").alias("date")
    )
    return index.replace(with_document_id(latest_entries)).drop("id")


def load_index(
    inputs: Inputs,
    outputs: Outputs,
    feeds: Sequence[Feed],
    day: str | None,
    options: IndexOptions,
) -> IndexLoadResult:
    """Write the documents for one day or for the history, with at most `options.batch_size` rows per file."""
    target_schema = inputs.registry.latest(options.subject).spark_type()
    index = outputs.index(options.table)
    load_name = "backfill" if day is None else f"daily-{day}"

    def read_entries(feed: Feed) -> DataFrame:
        if options.drop_repeats:
            return extract_index_entries(inputs, [feed], day)
        return to_index_entries(read_feed_attributes(inputs, feed, day))

    entries = union_all(
        read_entries(feed).withColumn("feed_no", F.lit(i))
        for i, feed in enumerate(feeds)
    )
    if options.drop_repeats:
        entries = entries.groupBy(*ENTRY_COLUMNS, "date").agg(
            F.min("feed_no").alias("feed_no")
        )
    entries = _exclude_already_loaded(index, load_name, entries)
    observation = Observation()
    metrics = [
        F.count_if(F.col("feed_no") == i).alias(feed.table)
        for i, feed in enumerate(feeds)
    ]
    documents = conform_to_schema(
        with_document_id(entries, options.id_basis).observe(observation, *metrics),
        target_schema,
    )

    part = index.put(documents, load_name, rows_per_file=options.batch_size)
    return IndexLoadResult(index.read_part(part), observation.get)


def read_feed_attributes(
    inputs: Inputs, feed: Feed, day: str | None = None
) -> DataFrame:
    """Unpivot a feed's accepted records into distinct attribute rows, and add `row_key` and `ts`."""
    return inputs.with_key_and_time(
        unpivot_distinct_attributes(inputs.accepted(feed, day), feed), feed
    )


def extract_index_entries(
    inputs: Inputs, feeds: Sequence[Feed], day: str | None = None
) -> DataFrame:
    """Return (phonenum, attriname, attrivalue, date) for every searchable value in every row, including duplicates."""
    return to_index_entries(
        union_all(
            unpivot_attributes(inputs.sightings(feed, day), feed, ["row_key", "ts"])
            for feed in feeds
        )
    )


def _exclude_already_loaded(
    index: Table, load_name: str, incoming: DataFrame
) -> DataFrame:
    """Drop already indexed entries if a rewrite has merged an earlier run of this load with other rows.

    That run's rows can no longer be replaced, so only missing entries are added. Otherwise all entries are returned.
    """
    version = index.version()
    if (
        load_name not in version.loads
        or (load_number := version.loads[load_name]["load"]) > version.blended_until
    ):
        return incoming
    existing = (
        index.read(bookkeeping=True)
        .filter(F.col(LOAD) != load_number)
        .select(*ENTRY_COLUMNS, "date")
        .distinct()
    )
    return incoming.join(existing, existing.columns, "left_anti")
