"""Streaming jobs that load or query the reverse index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.model import (
    BATCH_SIZE,
    DAILY_VID,
    ENTRY_COLUMNS,
    INDEXED_FEEDS,
    VALUE_COLUMNS,
)
from keyloom.operators.documents import (
    unpivot_attributes,
    to_index_entries,
    with_document_id,
)
from keyloom.operators.frames import union_all
from keyloom.operators.skew import lookup_join
from keyloom.plans.loads.index import extract_index_entries
from keyloom.sources.inputs import Source, exclude_erased
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize
from keyloom.streaming.runner import (
    Pace,
    StreamInputs,
    read_or_empty,
    run,
    aggregate_with_new_flag,
)


def stream_index_load(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream documents into the index as an alternative to the daily load, and return them with their day.

    Rows are deduplicated within each `day`, no matter how late a duplicate arrives.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    attributes = union_all(
        unpivot_attributes(inputs.accepted(feed), feed, ["phonenum", "time", "day"])
        for feed in INDEXED_FEEDS
    )
    deduplicated_df = aggregate_with_new_flag(attributes, attributes.columns).filter(
        "is_new"
    )
    documents = with_document_id(
        to_index_entries(
            inputs.with_key_and_time(deduplicated_df, DAILY_VID), keep=["day"]
        )
    )
    documents = documents.withColumnRenamed("day", "_day")
    index = outputs.index()

    def append_batch(batch_df: DataFrame, load_name: str) -> None:
        if load_name in index.loads():
            # Already published, but the state store only commits once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            index.put(
                exclude_erased(batch_df, "phonenum", outputs.erased()),
                load_name,
                rows_per_file=BATCH_SIZE,
            )

    run(documents, outputs, "stream-index", pace, index, append_batch)
    # `_day` is a metadata column that batch-loaded documents in the same index do not have.
    return (
        read_or_empty(index, documents.schema)
        .dropna(subset="_day")
        .withColumnRenamed("_day", "day")
    )


def stream_new_values(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the first occurrence of each account value that is not yet indexed for its subscriber.

    Streaming state holds only values from the feed. Values first seen in a batch are looked up in the
    index, which is scanned but not shuffled as long as those values are few enough to broadcast.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    index_df = (
        inputs.index()
        .filter(F.col("attriname").isin(*DAILY_VID.labels.values()))
        .select(*ENTRY_COLUMNS)
    )
    state_df = aggregate_with_new_flag(
        extract_index_entries(inputs, [DAILY_VID]),
        ENTRY_COLUMNS,
        F.min("date").alias("date"),
    )
    new_entries = state_df.filter("is_new").select(*ENTRY_COLUMNS, "date")
    table = outputs.table("new_values")

    def append_batch(batch_df: DataFrame, load_name: str) -> None:
        # Cache the batch so the optimizer knows its size.
        batch_df.cache().count()
        try:
            existing_entries = index_df.join(
                batch_df, list(ENTRY_COLUMNS), "left_semi"
            ).distinct()
            table.put(
                batch_df.join(existing_entries, list(ENTRY_COLUMNS), "left_anti"),
                load_name,
            )
        finally:
            batch_df.unpersist()

    run(new_entries, outputs, "new-values", pace, table, append_batch)
    return read_or_empty(table, new_entries.schema)


def stream_standing_lookups(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the hit count and the first and last event time for each exact-match search term.

    The hits table is the only state, so nothing is stored for values that match no term.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    terms = inputs.terms("exact").select("term_id", *VALUE_COLUMNS)
    search_values = materialize(terms.select(*VALUE_COLUMNS).distinct())
    table = outputs.table("standing_hits")
    aggregates = [
        F.sum("hit_count").alias("hit_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]

    def merge_batch(batch_df: DataFrame, load_name: str) -> None:
        if load_name in table.loads():
            return
        matches = batch_df.join(search_values, list(VALUE_COLUMNS), "left_semi")
        hits = lookup_join(
            terms, matches.groupBy(*VALUE_COLUMNS).agg(*aggregates), VALUE_COLUMNS
        ).drop(*VALUE_COLUMNS)
        if table.exists():
            hits = hits.unionByName(table.read()).groupBy("term_id").agg(*aggregates)
        table.publish(table.stage(hits, load_name))

    events = extract_index_entries(inputs, INDEXED_FEEDS).selectExpr(
        *VALUE_COLUMNS, "1L AS hit_count", "date AS first_time", "date AS last_time"
    )
    run(events, outputs, "standing-lookups", pace, table, merge_batch)
    return read_or_empty(
        table, "term_id bigint, hit_count bigint, first_time bigint, last_time bigint"
    )
