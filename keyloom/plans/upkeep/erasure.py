"""Jobs that process subscriber erasure requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import subscriber_number
from keyloom.functions.numbers import null_to_zero
from keyloom.model import (
    DAILY_FEEDS,
    ERASURE_RECEIPTS,
    HISTORY,
    INDEX_TABLE,
    NUMBER,
    PROFILE_TABLE,
)
from keyloom.operators.frames import union_feeds, union_all
from keyloom.operators.skew import lookup_join, lookup_joiner
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.scratch import materialize

# (table name, key column, receipt count column) for each store.
_STORES = (
    (INDEX_TABLE, "phonenum", "documents_removed"),
    (PROFILE_TABLE, "row_key", "cells_removed"),
)


class IncompleteErasureError(RuntimeError):
    """Raised before publishing if a rewritten store still contains an erased subscriber."""


def key_erasure(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Delete the subscribers listed in "erase" requests from both stores and return a receipt.

    Subscribers are matched by number, so all key variants are deleted. Both rewritten stores are read
    back and verified before either is published. The receipt is written first, and rerunning an
    interrupted job completes the erasure. Later loads into `out` exclude every subscriber with a
    receipt. Earlier store versions still contain the rows until their `Table.unused_folders` are removed.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)
    receipt_df = materialize(read_erasure_requests(inputs))
    requested_df = receipt_df.select(NUMBER)

    staged_parts = []
    for table_name, key_column, count_column in _STORES:
        store = Rewrite(inputs, outputs, table_name)
        keyed_df = store.rows.withColumn(NUMBER, subscriber_number(key_column))
        join_requested = lookup_joiner(keyed_df, requested_df, [NUMBER])
        counts_df = (
            join_requested(keyed_df.select(NUMBER), "left_semi")
            .groupBy(NUMBER)
            .agg(F.count("*").alias(count_column))
        )
        receipt_df = receipt_df.join(counts_df, NUMBER, "left").withColumn(
            count_column, null_to_zero(count_column)
        )

        part = store.table.stage(
            join_requested(keyed_df, "left_anti").select(*store.rows.columns)
        )
        if join_requested(
            store.table.read_part(part).select(
                subscriber_number(key_column).alias(NUMBER)
            ),
            "left_semi",
        ).count():
            raise IncompleteErasureError(
                f"an erased number is still a key of the rewritten {table_name}"
            )
        staged_parts.append((store, part))

    receipts_table = outputs.table(ERASURE_RECEIPTS)
    receipt_part = receipts_table.put(receipt_df)
    for store, part in staged_parts:
        store.publish(part)
    return receipts_table.read_part(receipt_part)


def is_erasure_due(inputs: Inputs, outputs: Outputs) -> bool:
    """Return whether any requested number has no receipt yet or is still a key in either store."""
    requested_df = materialize(read_erasure_requests(inputs).select(NUMBER))
    erased_df = outputs.erased()
    if erased_df is None:
        return not requested_df.isEmpty()
    keys_df = union_all(
        inputs.table(table_name).select(subscriber_number(key_column).alias(NUMBER))
        for table_name, key_column, _ in _STORES
    )
    return (
        requested_df.join(erased_df, NUMBER, "left_anti")
        .union(keys_df.join(requested_df, NUMBER, "left_semi"))
        .count()
        > 0
    )


def erasure_residue(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the remaining source rows per erased subscriber and source table.

    Erasure only purges the two stores and only protects their folder, so a load into another folder
    would re-ingest these rows. `last_time` is the timestamp of the latest such row, or 0 if unknown.
    """
    inputs = Inputs(spark, source)
    columns = [subscriber_number("row_key").alias(NUMBER), "ts"]
    sightings_df = union_feeds(
        DAILY_FEEDS + HISTORY, lambda feed: inputs.sightings(feed).select(*columns)
    )
    residual_df = lookup_join(
        sightings_df,
        materialize(read_erasure_requests(inputs).select(NUMBER)),
        [NUMBER],
        "left_semi",
    )
    return residual_df.groupBy(NUMBER, "source_table").agg(
        F.count("*").alias("row_count"), F.max("ts").alias("last_time")
    )


def read_erasure_requests(inputs: Inputs) -> DataFrame:
    """Return (subscriber_number, term_count) for each number with an erasure request."""
    numbers_df = inputs.terms("erase").select(
        subscriber_number("attrivalue").alias(NUMBER)
    )
    return (
        numbers_df.filter(F.col(NUMBER) != "")
        .groupBy(NUMBER)
        .agg(F.count("*").alias("term_count"))
    )
