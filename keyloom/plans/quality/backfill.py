"""Dry-run reports to review before running a backfill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import history_key, history_key_outcome
from keyloom.functions.numbers import null_to_zero
from keyloom.model import (
    ACCOUNT_FIELDS,
    ACCOUNT_HISTORY,
    ENTRY_COLUMNS,
    HISTORY,
    MAX_CELL_BYTES,
    RAW_USERNAMES,
    Feed,
)
from keyloom.operators.cells import (
    raw_cell_values,
    get_current_cells,
    get_latest_cells,
    select_cells,
)
from keyloom.operators.documents import to_index_entries
from keyloom.operators.frames import (
    filter_not_null,
    union_feeds,
    unpivot_non_null,
    union_all,
)
from keyloom.operators.records import any_of, is_oversize
from keyloom.plans.loads.index import read_feed_attributes
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import create_literal_df

# Values over this size are allowed, but degrade store performance.
LARGE_VALUE_BYTES = 1_024

# Account fields that each identify one long-lived account, unlike the website and app pairs.
PERSONAL_ACCOUNTS = ("qq", "wx", "weibo", "email", "jd", "alipay", "taobao")


def backfill_key_normalisation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each distinct raw phone number in the history, with its row key or the reason it is dropped."""
    inputs = Inputs(spark, source)
    raw_numbers = (
        union_all(inputs.feed(feed).select("phonenum") for feed in HISTORY)
        .groupBy("phonenum")
        .count()
    )
    classified = raw_numbers.withColumn(
        "outcome", history_key_outcome(F.col("phonenum"))
    )
    row_key = F.when(
        F.col("outcome").isin("full_length", "prefixed"), history_key("phonenum")
    )
    return classified.select(
        "phonenum",
        "outcome",
        row_key.alias("row_key"),
        F.col("count").alias("row_count"),
    )


def cell_size_check(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    max_cell_bytes: int = MAX_CELL_BYTES,
) -> DataFrame:
    """Report value sizes per history column, and quarantine rows with a value over the store's cell size limit."""
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)

    def get_cell_values(feed: Feed) -> dict[str, Column]:
        return raw_cell_values(
            name
            for name in inputs.table(feed.table).columns
            if name not in ("phonenum", "updatetime")
        )

    def compute_value_sizes(feed: Feed) -> DataFrame:
        lengths = {
            name: F.octet_length(value) for name, value in get_cell_values(feed).items()
        }
        return unpivot_non_null(
            inputs.table(feed.table), [], lengths, "column_name", "size"
        )

    # Add a null-size placeholder row per column so that columns with no values still appear in the report.
    placeholder_rows = [
        (feed.table, name, None) for feed in HISTORY for name in get_cell_values(feed)
    ]
    placeholders = create_literal_df(
        spark, placeholder_rows, "source_table string, column_name string, size int"
    )
    size = F.col("size")
    report = (
        union_feeds(HISTORY, compute_value_sizes)
        .unionByName(placeholders)
        .groupBy("source_table", "column_name")
        .agg(
            F.count(size).alias("value_count"),
            null_to_zero(F.sum(size)).alias("total_bytes"),
            F.max(size).cast("bigint").alias("max_bytes"),
            F.count_if(size > LARGE_VALUE_BYTES).alias("large_count"),
            F.count_if(size > max_cell_bytes).alias("oversize_count"),
        )
    )
    report = outputs.table("cell_sizes").replace(report)
    flagged_tables = {
        row.source_table
        for row in report.filter("oversize_count > 0").select("source_table").collect()
    }

    def find_oversize_rows(feed: Feed) -> DataFrame:
        # Rescan only the tables with oversize values; usually there are none.
        values_to_check = (
            get_cell_values(feed).values() if feed.table in flagged_tables else []
        )
        return inputs.table(feed.table).filter(
            any_of(is_oversize(value, max_cell_bytes) for value in values_to_check)
        )

    outputs.table("oversize_quarantine").replace(
        union_feeds(HISTORY, find_oversize_rows, pad=True)
    )
    return report


def account_tables_reconciliation(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Return the distinct records of both account tables in a common schema, with their row counts in each table."""
    inputs = Inputs(spark, source)
    record_columns = ["phonenum", *ACCOUNT_FIELDS, "updatetime"]
    rows = union_feeds(
        ACCOUNT_HISTORY,
        lambda feed: filter_not_null(inputs.feed(feed), "phonenum").select(
            *record_columns
        ),
    )
    in_first_table = F.col("source_table") == RAW_USERNAMES.table
    return rows.groupBy(*record_columns).agg(
        F.count_if(in_first_table).alias("copies_first"),
        F.count_if(~in_first_table).alias("copies_second"),
    )


def backfill_overwrite_preview(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the stored accounts the backfill would change, setting `loses_newer` where the stored value is newer."""
    inputs = Inputs(spark, source)
    history = union_all(
        inputs.sightings(feed).select("row_key", "ts", *PERSONAL_ACCOUNTS)
        for feed in ACCOUNT_HISTORY
    )
    incoming = get_latest_cells(
        history, raw_cell_values(PERSONAL_ACCOUNTS)
    ).withColumnsRenamed({"value": "new_value", "ts": "new_ts"})
    stored = get_current_cells(
        select_cells(inputs.cells(), RAW_USERNAMES.family, PERSONAL_ACCOUNTS)
    )
    joined = stored.withColumnsRenamed(
        {"value": "stored_value", "ts": "stored_ts"}
    ).join(incoming, ["row_key", "qualifier"])
    return joined.filter(F.col("stored_value") != F.col("new_value")).select(
        "row_key",
        "qualifier",
        "stored_value",
        "stored_ts",
        "new_value",
        "new_ts",
        (F.col("stored_ts") > F.col("new_ts")).alias("loses_newer"),
    )


def backfill_duplicate_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the backfill's documents per account label at each stage of deduplication.

    `emitted` is the number the load writes. `distinct_per_table` excludes duplicates introduced by cleaning,
    `distinct_overall` also deduplicates across both tables, and `distinct_entries` also ignores dates.
    """
    inputs = Inputs(spark, source)
    documents = union_feeds(
        ACCOUNT_HISTORY,
        lambda feed: to_index_entries(read_feed_attributes(inputs, feed)),
    )
    table_count = sum(
        F.max((F.col("source_table") == feed.table).cast("bigint"))
        for feed in ACCOUNT_HISTORY
    )
    per_document = documents.groupBy(*ENTRY_COLUMNS, "date").agg(
        F.count("*").alias("emitted"), table_count.alias("distinct_per_table")
    )
    per_entry = per_document.groupBy(*ENTRY_COLUMNS).agg(
        F.sum("emitted").alias("emitted"),
        F.sum("distinct_per_table").alias("distinct_per_table"),
        F.count("*").alias("distinct_overall"),
        F.lit(1).alias("distinct_entries"),
    )
    labels = create_literal_df(
        spark, [(label,) for label in RAW_USERNAMES.labels.values()], "attriname string"
    )
    count_columns = [
        "emitted",
        "distinct_per_table",
        "distinct_overall",
        "distinct_entries",
    ]
    with_all_labels = per_entry.unionByName(labels, allowMissingColumns=True)
    return with_all_labels.groupBy("attriname").agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in count_columns]
    )
