"""End-to-end daily and backfill runs for both data products: the index and the profile table.

Each load is committed atomically under a fixed name, so an interrupted run can safely be
restarted. Any failure aborts the run and propagates the error. A run reads each table once per product, and
once more to compute its counts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import IndexOptions, ProfileOptions
from keyloom.functions.ids import fingerprint
from keyloom.functions.text import trim
from keyloom.functions.times import parse_day_start
from keyloom.model import (
    ACCOUNT_HISTORY,
    DAILY_FEEDS,
    DEFAULT_DAY,
    HISTORY,
    INDEXED_FEEDS,
    RAW_PROFILE,
    Feed,
)
from keyloom.operators.frames import union_feeds, union_all
from keyloom.plans.loads.index import IndexLoadResult, load_index
from keyloom.plans.loads.profiles import (
    QUARANTINE,
    ProfileLoadResult,
    load_daily_profiles,
    load_history_profiles,
)
from keyloom.sources.delivery import FILES, FileSender, resolve_sender
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import create_literal_df

RUN_COUNTS = "run_counts"
DELIVERY_COUNTS = "delivery_counts"

_COUNTS_SCHEMA = (
    "product string, source_table string, row_count bigint, key_count bigint"
)

# Each sender task ends with a partial batch, so only exceed the base task count if each gets this many full batches.
_FREE_SENDERS = 64
_BATCHES_PER_SENDER = 40


def daily_run(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    index: IndexOptions | None = IndexOptions(),
    profile: ProfileOptions | None = ProfileOptions(),
    sender: str | None = None,
) -> DataFrame:
    """Load one day into the index and then the profile table. Pass None as `index` or `profile` to skip it.

    Writes and returns the counts of distinct accepted rows and keys per product and table. If `sender` is
    given, each product is also delivered to its target, and the item and batch counts are recorded.
    """
    parse_day_start(day)
    run = _LoadRun(Outputs(spark, out), source, f"daily-{day}", sender)
    inputs = run.inputs

    def get_record_columns(feed: Feed) -> list[str]:
        return [field.column for field in inputs.registry.latest(feed.family).fields]

    if index:
        run.take_documents(
            load_index(inputs, run.outputs, INDEXED_FEEDS, day, index), index
        )
    if profile:
        run.take_records(
            [load_daily_profiles(inputs, run.outputs, day, profile)], profile
        )
    return run.finish(DAILY_FEEDS, day, get_record_columns if profile else None)


def backfill_run(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    index: IndexOptions | None = IndexOptions(),
    profile: ProfileOptions | None = ProfileOptions(),
    sender: str | None = None,
) -> DataFrame:
    """Backfill the index, then personal records, then accounts. Otherwise behaves like `daily_run`."""
    run = _LoadRun(Outputs(spark, out), source, "backfill", sender)
    if index:
        run.take_documents(
            load_index(run.inputs, run.outputs, HISTORY, None, index), index
        )
    if profile:
        feed_groups = ([RAW_PROFILE], ACCOUNT_HISTORY)
        run.take_records(
            [
                load_history_profiles(run.inputs, run.outputs, feeds, profile)
                for feeds in feed_groups
            ],
            profile,
        )
    return run.finish(
        HISTORY, None, (lambda feed: [*feed.fields, "updatetime"]) if profile else None
    )


def daily_delivery(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    index: IndexOptions = IndexOptions(),
    profile: ProfileOptions = ProfileOptions(),
) -> DataFrame:
    """Run a daily load that delivers its batches as files, and reconcile every document and record.

    Returns each item with the batch it was delivered in. A record whose rows were all
    quarantined is not delivered and has a null `batch_id`.
    """
    outputs = Outputs(spark, out)
    run_name = f"daily-{day}"
    daily_run(spark, source, outputs.folder, day, index, profile, FILES)
    sender = FileSender(outputs, run_name)
    quarantine = outputs.table(QUARANTINE)
    documents = sender.sent(index.target).select(
        F.lit(index.target), "phonenum", "attriname", "attrivalue", "batch_id"
    )

    family_by_table = F.create_map(
        *(F.lit(text) for feed in DAILY_FEEDS for text in (feed.table, feed.family))
    )
    key_columns = [
        trim("phonenum").alias("row_key"),
        family_by_table[F.col("source_table")].alias("family"),
    ]
    rejected_dfs = [
        quarantine.read_part(part).select(*key_columns)
        for part in quarantine.version().parts
        if part.name == run_name
    ]
    all_records = union_all(
        [
            sender.sent(profile.target).select("row_key", "family", "batch_id"),
            *rejected_dfs,
        ],
        pad=True,
    )
    records = all_records.groupBy("row_key", "family").agg(
        F.max("batch_id").alias("batch_id")
    )
    records = records.select(
        F.lit(profile.target), "row_key", "family", F.lit(None), "batch_id"
    )
    return documents.union(records).toDF(
        "target", "row_key", "label", "value", "batch_id"
    )


class _LoadRun:
    """Handles a run's post-load steps: delivering the results and recording their counts."""

    def __init__(
        self, outputs: Outputs, source: Source | str, name: str, sender: str | None
    ):
        self.outputs = outputs
        self.inputs = outputs.inputs(source)
        self._name = name
        self._sender = resolve_sender(sender, outputs, name) if sender else None
        self._documents: Mapping[str, int] = {}
        self._delivered: list[tuple] = []

    def take_documents(self, result: IndexLoadResult, options: IndexOptions) -> None:
        self._documents = result.counts
        if self._sender:
            self._send(result.documents, sum(result.counts.values()), options)

    def take_records(
        self, results: Sequence[ProfileLoadResult], options: ProfileOptions
    ) -> None:
        """If a sender is set, deliver the cells as one row per key and family so that no record spans batches."""
        if self._sender:
            cells = F.sort_array(
                F.collect_list(F.struct("qualifier", "value", "ts"))
            ).alias("cells")
            records = (
                union_all(result.cells for result in results)
                .groupBy("row_key", "family")
                .agg(cells)
            )
            self._send(records, sum(result.records for result in results), options)

    def finish(
        self,
        feeds: Sequence[Feed],
        day: str | None,
        get_record_columns: Callable[[Feed], Sequence[str]] | None,
    ) -> DataFrame:
        """Write and return the run's counts. `get_record_columns` is None if the profile load was skipped."""
        feeds = [
            feed
            for feed in feeds
            if get_record_columns or feed.table in self._documents
        ]
        if not feeds:
            return create_literal_df(self.outputs.spark, [], _COUNTS_SCHEMA)
        if self._delivered:
            self._record(
                DELIVERY_COUNTS,
                self._delivered,
                "target string, item_count bigint, batch_count bigint",
            )
        totals = {feed.table: (0, 0, 0) for feed in feeds} | _count_feed_totals(
            self.inputs, feeds, day, get_record_columns
        )
        counts = [
            ("index", table, document_count, totals[table][2])
            for table, document_count in self._documents.items()
        ]
        if get_record_columns:
            counts += [
                ("profile", table, record_count, key_count)
                for table, (record_count, key_count, _) in totals.items()
            ]
        return self._record(RUN_COUNTS, counts, _COUNTS_SCHEMA)

    def _send(
        self, items: DataFrame, item_count: int, options: IndexOptions | ProfileOptions
    ) -> None:
        num_partitions = max(
            _FREE_SENDERS, item_count // (_BATCHES_PER_SENDER * options.batch_size)
        )
        delivery_counts = self._sender(
            options.target, items.coalesce(num_partitions), options.batch_size
        )
        self._delivered.append((options.target, *delivery_counts))

    def _record(self, table: str, rows: Sequence[tuple], schema: str) -> DataFrame:
        counts_df = create_literal_df(self.outputs.spark, rows, schema)
        self.outputs.table(table).put(
            counts_df.withColumn("run", F.lit(self._name)).coalesce(1), self._name
        )
        return counts_df


def _count_feed_totals(
    inputs: Inputs,
    feeds: Sequence[Feed],
    day: str | None,
    get_record_columns: Callable[[Feed], Sequence[str]] | None,
) -> dict[str, tuple[int, int, int]]:
    """Count the distinct raw records, keys, and keys with a searchable value in each non-empty table."""

    def get_distinct_records(feed: Feed) -> DataFrame:
        is_indexed = F.expr(
            " OR ".join([*(f"{column} IS NOT NULL" for column in feed.labels), "false"])
        )
        fingerprint_columns = (
            fingerprint(get_record_columns(feed)) if get_record_columns else []
        )
        deduplicated = (
            inputs.accepted(feed, day)
            .groupBy("phonenum", *fingerprint_columns)
            .agg(F.max(is_indexed).alias("is_indexed"))
        )
        return inputs.with_key(deduplicated, feed).select("row_key", "is_indexed")

    key_totals = (
        union_feeds(feeds, get_distinct_records)
        .groupBy("source_table", "row_key")
        .agg(F.count("*").alias("records"), F.max("is_indexed").alias("is_indexed"))
    )
    table_totals = key_totals.groupBy("source_table").agg(
        F.sum("records"), F.count("*"), F.count_if("is_indexed")
    )
    return {table: tuple(counts) for table, *counts in table_totals.collect()}
