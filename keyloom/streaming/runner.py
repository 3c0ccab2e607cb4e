"""Helpers for reading feeds as streams and writing streaming queries to published tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.model import DAILY_HARDWARE, Feed
from keyloom.sources import files
from keyloom.sources.inputs import CATALOG, Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import is_local, create_literal_df
from keyloom.sources.table import Table, batch_name

_STATE_STORE = "spark.sql.streaming.stateStore"

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only the changelog.
_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Limit the bytes read per feed in each micro-batch, so stopping partway through a backlog does not lose all progress.
_BYTES_PER_BATCH = 256 << 30

# When a stream's output table exceeds this many parts, the most recent small parts are compacted into one.
_MOST_PARTS = 24

_SLOTS_TYPE = "array<struct<slot: int, state: string, carrier: struct<mcc: string, mnc: string, roaming: boolean>>>"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: read at most `files_per_batch` per feed, and run indefinitely if `every` is an interval."""

    files_per_batch: int | None = None
    every: str | None = None


def declared_schema(feed: Feed) -> str:
    """Return a daily feed's DDL schema. A stream cannot infer it, because there may be no files yet."""
    transport_fields = (
        [f"slots {_SLOTS_TYPE}", "collector string"] if feed is DAILY_HARDWARE else []
    )
    fields = [f"{name} string" for name in ("phonenum", *feed.fields)]
    return ", ".join([*fields, *transport_fields, "time bigint", "day string"])


class StreamInputs(Inputs):
    """`Inputs` that reads the daily feeds as streams. All other tables are static snapshots taken at startup."""

    def __init__(self, spark: SparkSession, source: Source | str, pace: Pace):
        super().__init__(spark, source)
        file_limit_options = {"maxFilesPerTrigger": pace.files_per_batch}
        self._options = (
            file_limit_options
            if pace.files_per_batch
            else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        )

    def _feed_table(self, feed: Feed) -> DataFrame:
        location = self.location(feed.table)
        reader = self.spark.readStream.options(**self._options)
        if location.startswith(CATALOG):
            return reader.table(location.removeprefix(CATALOG))
        if not files.is_folder(self.spark, location):
            # The file source only accepts directories and globs, so convert a single file path to a glob.
            parent_dir, _, filename = location.rpartition("/")
            location = f"{parent_dir}/{{{filename}}}"
        # By default Spark skips files that are a week older than the newest one it has seen.
        return (
            reader.schema(declared_schema(feed))
            .option("maxFileAge", "36500d")
            .parquet(location)
        )


def aggregate_with_new_flag(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `keys`, with `is_new` true only in the batch where a key first appears.

    This replaces `dropDuplicates` with map-side aggregation, which avoids shuffling all duplicates of a
    hot key to one task. A replayed batch keeps its timestamp, so replays are deterministic.
    """
    timestamped_df = rows.withColumn("_batch", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("is_new"), *aggregates
    )


def run(
    stream_df: DataFrame,
    outputs: Outputs,
    name: str,
    pace: Pace,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Stream into `table`, passing `write_batch` each batch's updated rows and a load name stable across replays."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_name(name, batch_id))
        compact_small_parts(table)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", outputs.path(f"_streams/{name}"))
        .trigger(
            **({"processingTime": pace.every} if pace.every else {"availableNow": True})
        )
    )
    settings = dict(_SETTINGS)
    if is_local(spark):
        # Each partition opens a state store, and in local mode more stores than cores only add overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _override_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def compact_small_parts(table: Table) -> None:
    """Compact a table's most recent small parts to limit the part count, without changing its contents.

    To limit write amplification, an older part is included only if the newer parts total at least as many rows.
    """
    parts = table.version().parts
    if len(parts) > _MOST_PARTS:
        row_counts = [
            part.report["rows"]
            for part in takewhile(lambda part: part.load, reversed(parts))
        ]
        num_parts = max(
            (
                i + 1
                for i, count in enumerate(row_counts)
                if count <= sum(row_counts[:i])
            ),
            default=0,
        )
        if num_parts > 1:
            table.merge(num_parts)


def read_or_empty(table: Table, schema: StructType | str) -> DataFrame:
    """Read the `schema` columns from a stream's output table, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_literal_df(table.spark, [], schema)
    if not table.exists():
        return empty_df
    return (
        table.read(bookkeeping=True)
        .unionByName(empty_df, allowMissingColumns=True)
        .select(*empty_df.columns)
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
