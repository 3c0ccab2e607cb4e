"""Readers for job inputs: feeds, history, the two stores, requests and the schema registry."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import (
    history_key,
    is_feed_key,
    is_history_key,
    subscriber_number,
)
from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import trim
from keyloom.functions.times import epoch_seconds, parse_day_start
from keyloom.model import (
    CELL_VERSION_COLUMNS,
    DOCUMENT_COLUMNS,
    INDEX_TABLE,
    NUMBER,
    PROFILE_TABLE,
    Feed,
)
from keyloom.sources import files
from keyloom.sources.registry import Registry
from keyloom.sources.table import DATA, Table

CATALOG = "catalog:"


@dataclass(frozen=True)
class Source:
    """The location of the input tables. Jobs also accept a plain string, which is used as `default`.

    `default` is a folder containing `<table>` or `<table>.parquet`, or `catalog:<database>`.
    `tables` overrides the location of individual tables with a path or `catalog:<database>.<table>`.
    """

    default: str
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: "Source | str") -> "Source":
        return source if isinstance(source, Source) else cls(str(source))


class RawDay(str):
    """A raw `day` value from a feed. Unlike a job's `day` parameter, it need not be a valid date."""


def exclude_erased(
    df: DataFrame, key: Column | str, erased_df: DataFrame | None
) -> DataFrame:
    """Filter out rows whose key resolves to a subscriber number in `erased_df`."""
    return (
        df
        if erased_df is None
        else df.join(erased_df, subscriber_number(key) == F.col(NUMBER), "left_anti")
    )


class _RowRules(NamedTuple):
    is_usable: Column
    key: Column
    time: Column
    ts: Column


class Inputs:
    """The input tables of one job. Each is resolved once, so the job reads a consistent version of it.

    Feed rows whose subscriber number is in `erased_df` are never accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | str,
        erased_df: DataFrame | None = None,
    ):
        self.spark = spark
        self.source = Source.of(source)
        self._erased = erased_df
        self._tables: dict[tuple[str, bool], DataFrame] = {}

    def location(self, name: str) -> str:
        if name in self.source.tables:
            return self.source.tables[name]
        default = self.source.default.rstrip("/")
        if default.startswith(CATALOG):
            return f"{default}.{name}"
        folder = f"{default}/{name}"
        return folder if files.is_folder(self.spark, folder) else f"{folder}.parquet"

    def table(self, name: str, bookkeeping: bool = False) -> DataFrame:
        """Read a catalog table, a published table or plain Parquet without transforming it."""
        if (name, bookkeeping) not in self._tables:
            location = self.location(name)
            if location.startswith(CATALOG):
                df = self.spark.table(location.removeprefix(CATALOG))
            elif files.is_folder(self.spark, f"{location}/{DATA}") or files.exists(
                self.spark, f"{location}.parquet"
            ):
                df = Table(self.spark, location).read(bookkeeping=bookkeeping)
            else:
                df = self.spark.read.parquet(location)
            self._tables[name, bookkeeping] = df
        return self._tables[name, bookkeeping]

    def feed(self, feed: Feed, day: str | None = None) -> DataFrame:
        """Read a feed using the daily column names. Daily feeds are filtered to `day` if it is given."""
        df = self._feed_table(feed)
        if feed.is_history:
            return df.withColumnsRenamed(dict(feed.renames))
        # Spark's partition discovery infers `day` as an integer.
        if dict(df.dtypes)["day"] != "string":
            df = df.withColumn("day", F.col("day").cast("string"))
        if day is None:
            return df
        if not isinstance(day, RawDay):
            parse_day_start(day)
        return df.filter(F.col("day") == day)

    def accepted(self, feed: Feed, day: str | None = None) -> DataFrame:
        """Return the unmodified feed rows that have a valid key, excluding erased subscribers."""
        rules = self._rules(feed)
        return exclude_erased(
            self.feed(feed, day).filter(rules.is_usable), rules.key, self._erased
        )

    def sightings(self, feed: Feed, day: str | None = None) -> DataFrame:
        """Return the accepted rows with `row_key`, `time` in epoch seconds and a non-null `ts`."""
        return self.with_key_and_time(self.accepted(feed, day), feed)

    def with_key(self, accepted_df: DataFrame, feed: Feed) -> DataFrame:
        return accepted_df.withColumn("row_key", self._rules(feed).key)

    def with_key_and_time(self, accepted_df: DataFrame, feed: Feed) -> DataFrame:
        rules = self._rules(feed)
        return accepted_df.withColumns(
            {"row_key": rules.key, "time": rules.time, "ts": rules.ts}
        )

    def index(self) -> DataFrame:
        return self.table(INDEX_TABLE).select(*DOCUMENT_COLUMNS)

    def cells(self) -> DataFrame:
        """Return all cell versions in the profile table."""
        return self.table(PROFILE_TABLE).select(*CELL_VERSION_COLUMNS)

    def terms(self, kind: str) -> DataFrame:
        """Return the request terms of the given kind, with their trimmed text as `attrivalue`."""
        requests_df = self.table("store_requests").filter(F.col("kind") == kind)
        return requests_df.select(
            "term_id",
            "request_id",
            "attriname",
            trim("term").alias("attrivalue"),
            "as_of",
        )

    @cached_property
    def registry(self) -> Registry:
        return Registry(self.table("schema_versions"))

    def _feed_table(self, feed: Feed) -> DataFrame:
        return self.table(feed.table)

    def _rules(self, feed: Feed) -> _RowRules:
        return self._history_rules if feed.is_history else self._daily_rules

    @cached_property
    def _daily_rules(self) -> _RowRules:
        return _RowRules(
            is_feed_key("phonenum"),
            trim("phonenum"),
            F.col("time"),
            null_to_zero("time"),
        )

    @cached_property
    def _history_rules(self) -> _RowRules:
        time = epoch_seconds(F.col("updatetime"))
        return _RowRules(
            is_history_key("phonenum"),
            history_key("phonenum"),
            time,
            null_to_zero(time),
        )
