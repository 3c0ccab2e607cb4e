"""Dry-run validation of every registered schema against the feeds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.conversion import (
    NUMBER_TYPES,
    TEXT_TYPES,
    preserves_blanks,
    get_primary_type,
    parse,
)
from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import is_blank, trim
from keyloom.model import DAILY_FEEDS, Feed
from keyloom.operators.cells import raw_cell_values
from keyloom.operators.frames import unpivot_non_null, union_all
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import create_literal_df

_FIELDS_SCHEMA = """
    subject string, version int, field string, is_latest boolean,
    column string, has_column boolean, leading string, keeps_blanks boolean
"""


class _AuditedField(NamedTuple):
    subject: str
    version: int
    field: str
    is_latest: bool
    column: str
    has_column: bool
    leading: str
    keeps_blanks: bool


def schema_version_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the values that would convert, be dropped or fail a load, per schema version and field.

    Counts are null when a version references a column missing from the table. The feeds are scanned
    once regardless of the number of versions, by counting each column's parseable values per type.
    """
    inputs = Inputs(spark, source)
    fields_by_feed = {feed: _audited_fields(inputs, feed) for feed in DAILY_FEEDS}
    all_fields = [
        field for feed_fields in fields_by_feed.values() for field in feed_fields
    ]
    values_df = union_all(
        _read_column_values(inputs, feed, feed_fields)
        for feed, feed_fields in fields_by_feed.items()
    )
    counts_df = create_literal_df(spark, all_fields, _FIELDS_SCHEMA).join(
        _count_column_values(values_df, all_fields), ["subject", "column"], "left"
    )
    return counts_df.select(
        "subject", "version", "field", "is_latest", *_outcome_columns()
    )


def _audited_fields(inputs: Inputs, feed: Feed) -> list[_AuditedField]:
    available_columns = {name.lower() for name in inputs.feed(feed).columns}
    versions = inputs.registry.versions(feed.family)
    return [
        _AuditedField(
            feed.family,
            schema.version,
            field.name,
            schema is versions[-1],
            field.column,
            field.column in available_columns,
            get_primary_type(field.types),
            preserves_blanks(field.types),
        )
        for schema in versions
        for field in schema.fields
    ]


def _read_column_values(
    inputs: Inputs, feed: Feed, fields: Sequence[_AuditedField]
) -> DataFrame:
    """Unpivot the key and every column referenced by `fields` into (subject, column, text), skipping nulls."""
    value_columns = raw_cell_values(
        sorted({"phonenum", *(field.column for field in fields if field.has_column)})
    )
    values_df = unpivot_non_null(inputs.feed(feed), [], value_columns, "column", "raw")
    return values_df.select(
        F.lit(feed.family).alias("subject"), "column", trim("raw").alias("text")
    )


def _count_column_values(
    values_df: DataFrame, fields: Sequence[_AuditedField]
) -> DataFrame:
    """Count each column's blank and non-blank values, and those that parse as each numeric type it has had."""
    text = F.col("text")

    def count_parseable(type_name: str) -> Column:
        columns = sorted(
            {field.column for field in fields if field.leading == type_name}
        )
        return F.count(
            F.when(F.col("column").isin(columns), parse(text, type_name, finite=False))
        )

    return values_df.groupBy("subject", "column").agg(
        F.count_if(is_blank(text)).alias("blanks"),
        F.count_if(~is_blank(text)).alias("filled"),
        *[count_parseable(name).alias(f"as_{name}") for name in NUMBER_TYPES],
    )


def _outcome_columns() -> list[Column]:
    primary_type = F.col("leading")
    blank_count = null_to_zero("blanks")
    non_blank_count = null_to_zero("filled")
    parsed = F.coalesce(
        F.when(primary_type.isin("boolean", *TEXT_TYPES), non_blank_count),
        *[F.when(primary_type == name, F.col(f"as_{name}")) for name in NUMBER_TYPES],
        F.lit(0),
    )
    converted = parsed + F.when(F.col("keeps_blanks"), blank_count).otherwise(0)
    failed = F.when(primary_type == "null", 0).otherwise(non_blank_count - parsed)
    counts = {
        "converted": converted,
        "dropped": blank_count + non_blank_count - converted - failed,
        "failed": failed,
    }
    return [
        F.when(F.col("has_column"), count).alias(name) for name, count in counts.items()
    ]
