"""Convert wide feed rows to profile cells, and resolve cell versions to their current values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import trim
from keyloom.model import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS, INDEXED_FEEDS, LABELS
from keyloom.operators.frames import max_per_group, unpivot_non_null
from keyloom.sources.scratch import create_literal_df


def raw_cell_values(columns: Iterable[str]) -> dict[str, Column]:
    """Return the columns cast to untrimmed strings, keyed by qualifier."""
    return {name: F.expr(f"CAST(`{name}` AS STRING)") for name in columns}


def trimmed_cell_values(columns: Iterable[str]) -> dict[str, Column]:
    """Return the columns cast to trimmed strings, keyed by qualifier."""
    return {name: trim(value) for name, value in raw_cell_values(columns).items()}


def latest(value: Column | str, order: Sequence[str] = ("ts",)) -> Column:
    """Build an aggregate expression for the greatest (*order, value) struct with a non-null value.

    Nulls never overwrite a value and ties are broken by value, so row order and duplicates do not affect the result.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("value"))))


def get_latest_cells(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str] = ("row_key",),
    order: Sequence[str] = ("ts",),
    count_as: str | None = None,
) -> DataFrame:
    """Return the `latest` value of each field per key, as (*keys, qualifier, *order, value).

    If `count_as` is set, a column of that name holds each key's input row count. Rows are aggregated before
    unpivoting, so the shuffle carries each key once instead of once per field.
    """
    aliases = [f"_{i}" for i in range(len(values))]
    fields_df = df.select(*keys, *order, *values.values()).toDF(*keys, *order, *aliases)
    latest_exprs = [
        f"max(nvl2({alias}, struct({', '.join(order)}, {alias} AS value), NULL)) AS {alias}"
        for alias in aliases
    ]
    latest_df = fields_df.groupBy(*keys).agg(
        *map(F.expr, latest_exprs), F.count("*").alias(count_as or "_rows")
    )
    keys = [*keys, count_as] if count_as else keys
    return unpivot_non_null(
        latest_df, keys, dict(zip(values, aliases)), "qualifier", "_cell"
    ).select(*keys, "qualifier", "_cell.*")


def to_profile_rows(
    cells_df: DataFrame, family: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert cells to rows of the profile table."""
    return cells_df.withColumn("family", F.lit(family)).select(
        *CELL_VERSION_COLUMNS, *keep
    )


def select_cells(
    versions_df: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Filter cell versions by family and qualifiers, using a predicate that is pushed down to the scan."""
    return versions_df.filter(
        (F.col("family") == family) & F.col("qualifier").isin(*qualifiers)
    )


def get_current_cells(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each cell by `ts`."""
    return max_per_group(versions_df, CELL_KEY_COLUMNS, ["ts", "value"]).select(
        *CELL_VERSION_COLUMNS
    )


def current_value(family: str, qualifier: str) -> Column:
    """Build an aggregate expression for one cell's current value, over versions grouped by row key."""
    is_target_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return latest(F.when(is_target_cell, F.col("value")))["value"]


def pivot_current_fields(
    versions_df: DataFrame, family_by_qualifier: Mapping[str, str]
) -> DataFrame:
    """Pivot the current values of the cells in `family_by_qualifier` into one wide row per row key."""
    filtered_df = versions_df.filter(
        F.col("family").isin(*set(family_by_qualifier.values()))
        & F.col("qualifier").isin(*family_by_qualifier)
    )
    agg_exprs = [
        current_value(family, qualifier).alias(qualifier)
        for qualifier, family in family_by_qualifier.items()
    ]
    return filtered_df.groupBy("row_key").agg(*agg_exprs)


def select_searchable_cells(versions_df: DataFrame) -> DataFrame:
    """Return the versions of indexed fields, with their index labels, as (phonenum, attriname, value, ts)."""
    label_rows = [
        (feed.family, column, label)
        for feed in INDEXED_FEEDS
        for column, label in feed.labels.items()
    ]
    labels_df = create_literal_df(
        versions_df.sparkSession,
        label_rows,
        "family string, qualifier string, attriname string",
    )
    labelled_df = versions_df.filter(F.col("qualifier").isin(*LABELS)).join(
        F.broadcast(labels_df), ["family", "qualifier"]
    )
    return labelled_df.select(
        F.col("row_key").alias("phonenum"), "attriname", "value", "ts"
    )
