"""DataFrame reshaping helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.model import Feed


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `pad`, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def union_feeds(
    feeds: Iterable[Feed], build_df: Callable[[Feed], DataFrame], pad: bool = False
) -> DataFrame:
    """Union the DataFrames built from each feed, prepending the feed's table name as `source_table`."""
    return union_all(
        (
            build_df(feed).select(F.lit(feed.table).alias("source_table"), "*")
            for feed in feeds
        ),
        pad,
    )


def unpivot_non_null(
    rows: DataFrame,
    id_columns: Sequence[str],
    values: Mapping[str, Column | str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per non-null value in a single scan; `name_column` holds the value's key in `values`."""
    wide = rows.select(*id_columns, *values.values()).toDF(*id_columns, *values)
    return filter_not_null(
        wide.unpivot(list(id_columns), None, name_column, value_column), value_column
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, type_name in rows.dtypes if type_name == "string"]


def max_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_by` columns of its last row in that sort order.

    Uses an aggregate rather than a window so that hot keys are reduced map-side.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def drop_overwritten(
    rows: DataFrame,
    puts: DataFrame,
    key: Sequence[str],
    precedence: str,
    time: str | None = None,
) -> DataFrame:
    """Drop rows whose key has a put with higher `precedence`.

    If `time` is given, a put overwrites only rows with the same or a later timestamp. It becomes the
    latest version of its key, and earlier versions remain readable.
    """
    put_structs = puts.select(
        F.struct(*key, precedence, *([time] if time else [])).alias("_put")
    )
    conditions = [f"_put.{name} = {name}" for name in key] + [
        f"_put.{precedence} > {precedence}"
    ]
    if time:
        conditions.append(f"_put.{time} <= {time}")
    return rows.join(put_structs, F.expr(" AND ".join(conditions)), "left_anti")
