"""Publish the feeds and history as catalog tables so that runs can read them by name."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import ConfigError
from keyloom.functions.numbers import null_to_zero
from keyloom.model import DAILY_FEEDS, HISTORY, Feed
from keyloom.operators.frames import union_feeds, get_string_columns
from keyloom.sources import files
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

MALFORMED_DAYS = "malformed_days"

# Partition that receives rows with a malformed day during the main write. It is never registered in the catalog.
_MALFORMED_PARTITION = "malformed"


def catalog_source_publish(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    feed_database: str | None = None,
    history_database: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish the feeds (partitioned by day) and the history to two catalog databases, and return table statistics.

    Rows are written unchanged to new directories under `out`, and the catalog locations are updated to match.
    Republishing a day therefore replaces only that partition and deletes no files. If `day` is given, only that
    day of the feeds is published. Rows whose day is not eight digits go to the `malformed_days` table.

    The databases default to `feeds` and `history`, with a unique suffix for trial runs without `out`. They
    persist beyond the session only if it has a metastore. Returns, per table and day, the row count, the
    number of distinct raw keys, and the count and total bytes of non-null string values.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)
    suffix = "" if out else f"_{uuid4().hex}"
    feed_database, history_database = (
        feed_database or f"feeds{suffix}",
        history_database or f"history{suffix}",
    )
    if not re.fullmatch(r"\w+ \w+", f"{feed_database} {history_database}", re.ASCII):
        raise ConfigError(
            "a database name may hold only letters, digits and underscores"
        )
    for database in (feed_database, history_database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_to_path_literal(spark, outputs.path(database))}"
        )

    def get_table_name(feed: Feed) -> str:
        return (
            f"`{history_database if feed.is_history else feed_database}`.{feed.table}"
        )

    def make_unique_path(feed: Feed) -> str:
        return outputs.path(
            f"{history_database if feed.is_history else feed_database}/{feed.table}/{uuid4().hex}"
        )

    malformed_rows = {
        feed: _publish_day_partitions(
            inputs.feed(feed, day), get_table_name(feed), make_unique_path(feed)
        )
        for feed in DAILY_FEEDS
    }
    if affected_feeds := [
        feed for feed in DAILY_FEEDS if malformed_rows[feed] is not None
    ]:
        outputs.table(MALFORMED_DAYS).replace(
            union_feeds(affected_feeds, malformed_rows.get, pad=True)
        )
    for feed in () if day else HISTORY:
        df = inputs.table(feed.table)
        path = make_unique_path(feed)
        df.write.parquet(path)
        _create_table(df, get_table_name(feed), path)
        spark.sql(
            f"ALTER TABLE {get_table_name(feed)} SET LOCATION {_to_path_literal(spark, path)}"
        )

    published_feeds = [
        feed
        for feed in DAILY_FEEDS + HISTORY
        if spark.catalog.tableExists(get_table_name(feed))
    ]
    for feed in published_feeds:
        spark.catalog.refreshTable(get_table_name(feed))
    row_metrics = union_feeds(
        published_feeds,
        lambda feed: _compute_row_metrics(spark.table(get_table_name(feed)), feed),
    )
    return row_metrics.groupBy("source_table", "day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("phonenum").alias("spelling_count"),
        F.sum("value_count").alias("value_count"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def _publish_day_partitions(df: DataFrame, table: str, path: str) -> DataFrame | None:
    """Write a feed in one pass, register its day partitions, and return the rows with a malformed day, if any."""
    spark = df.sparkSession
    is_valid_day = F.col("day").rlike(r"\A[0-9]{8}\z")
    output_df = df.withColumns(
        {
            "_day_as_sent": F.when(~is_valid_day, F.col("day")),
            "day": F.when(is_valid_day, F.col("day")).otherwise(_MALFORMED_PARTITION),
        }
    )
    output_df.write.partitionBy("day").parquet(path)
    _create_table(df, table, path, "PARTITIONED BY (day)")
    written_days = {
        name.removeprefix("day=")
        for name in files.matching_names(spark, f"{path}/day=*")
    }
    registered_days = {
        row[0].removeprefix("day=")
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    for day in sorted(written_days - {_MALFORMED_PARTITION}):
        alter_clause = (
            f"PARTITION (day = '{day}') SET"
            if day in registered_days
            else f"ADD PARTITION (day = '{day}')"
        )
        spark.sql(
            f"ALTER TABLE {table} {alter_clause} LOCATION {_to_path_literal(spark, f'{path}/day={day}')}"
        )
    if _MALFORMED_PARTITION not in written_days:
        return None
    return spark.read.parquet(f"{path}/day={_MALFORMED_PARTITION}").withColumnRenamed(
        "_day_as_sent", "day"
    )


def _create_table(
    df: DataFrame, table: str, path: str, partition_clause: str = ""
) -> None:
    schema_ddl = df.schema.toNullable().toDDL()
    location = _to_path_literal(df.sparkSession, path)
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )


def _to_path_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative path against the warehouse."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", files.qualify_path(spark, path)) + "'"


def _compute_row_metrics(df: DataFrame, feed: Feed) -> DataFrame:
    string_columns = [F.col(name) for name in get_string_columns(df) if name != "day"]
    return df.select(
        F.lit(None).cast("string").alias("day") if feed.is_history else "day",
        "phonenum",
        sum(column.isNotNull().cast("long") for column in string_columns).alias(
            "value_count"
        ),
        sum(
            null_to_zero(F.octet_length(column)).cast("long")
            for column in string_columns
        ).alias("value_bytes"),
    )
