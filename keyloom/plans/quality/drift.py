"""Detect data drift in a feed before its values propagate to the stores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank, trim
from keyloom.model import DAILY_FEEDS, Feed
from keyloom.operators.frames import union_feeds, get_string_columns
from keyloom.sources.inputs import Inputs, Source

_COLUMN_KEYS = ("source_table", "column_name")

# Digit strings are classified by length up to this limit, since identifiers have fixed lengths.
_MAX_DIGITS = 20


def feed_drift(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compare each string column's daily distribution of value formats with that of all prior days.

    The formats are null, blank, digits (by length), address (contains @) and other text. `drift` is the total
    variation distance between the two distributions, from 0 to 1. `gaining` is the format whose share
    increased most, if any. High drift can indicate a column that was emptied, truncated or swapped with
    another. A feed's first day has no baseline and produces no rows.
    """
    inputs = Inputs(spark, source)

    def count_formats(feed: Feed) -> DataFrame:
        rows = inputs.feed(feed)
        values = rows.unpivot(
            "day", get_string_columns(rows.drop("day")), "column_name", "raw"
        )
        formats = values.withColumn("text", trim("raw")).withColumn(
            "look", _classify_format(F.col("text"))
        )
        return formats.groupBy("column_name", "day", "look").count()

    # The windows run over aggregated counts: at most 24 formats per column and day.
    count = F.col("count")
    daily_total = F.sum(count).over(Window.partitionBy(*_COLUMN_KEYS, "day"))
    baseline_total = (
        F.sum(count).over(Window.partitionBy(*_COLUMN_KEYS).orderBy("day"))
        - daily_total
    )
    baseline_count = (
        F.sum(count).over(Window.partitionBy(*_COLUMN_KEYS, "look").orderBy("day"))
        - count
    )
    baseline_share = F.try_divide(baseline_count, baseline_total)
    share_deltas = union_feeds(DAILY_FEEDS, count_formats).withColumn(
        "gain", count / daily_total - baseline_share
    )

    delta = F.col("gain")
    return (
        share_deltas.filter(delta.isNotNull())
        .groupBy(*_COLUMN_KEYS, "day")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.greatest(delta, F.lit(0.0))).alias("drift"),
            F.max(F.when(delta > 0, F.struct("gain", "look")))["look"].alias("gaining"),
        )
    )


def _classify_format(text: Column) -> Column:
    digits_label = F.concat(
        F.least(F.length(text), F.lit(_MAX_DIGITS)), F.lit(" digits")
    )
    return (
        F.when(text.isNull(), "null")
        .when(is_blank(text), "blank")
        .when(text.rlike(r"\A[0-9]++\z"), digits_label)
        .when(text.contains("@"), "address")
        .otherwise("text")
    )
