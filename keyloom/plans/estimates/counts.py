"""Approximate distinct counts and frequent values using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import trim
from keyloom.functions.times import SECONDS_PER_DAY, day_start
from keyloom.model import DAILY_FEEDS, INDEXED_FEEDS, VALUE_COLUMNS
from keyloom.operators.documents import unpivot_attributes
from keyloom.operators.frames import union_feeds, union_all
from keyloom.operators.sketches import build_distinct_sketches, frequent_items
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

INDEX_SKETCHES = "index_sketches"
KEY_SKETCHES = "daily_key_sketches"


def approx_index_cardinality(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    load: str = "index",
) -> DataFrame:
    """Estimate the index's distinct key and value counts per label, with a grand total under a null label.

    The sketches are saved under the name `load`. Running the job on more documents under another
    name adds to them: the estimates always cover all loads in `out`.
    """
    sketches = build_distinct_sketches(
        Inputs(spark, source).index(),
        ["attriname"],
        keys=["phonenum"],
        values=VALUE_COLUMNS,
    )
    table = Outputs(spark, out).table(INDEX_SKETCHES)
    table.put(sketches, load)
    all_sketches = table.read()
    aggregates = [
        null_to_zero(F.sum("row_count")).alias("document_count"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("key_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("value_estimate"),
    ]
    return (
        all_sketches.groupBy("attriname")
        .agg(*aggregates)
        .unionByName(all_sketches.agg(*aggregates), allowMissingColumns=True)
    )


def approx_rolling_keys(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Estimate each feed's active keys per day and over a rolling window of `window_days` ending on that day.

    One sketch is saved per table and day. If `day` is given, only that day is read and its sketches
    overwrite any already saved for it. The estimates cover all days in `out`.
    """
    inputs = Inputs(spark, source)
    daily_keys = union_feeds(
        DAILY_FEEDS, lambda feed: inputs.sightings(feed, day).select("day", "row_key")
    )
    table = Outputs(spark, out).table(KEY_SKETCHES, key=["source_table", "day"])
    table.put(
        build_distinct_sketches(daily_keys, ["source_table", "day"], keys=["row_key"])
    )

    # Replicate each day's sketch into every window that includes that day.
    daily_sketches = (
        table.read().withColumn("start", day_start(F.col("day"))).dropna(subset="start")
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    end_day_stats = F.when(
        F.col("age") == 0,
        F.struct(
            "day", "row_count", F.hll_sketch_estimate("keys").alias("day_estimate")
        ),
    )
    windows = exploded.groupBy(
        "source_table", (F.col("start") + F.col("age") * SECONDS_PER_DAY).alias("end")
    ).agg(
        F.max(end_day_stats).alias("own"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("week_estimate"),
    )
    return windows.filter(F.col("own").isNotNull()).select(
        "source_table", "own.*", "week_estimate"
    )


def approx_frequent_values(
    spark: SparkSession, source: Source | str, min_share: float = 0.005
) -> DataFrame:
    """Find values that account for at least `min_share` of a label in the feeds, in one pass with bounded memory.

    There are no false negatives, but values above half that share may also be returned.
    """
    inputs = Inputs(spark, source)
    values = union_all(
        unpivot_attributes(inputs.feed(feed), feed, []) for feed in INDEXED_FEEDS
    )
    frequent = frequent_items(
        values.withColumn("attrivalue", trim("attrivalue")),
        "attrivalue",
        ["attriname"],
        min_share,
    )
    return frequent.toDF(*VALUE_COLUMNS, "count_estimate", "label_total")
