"""Unsupervised subscriber segmentation and anomaly detection."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import blank_to_null, trim
from keyloom.functions.times import SECONDS_PER_DAY, day_start
from keyloom.model import DAILY_FEEDS, LABELS, Feed
from keyloom.operators.frames import union_feeds, unpivot_non_null, union_all
from keyloom.operators.kmeans import weighted_kmeans
from keyloom.operators.ordering import with_position
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize, create_literal_df

# Fields with one value per phone line at a time, mapped to the names of their cardinality measures.
_CARDINALITY_MEASURES = {
    "imei": "many_handsets",
    "imsi": "many_sims",
    "idcard": "many_id_cards",
    "name": "many_names",
    "qq": "many_qq_accounts",
    "wx": "many_wx_accounts",
    "email": "many_emails",
}

# Added to the denominator of error rates, so that a key whose only row is bad does not get an extreme rate.
_SMOOTHING_COUNT = 5


def coverage_segments(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    num_segments: int = 8,
) -> DataFrame:
    """Cluster indexed keys by attribute coverage and return each key's `pattern` and `segment`.

    A pattern has one presence bit for each label in `LABELS`, in that order. Segments are numbered by
    descending size, and their sizes and mean patterns are written to the `coverage_segments` table.
    """
    labels = list(LABELS.values())
    position = F.array_position(F.lit(labels), F.col("attriname")).cast("int")
    bit = F.when(
        position > 0, F.call_function("shiftleft", F.lit(1), len(labels) - position)
    ).otherwise(0)
    keys = materialize(
        Inputs(spark, source)
        .index()
        .groupBy("phonenum")
        .agg(F.bit_or(bit).alias("bits"))
    )

    # Safe to collect: eleven labels give at most 2,048 patterns, regardless of the number of keys.
    histogram = sorted(keys.groupBy("bits").count().collect())
    patterns = [format(bits, f"0{len(labels)}b") for bits, _ in histogram]
    points = np.array([[float(flag) for flag in pattern] for pattern in patterns])
    weights = np.array([float(count) for _, count in histogram])
    assignments = (
        weighted_kmeans(points, weights, num_segments).tolist() if histogram else []
    )

    summary_rows = []
    for segment in sorted(set(assignments)):
        in_segment = np.equal(assignments, segment)
        centroid = np.average(points[in_segment], axis=0, weights=weights[in_segment])
        summary_rows.append(
            (segment, int(weights[in_segment].sum()), centroid.tolist())
        )
    summary = create_literal_df(
        spark, summary_rows, "segment int, key_count bigint, mean_pattern array<double>"
    )
    Outputs(spark, out).table("coverage_segments").replace(summary.coalesce(1))

    rows = zip((bits for bits, _ in histogram), patterns, assignments)
    segment_lookup = create_literal_df(
        spark, rows, "bits int, pattern string, segment int"
    )
    return keys.join(F.broadcast(segment_lookup), "bits").drop("bits")


def unusual_keys(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Rank all feed keys by an anomaly score based on empirical upper-tail probabilities.

    Per-feed volume and identifier cardinality detect gateways and test lines; rates of missing, late or future
    timestamps and non-canonical keys detect faulty senders. Each measure adds its surprisal, -log2 P(X >= x),
    to the score (based on ECOD, Li et al. 2022). `reasons` lists the top three contributing measures.
    The fitted distribution is written to the `normal_behaviour` table.
    """
    inputs = Inputs(spark, source)
    levels = materialize(
        _volume_and_error_levels(inputs).unionByName(_cardinality_levels(inputs))
    )

    # Levels are log-scale or 5% buckets, so the distribution has at most 127 rows per measure.
    tail_window = Window.partitionBy("measure").orderBy(F.desc("level"))
    key_count = levels.agg(F.count_distinct("row_key")).scalar()
    baseline = (
        levels.groupBy("measure", "level")
        .agg(F.count("*").alias("keys"))
        .withColumn("surprise", F.log2(key_count / F.sum("keys").over(tail_window)))
    )
    baseline = Outputs(spark, out).table("normal_behaviour").replace(baseline)

    contributions = F.sort_array(
        F.collect_list(F.struct("surprise", "measure")), asc=False
    )
    per_key = (
        levels.join(F.broadcast(baseline), ["measure", "level"])
        .groupBy("row_key")
        .agg(contributions.alias("findings"))
    )
    score = F.round(F.aggregate("findings.surprise", F.lit(0.0), Column.__add__), 6)
    scored = per_key.select(
        "row_key",
        score.alias("score"),
        F.slice("findings.measure", 1, 3).alias("reasons"),
    )
    ranked = with_position(scored, [F.desc("score"), "row_key"])
    return ranked.select(
        (F.col("position") + 1).alias("key_rank"), "row_key", "score", "reasons"
    )


def _count_level(count: Column) -> Column:
    return F.floor(2 * F.log2(count + 1)).cast("int")


def _volume_and_error_levels(inputs: Inputs) -> DataFrame:
    """Return (row_key, measure, level) for each key's per-feed row counts and its error rates, omitting zero levels."""
    rows = union_feeds(
        DAILY_FEEDS,
        lambda feed: inputs.sightings(feed).select("row_key", "phonenum", "ts", "day"),
    )
    event_ts = F.col("ts")
    day_start_ts = day_start(F.col("day"))
    error_conditions = {
        "untimed_rows": event_ts == 0,
        "late_rows": (event_ts != 0) & (event_ts < day_start_ts - SECONDS_PER_DAY),
        "future_rows": event_ts >= day_start_ts + SECONDS_PER_DAY,
        "respelled_key": F.col("phonenum") != F.col("row_key"),
    }
    volumes = {
        f"{feed.table}_rows": F.count_if(F.col("source_table") == feed.table)
        for feed in DAILY_FEEDS
    }
    levels = {name: _count_level(count) for name, count in volumes.items()} | {
        name: F.floor(
            20 * F.count_if(condition) / (F.count("*") + _SMOOTHING_COUNT)
        ).cast("int")
        for name, condition in error_conditions.items()
    }
    per_key = rows.groupBy("row_key").agg(
        *[level.alias(name) for name, level in levels.items()]
    )
    return per_key.unpivot("row_key", list(levels), "measure", "level").filter(
        F.col("level") > 0
    )


def _cardinality_levels(inputs: Inputs) -> DataFrame:
    """Return (row_key, measure, level) for each field where a key has more than one distinct value."""

    def unpivot_identifiers(feed: Feed) -> DataFrame:
        fields = {
            measure: blank_to_null(trim(name))
            for name, measure in _CARDINALITY_MEASURES.items()
            if name in feed.fields
        }
        return unpivot_non_null(
            inputs.sightings(feed), ["row_key"], fields, "measure", "value"
        )

    identifiers = union_all(
        unpivot_identifiers(feed) for feed in DAILY_FEEDS if feed.labels
    )
    distinct_counts = identifiers.groupBy("row_key", "measure").agg(
        F.count_distinct("value").alias("count")
    )
    return distinct_counts.filter(F.col("count") > 1).select(
        "row_key", "measure", _count_level(F.col("count")).alias("level")
    )
