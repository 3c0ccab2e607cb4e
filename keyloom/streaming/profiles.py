"""Streaming jobs that keep per-subscriber tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank, trim
from keyloom.functions.times import hour_start
from keyloom.model import ACCOUNT_FIELDS, DAILY_HARDWARE, DAILY_VID
from keyloom.operators.cells import latest, trimmed_cell_values
from keyloom.operators.frames import filter_not_null
from keyloom.operators.skew import top_n_per_group
from keyloom.sources.inputs import Source
from keyloom.sources.outputs import Outputs
from keyloom.streaming.runner import Pace, StreamInputs, read_or_empty, run

_SIMS_SCHEMA = "row_key string, current_imsi string, current_seen bigint, previous_imsi string, previous_seen bigint"


def stream_profile_upsert(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one wide row per key with the latest non-null value of each account field.

    Late data never overwrites a newer value. Each batch upserts only the keys it contains.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    events = inputs.sightings(DAILY_VID).withColumns(
        trimmed_cell_values(ACCOUNT_FIELDS)
    )
    accounts = events.groupBy("row_key").agg(
        *[latest(name)["value"].alias(name) for name in ACCOUNT_FIELDS],
        F.max("ts").alias("last_time"),
    )
    table = outputs.table("account_profiles", key=["row_key"])
    run(
        accounts,
        outputs,
        "account-profiles",
        pace,
        table,
        lambda batch_df, _: table.put(batch_df),
    )
    return read_or_empty(table, accounts.schema)


def stream_sim_changes(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the two most recently seen SIMs per key, and return the keys that have changed SIM.

    A key's latest two SIMs can be derived from its stored pair and its new events. The table is therefore the
    only state, it stores just two SIMs even for a gateway that reports millions, and replays are idempotent.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    device_events = filter_not_null(inputs.sightings(DAILY_HARDWARE), "time", "imsi")
    sim_events = device_events.select(
        "row_key", trim("imsi").alias("imsi"), F.col("time").alias("seen")
    )
    table = outputs.table("latest_sims", key=["row_key"])

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        sims = _get_latest_two_sims(batch_df)
        if not table.exists():
            table.put(sims)
            return
        # Cache the batch so the optimizer knows its size and can look up a few keys without shuffling the table.
        if sims.cache().count():
            combined_df = sims.unionByName(table.read(keys=sims.select("row_key")))
            unpivot_expr = "stack(2, current_imsi, current_seen, previous_imsi, previous_seen) AS (imsi, seen)"
            table.put(
                _get_latest_two_sims(
                    filter_not_null(
                        combined_df.selectExpr("row_key", unpivot_expr), "imsi"
                    )
                )
            )
        sims.unpersist()

    run(
        sim_events.filter(~is_blank(F.col("imsi"))),
        outputs,
        "latest-sims",
        pace,
        table,
        upsert_batch,
    )
    return read_or_empty(table, _SIMS_SCHEMA).dropna(subset="previous_imsi")


def stream_feed_match(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain both feeds' row counts and the latest IMEI for each key and hour with account activity.

    `device_rows` is 0 when the activity has no matching device event. The streams are unioned and aggregated
    rather than joined, so either can lag the other, and a hot key never causes a many-to-many row explosion.
    """
    inputs = StreamInputs(spark, source, pace)
    outputs = Outputs(spark, out)
    accounts = inputs.sightings(DAILY_VID).select(
        "row_key", "time", F.lit(True).alias("is_account")
    )
    devices = inputs.sightings(DAILY_HARDWARE).select(
        "row_key", "time", F.lit(False).alias("is_account"), "imei"
    )
    events = filter_not_null(
        accounts.unionByName(devices, allowMissingColumns=True), "time"
    )
    hourly_stats = events.groupBy(
        "row_key", hour_start(F.col("time")).alias("hour_start")
    ).agg(
        F.count_if("is_account").alias("account_rows"),
        F.count_if(~F.col("is_account")).alias("device_rows"),
        latest(trim("imei"), order=["time"])["value"].alias("imei"),
    )
    table = outputs.table("feed_matches", key=["row_key", "hour_start"])
    active_hours = hourly_stats.filter(F.col("account_rows") > 0)
    run(
        active_hours,
        outputs,
        "feed-matches",
        pace,
        table,
        lambda batch_df, _: table.put(batch_df),
    )
    return read_or_empty(table, hourly_stats.schema)


def _get_latest_two_sims(sim_events: DataFrame) -> DataFrame:
    sims = sim_events.groupBy("row_key", "imsi").agg(F.max("seen").alias("seen"))
    ranked = top_n_per_group(sims, ["row_key"], [F.desc("seen"), F.desc("imsi")], 2)
    return ranked.groupBy("row_key").agg(
        *[
            F.max(F.when(F.col("rank") == rank, F.col(name))).alias(f"{prefix}_{name}")
            for rank, prefix in enumerate(("current", "previous"), 1)
            for name in ("imsi", "seen")
        ]
    )
