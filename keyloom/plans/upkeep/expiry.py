"""Retention jobs that remove expired data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import SECONDS_PER_DAY, parse_day_start
from keyloom.model import (
    CELL_KEY_COLUMNS,
    CELL_VERSION_COLUMNS,
    DEFAULT_DAY,
    DOCUMENT_COLUMNS,
    ENTRY_COLUMNS,
    INDEX_TABLE,
    PROFILE_TABLE,
)
from keyloom.operators.skew import lookup_join, top_n_per_group
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.table import LOAD


def index_retention(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    keep_days: int = 180,
) -> DataFrame:
    """Remove index values last seen for a subscriber more than `keep_days` days before `day`.

    Retained values also keep their older documents, deduplicated. Values that have never had a date
    are retained because their age is unknown.
    """
    store = Rewrite(Inputs(spark, source), Outputs(spark, out), INDEX_TABLE)
    documents_df = store.rows.select(*DOCUMENT_COLUMNS, LOAD)
    last_seen_df = documents_df.groupBy(*ENTRY_COLUMNS).agg(
        F.max("date").alias("last_seen"), F.bool_or(F.col("date") != 0).alias("dated")
    )
    expired_df = last_seen_df.filter(
        F.col("dated")
        & (F.col("last_seen") < parse_day_start(day) - keep_days * SECONDS_PER_DAY)
    )
    retained_df = lookup_join(
        documents_df, expired_df.select(*ENTRY_COLUMNS), ENTRY_COLUMNS, "left_anti"
    )
    # Assign load id 0 to documents written by multiple loads, so rerunning one load cannot remove them.
    load_id = F.when(F.min(LOAD) == F.max(LOAD), F.min(LOAD)).otherwise(0)
    return store.table.replace(
        retained_df.groupBy(*DOCUMENT_COLUMNS).agg(load_id.alias(LOAD))
    )


def cell_store_compaction(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    keep_days: int = 90,
    max_versions: int = 3,
) -> DataFrame:
    """Compact the profile table to at most `max_versions` versions per cell, numbered latest first.

    The current version is always retained; older ones only if they are within `keep_days` of `day`.
    """
    store = Rewrite(Inputs(spark, source), Outputs(spark, out), PROFILE_TABLE)
    ranked_df = top_n_per_group(
        store.rows, CELL_KEY_COLUMNS, [F.desc("ts")], max_versions
    )
    retained_df = ranked_df.filter(
        (F.col("rank") == 1)
        | (F.col("ts") >= parse_day_start(day) - keep_days * SECONDS_PER_DAY)
    )
    compacted_df = store.replace(
        retained_df.withColumnRenamed("rank", "version_no"), notes=["version_no"]
    )
    return compacted_df.select(*CELL_VERSION_COLUMNS, "version_no")
