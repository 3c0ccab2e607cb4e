"""Jobs that migrate stored data to new document ids and row keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import canonical_key
from keyloom.model import (
    CELL_KEY_COLUMNS,
    CELL_VERSION_COLUMNS,
    ENTRY_COLUMNS,
    INDEX_TABLE,
    PROFILE_TABLE,
)
from keyloom.operators.documents import with_document_id
from keyloom.operators.frames import max_per_group
from keyloom.operators.skew import lookup_joiner
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.scratch import materialize
from keyloom.sources.table import LOAD


def index_value_id_migration(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Deduplicate the index to one document per entry, with an id that includes the value.

    This prevents a store that upserts by id from overwriting all but one of a subscriber's
    values. Later loads should use the id basis "value".
    """
    store = Rewrite(Inputs(spark, source), Outputs(spark, out), INDEX_TABLE)
    merged_df = store.rows.groupBy(*ENTRY_COLUMNS).agg(
        F.max("date").alias("date"), F.count("*").alias("document_count")
    )
    return store.replace(
        with_document_id(merged_df, basis="value"), notes=["document_count"]
    )


def row_key_repair(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Move cells from unprefixed or incorrectly prefixed keys to the canonical key and return the merged cells.

    Each cell of an affected subscriber keeps its latest version across all key variants; `source_key` is
    that version's original key. Rows of other subscribers are rewritten unchanged.
    """
    store = Rewrite(Inputs(spark, source), Outputs(spark, out), PROFILE_TABLE)
    cells_df = store.rows.withColumn("canonical", canonical_key("row_key"))
    affected_keys_df = materialize(
        cells_df.filter(F.col("canonical") != F.col("row_key"))
        .select("canonical")
        .distinct()
    )
    join_affected = lookup_joiner(cells_df, affected_keys_df, ["canonical"])
    affected_df = join_affected(cells_df, "left_semi")
    unaffected_df = join_affected(cells_df, "left_anti").select(*store.rows.columns)

    rekeyed_df = affected_df.withColumns(
        {"row_key": F.col("canonical"), "source_key": F.col("row_key")}
    )
    merged_df = max_per_group(
        rekeyed_df, CELL_KEY_COLUMNS, ["ts", "value", "source_key", LOAD]
    )
    value = F.when(F.col("qualifier") == "phonenum", F.col("row_key")).otherwise(
        F.col("value")
    )

    repaired_df = merged_df.withColumn("value", value).select(
        *CELL_VERSION_COLUMNS, "source_key", LOAD
    )
    repaired_part = store.table.stage(repaired_df, notes=["source_key"])
    store.publish(store.table.stage(unaffected_df), repaired_part)
    return store.table.read_part(repaired_part).drop(LOAD)
