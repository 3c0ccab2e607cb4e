"""Jobs that repair or roll back a store after incomplete or incorrect loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank, trim
from keyloom.functions.times import SECONDS_PER_DAY, parse_day_start
from keyloom.model import (
    CELL_KEY_COLUMNS,
    DEFAULT_DAY,
    ENTRY_COLUMNS,
    INDEX_TABLE,
    PROFILE_TABLE,
)
from keyloom.operators.cells import latest, select_searchable_cells
from keyloom.operators.documents import with_document_id
from keyloom.operators.frames import max_per_group
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite


def index_gap_repair(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    id_basis: str = "label",
) -> DataFrame:
    """Backfill current searchable profile values that are missing from the index and return the new documents.

    Gaps occur when a run loads only the profile table, and the source rows may no longer exist by the time
    the gaps are detected. Blank values are skipped. Rerunning on the result adds no documents.
    """
    inputs = Inputs(spark, source)
    index = Rewrite(inputs, Outputs(spark, out), INDEX_TABLE)
    current_df = max_per_group(
        select_searchable_cells(inputs.cells()),
        ["phonenum", "attriname"],
        ["ts", "value"],
    )
    expected_df = current_df.select(
        "phonenum",
        "attriname",
        trim("value").alias("attrivalue"),
        F.col("ts").alias("date"),
    )
    indexed_df = index.rows.select(*ENTRY_COLUMNS).distinct()
    missing_df = expected_df.filter(~is_blank(F.col("attrivalue"))).join(
        indexed_df, list(ENTRY_COLUMNS), "left_anti"
    )
    return index.extend(with_document_id(missing_df, id_basis))


def profile_rollback(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    day: str = DEFAULT_DAY,
    days_back: int = 30,
) -> DataFrame:
    """Roll back the profile table to `days_back` days before `day` and return the changed cells.

    Versions at or after the cutoff are dropped. `restored_value` is null if a cell has no version left,
    either because it was created after the cutoff or because compaction removed its older versions.
    """
    outputs = Outputs(spark, out)
    store = Rewrite(Inputs(spark, source), outputs, PROFILE_TABLE)
    is_before_cutoff = F.col("ts") < parse_day_start(day) - days_back * SECONDS_PER_DAY
    cells_df = store.rows.groupBy(*CELL_KEY_COLUMNS).agg(
        latest("value")["value"].alias("undone_value"),
        latest(F.when(is_before_cutoff, F.col("value")))["value"].alias(
            "restored_value"
        ),
    )
    # Write the audit log first, since a rerun cannot recompute the changes from the rewritten table.
    audit_table = outputs.table("rolled_back_cells")
    audit_part = audit_table.put(
        cells_df.filter(~F.col("undone_value").eqNullSafe(F.col("restored_value")))
    )
    store.replace(store.rows.filter(is_before_cutoff))
    return audit_table.read_part(audit_part)
