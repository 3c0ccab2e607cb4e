"""Merge sightings into timestamped cell versions.

Cells with the same row key, family and timestamp are packed into one row, with a slot per field. Sorts and
shuffles therefore carry those three columns once per sighting instead of once per field, and no field names.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.model import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS
from keyloom.operators.frames import filter_not_null, union_all

# Internal column that flags versions from a feed, which take precedence over stored ones with the same timestamp.
FROM_FEED = "_fed"

# A slot is encoded as "<source marker> <value>", so the maximum string is the version that takes precedence.
_STORED_MARK, _FED_MARK = "0", "1"


class FamilyUpdate(NamedTuple):
    """One family's sightings, with `row_key` and `ts`, and their string cell values keyed by qualifier."""

    rows: DataFrame
    values: Mapping[str, Column]


def merge_versions(stored: DataFrame, updates: Mapping[str, FamilyUpdate]) -> DataFrame:
    """Merge per-family updates into stored versions, returning (*CELL_VERSION_COLUMNS, FROM_FEED, is_current).

    The result has one row per cell and timestamp. Ties go to the feed version, then to the greatest value.
    Null updates are ignored. `is_current` flags the latest version of each cell. No task has to hold all
    versions of a key, even a hot one.
    """
    slots = [
        f"_{i}"
        for i in range(1 + max(len(update.values) for update in updates.values()))
    ]
    field_arrays = [F.array(*map(F.lit, update.values)) for update in updates.values()]
    fields = F.try_element_at(
        F.map_from_arrays(F.lit(list(updates)), F.array(*field_arrays)), F.col("family")
    )
    incoming = [
        _pack_incoming_versions(family, update, slots)
        for family, update in updates.items()
    ]
    packed = union_all(
        [_pack_stored_versions(stored, fields, slots), *incoming], pad=True
    )

    packed_with_flags = union_all([packed, _flag_latest_slots(packed, slots)], pad=True)
    merged = packed_with_flags.groupBy(*CELL_KEY_COLUMNS, "ts").agg(
        *(F.max(name).alias(name) for name in [*slots, "newest"])
    )
    cells = filter_not_null(
        merged.select(
            *CELL_KEY_COLUMNS,
            "ts",
            "newest",
            F.posexplode(F.array(*slots)).alias("slot", "text"),
        ),
        "text",
    )
    unpacked = cells.withColumns(
        {
            "qualifier": F.coalesce("qualifier", F.get(fields, F.col("slot") - 1)),
            "value": F.when(F.octet_length("text") > 1, F.substr("text", F.lit(3))),
            FROM_FEED: F.col("text").startswith(_FED_MARK),
        }
    )
    is_current = " AND ".join(
        [
            "substr(newest, slot + 1, 1) <=> '1'",
            *(f"{name} IS NOT NULL" for name in CELL_KEY_COLUMNS),
        ]
    )
    return unpacked.select(
        *CELL_VERSION_COLUMNS, FROM_FEED, F.expr(is_current).alias("is_current")
    )


def _pack_stored_versions(
    stored: DataFrame, fields: Column, slots: Sequence[str]
) -> DataFrame:
    """Pack each stored version into its field's slot. Fields absent from the updates keep their qualifier and use slot 0."""
    is_from_feed = F.col(FROM_FEED) if FROM_FEED in stored.columns else F.lit(False)
    encoded = stored.withColumns(
        {
            "slot": F.coalesce(F.array_position(fields, F.col("qualifier")), F.lit(0)),
            "text": F.concat_ws(
                " ", F.when(is_from_feed, _FED_MARK).otherwise(_STORED_MARK), "value"
            ),
        }
    )
    slot_values = [
        F.when(F.col("slot") == i, F.col("text")).alias(slot)
        for i, slot in enumerate(slots)
    ]
    qualifier = F.when(F.col("slot") == 0, F.col("qualifier")).alias("qualifier")
    return encoded.select("row_key", "family", qualifier, "ts", *slot_values)


def _pack_incoming_versions(
    family: str, update: FamilyUpdate, slots: Sequence[str]
) -> DataFrame:
    prefix = F.lit(f"{_FED_MARK} ")
    slot_values = [
        F.concat(prefix, value).alias(slot)
        for slot, value in zip(slots[1:], update.values.values())
    ]
    return update.rows.select(
        "row_key", F.lit(family).alias("family"), "ts", *slot_values
    )


def _flag_latest_slots(packed: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Return a row per timestamp at which a cell has its latest version; `newest` has a 1 for each such slot, else a 0."""
    latest_ts = packed.groupBy(*CELL_KEY_COLUMNS).agg(
        *(F.expr(f"max(nvl2({slot}, ts, NULL)) AS {slot}") for slot in slots)
    )
    by_ts = filter_not_null(
        latest_ts.withColumn("ts", F.explode(F.array_distinct(F.array(*slots)))), "ts"
    )
    flags = [F.when(F.col(slot) == F.col("ts"), "1").otherwise("0") for slot in slots]
    return by_ts.select(*CELL_KEY_COLUMNS, "ts", F.concat(*flags).alias("newest"))
