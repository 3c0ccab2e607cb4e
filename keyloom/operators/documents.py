"""Convert wide feed rows to index documents, one per key, attribute, value and timestamp."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.ids import document_id
from keyloom.functions.text import trim
from keyloom.model import ENTRY_COLUMNS, Feed
from keyloom.operators.cells import raw_cell_values
from keyloom.operators.frames import unpivot_non_null

# Maps each id basis to the column used for the third part of a document id.
ID_BASES = {"label": "attriname", "value": "attrivalue"}


def unpivot_attributes(df: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    """Unpivot a feed's searchable non-null values to (*keep, attriname, attrivalue) rows, without trimming."""
    values_by_label = {
        feed.labels[column]: value
        for column, value in raw_cell_values(feed.labels).items()
    }
    return unpivot_non_null(df, keep, values_by_label, "attriname", "attrivalue")


def unpivot_distinct_attributes(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the deduplicated attribute rows to load.

    Deduplication is per table, on the raw values. Rows that only become equal after trimming or key
    conversion are all kept, for consistency with existing indexes.
    """
    return unpivot_attributes(df, feed, ["phonenum", feed.time_column]).distinct()


def to_index_entries(attributes_df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Convert attribute rows with `row_key` and `ts` to (phonenum, attriname, attrivalue, date, *keep), trimming values."""
    return attributes_df.select(
        F.col("row_key").alias("phonenum"),
        "attriname",
        trim("attrivalue").alias("attrivalue"),
        F.col("ts").alias("date"),
        *keep,
    )


def with_document_id(entries_df: DataFrame, basis: str = "label") -> DataFrame:
    """Convert index entries to documents by adding an `id` column after `attrivalue`."""
    if basis not in ID_BASES:
        raise ValueError(
            f"the id basis must be one of {sorted(ID_BASES)}, got {basis!r}"
        )
    other_cols = [name for name in entries_df.columns if name not in ENTRY_COLUMNS]
    return entries_df.select(
        *ENTRY_COLUMNS,
        document_id("phonenum", "attriname", ID_BASES[basis]).alias("id"),
        *other_cols,
    )
