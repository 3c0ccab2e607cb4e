"""Profile lookups by phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import normalize_request_key
from keyloom.model import CELL_KEY_COLUMNS
from keyloom.operators.ordering import MAX_TIMESTAMP, as_of
from keyloom.operators.skew import lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.scratch import materialize

# Sign-in records are never returned by lookups.
SERVED_FAMILIES = ("s_profile", "s_vid", "s_hardware")


def profile_fetch(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the subscriber's cells for each key term, as of the term's timestamp.

    Bare phone numbers are normalized to row keys. An unmatched term yields one row with null cell fields.
    """
    inputs = Inputs(spark, source)
    terms = inputs.terms("key").select(
        "term_id",
        normalize_request_key(F.col("attrivalue")).alias("row_key"),
        F.coalesce("as_of", F.lit(MAX_TIMESTAMP)).alias("moment"),
    )
    served_cells = inputs.cells().filter(F.col("family").isin(*SERVED_FAMILIES))
    versions = materialize(
        lookup_join(
            served_cells, terms.select("row_key").distinct(), ["row_key"], "left_semi"
        )
    )

    # Join request timestamps to distinct cell keys, since a hot key can have any number of cell versions.
    request_times = terms.select("row_key", F.col("moment").alias("ts")).distinct()
    cell_requests = lookup_join(
        request_times, versions.select(*CELL_KEY_COLUMNS).distinct(), ["row_key"]
    )
    matches = as_of(versions, cell_requests, CELL_KEY_COLUMNS, "ts").filter(
        F.col("event").isNotNull()
    )
    cells = matches.select(
        *CELL_KEY_COLUMNS, F.col("ts").alias("moment"), "event.value", "event.ts"
    )
    return lookup_join(terms, cells, ["row_key", "moment"], "left").select(
        "term_id", *CELL_KEY_COLUMNS, "value", "ts"
    )
