"""Pseudonymized personal profiles for analysts, who must not be able to identify the subscribers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.ids import pseudonym
from keyloom.functions.text import blank_to_null, keep_initial, keep_last_four, trim
from keyloom.model import DAILY_PROFILE
from keyloom.operators.cells import current_value
from keyloom.operators.skew import collect_top_n_per_group
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import create_literal_df

# For demo runs only: anyone who knows the secret can test a guessed key against a pseudonym.
DEMO_SECRET = "demo:"

# The exported fields that an acquaintance of the subscriber would know.
QUASI_IDENTIFIERS = ("name", "gender", "birth_year")

_NUMBER_FIELDS = ("bankcard", "idcard", "telephone")


def masked_profile_export(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Export the personal profiles with keys pseudonymized and identifying fields masked.

    Names are reduced to their initial, dates of birth to their year, and numbers to their last four characters.
    """
    # Without the sort, rows would stay in key order, which would leak the original keys.
    masked = _mask_profiles(Inputs(spark, source), secret).sortWithinPartitions(
        "pseudonym"
    )
    return Outputs(spark, out).table("masked_profiles").replace(masked)


def masked_export_risk(
    spark: SparkSession,
    source: Source | str,
    secret: str = DEMO_SECRET,
    min_group_size: int = 5,
) -> DataFrame:
    """Return the masked profiles at risk of re-identification, to suppress or generalize before a release.

    A profile is at risk if fewer than `min_group_size` profiles share its initial, gender and birth year
    (k-anonymity, Sweeney 2002). Null counts as a value, since a missing field is observable too.
    """
    masked = _mask_profiles(Inputs(spark, source), secret)
    groups = collect_top_n_per_group(
        masked, QUASI_IDENTIFIERS, ["pseudonym"], min_group_size, members="pseudonym"
    )
    group_size = F.size("members")
    at_risk = groups.filter(group_size < min_group_size)
    return at_risk.select(
        F.explode("members").alias("pseudonym"),
        *QUASI_IDENTIFIERS,
        group_size.alias("crowd_size"),
    )


def _mask_profiles(inputs: Inputs, secret: str) -> DataFrame:
    family = DAILY_PROFILE.family
    fields = ["name", "gender", "birth", *_NUMBER_FIELDS]
    cells = inputs.cells().filter(F.col("family") == family)
    profiles = cells.groupBy("row_key").agg(
        *[trim(current_value(family, name)).alias(name) for name in fields]
    )
    cleaned = profiles.withColumns(
        {name: blank_to_null(F.col(name)) for name in fields}
    )
    # A literal would expose the secret in query plans and event logs; table contents appear in neither.
    secret_subquery = create_literal_df(
        inputs.spark, [(secret,)], "secret string"
    ).scalar()
    return cleaned.select(
        pseudonym("row_key", secret_subquery).alias("pseudonym"),
        keep_initial(F.col("name")).alias("name"),
        "gender",
        F.regexp_substr("birth", F.lit(r"\A[0-9]{4}")).cast("int").alias("birth_year"),
        *[keep_last_four(F.col(name)).alias(name) for name in _NUMBER_FIELDS],
    )
