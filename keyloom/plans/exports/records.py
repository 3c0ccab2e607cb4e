"""Exports of whole records: typed, nested or wide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.conversion import is_parse_error, parse
from keyloom.functions.text import trim
from keyloom.model import DAILY_FEEDS, DAILY_HARDWARE, DAILY_PROFILE
from keyloom.operators.cells import get_current_cells
from keyloom.operators.records import raise_if_invalid, matching_condition_names
from keyloom.operators.shaping import conform_to_schema
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs

# The numeric fields of a personal record and their types.
PERSON_NUMERIC_TYPES = {"age": "int", "salary": "double", "asset": "long"}

DEVICE_DOCUMENT_SCHEMA = """
    phonenum string, time bigint, imei string, region string,
    slots array<struct<carrier: struct<roaming: boolean, mnc: string, brand: string>, slot: int, iccid: string>>
"""


def typed_profile_records(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the deduplicated personal records of all days to a typed table, returning both valid and invalid ones.

    A numeric field that fails to parse becomes null and is listed in `bad_fields`. Such records are
    quarantined along with their raw values, or fail the job if `strict` is set.
    """
    source_columns = ["phonenum", "name", *PERSON_NUMERIC_TYPES, "time", "day"]
    records = (
        Inputs(spark, source).accepted(DAILY_PROFILE).select(*source_columns).distinct()
    )
    trimmed = {name: trim(name) for name in ("phonenum", "name", *PERSON_NUMERIC_TYPES)}
    parsed = {
        name: parse(trimmed[name], type_name)
        for name, type_name in PERSON_NUMERIC_TYPES.items()
    }
    bad_fields = matching_condition_names(
        {name: is_parse_error(trimmed[name], value) for name, value in parsed.items()}
    )
    typed = records.withColumns(
        {
            **trimmed,
            **parsed,
            "bad_fields": bad_fields,
            "as_sent": F.struct(*source_columns),
        }
    )
    is_valid = F.size("bad_fields") == 0
    if strict:
        raise_if_invalid(
            typed.filter(~is_valid).withColumn(
                "source_table", F.lit(DAILY_PROFILE.table)
            )
        )

    outputs = Outputs(spark, out)
    table = outputs.table("typed_profiles")
    part, rejected = table.stage_unless(
        typed.select(*source_columns, F.when(~is_valid, F.struct("*")).alias("record")),
        "record",
    )
    invalid = typed.limit(0) if rejected is None else rejected.select("record.*")
    invalid = outputs.table("typed_profiles_quarantine").replace(invalid)
    table.publish(part)
    valid = table.read_part(part)
    return valid.withColumn("bad_fields", F.array().cast("array<string>")).unionByName(
        invalid.drop("as_sent")
    )


def nested_device_documents(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    target_schema: StructType | str = DEVICE_DOCUMENT_SCHEMA,
    file_format: str = "parquet",
) -> DataFrame:
    """Write every accepted device sighting conformed to a nested target schema, matching fields by name."""
    sightings = (
        Inputs(spark, source)
        .accepted(DAILY_HARDWARE)
        .withColumn("phonenum", trim("phonenum"))
    )
    return (
        Outputs(spark, out)
        .table("device_documents")
        .replace(conform_to_schema(sightings, target_schema), file_format=file_format)
    )


def wide_profiles(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Pivot each subscriber's cells into one row, with a struct of current values per family.

    The fields come from each family's latest schema, so no pass over the data is needed to discover them.
    A family is null if the subscriber has no cells in it.
    """
    inputs = Inputs(spark, source)
    family_fields = {
        feed.family: [
            field.name for field in inputs.registry.latest(feed.family).fields
        ]
        for feed in DAILY_FEEDS
    }
    # Qualifiers not in any schema collapse into one, which bounds the map size but still marks the family as present.
    known_qualifier = F.when(
        F.col("qualifier").isin(
            [name for names in family_fields.values() for name in names]
        ),
        F.col("qualifier"),
    )
    cells = get_current_cells(inputs.cells().withColumn("qualifier", known_qualifier))
    entry = F.struct(F.coalesce("qualifier", F.lit("")), "value")
    family_maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == name, entry))
        ).alias(name)
        for name in family_fields
    ]
    family_structs = [
        F.when(
            F.size(family) > 0,
            F.struct(*[F.element_at(family, name).alias(name) for name in names]),
        ).alias(family)
        for family, names in family_fields.items()
    ]
    profiles = (
        cells.groupBy("row_key").agg(*family_maps).select("row_key", *family_structs)
    )
    return Outputs(spark, out).table("wide_profiles").replace(profiles)
