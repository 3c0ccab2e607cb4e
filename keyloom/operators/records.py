"""Record validation before storage: type conversion and the cell size limit."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.conversion import (
    NUMBER_TYPES,
    TEXT_TYPES,
    is_parse_error,
    preserves_blanks,
    get_primary_type,
    parse,
    format_value,
)
from keyloom.functions.text import is_blank, trim
from keyloom.sources.registry import Schema


class RejectedRecordError(ValueError):
    """Raised when a strict-mode load finds a record that would otherwise be quarantined."""


@dataclass(frozen=True)
class ValidatedRecords:
    """Keyed rows with the expressions used to validate and store them.

    `values` maps each qualifier to its cell's string value, with the key cell first. `faults` maps qualifiers
    to conditions that invalidate the record. `sent` lists the raw columns to include in quarantine output.
    """

    rows: DataFrame
    sent: Sequence[str]
    values: Mapping[str, Column]
    faults: Mapping[str, Column]

    @property
    def key_qualifier(self) -> str:
        return next(iter(self.values))

    @property
    def is_faulty(self) -> Column:
        return any_of(self.faults.values())

    def faulty(self) -> DataFrame:
        """Return the invalid records' raw columns, with the failing field names in `bad_fields`."""
        return self.rows.filter(self.is_faulty).select(
            *self.sent, matching_condition_names(self.faults).alias("bad_fields")
        )

    @property
    def refusal(self) -> Column:
        """An invalid record's `faulty` row as a struct, or null for a valid record."""
        return F.when(
            self.is_faulty,
            F.struct(
                *self.sent, matching_condition_names(self.faults).alias("bad_fields")
            ),
        )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    conditions = list(conditions)
    return F.greatest(*conditions, F.lit(False)) if conditions else F.lit(False)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    # Concatenating and splitting supports codegen, whereas filtering an array does not.
    joined_names = F.concat_ws(
        "\n", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
    return F.array_remove(F.split(joined_names, "\n"), "")


def is_oversize(value: Column, max_bytes: int) -> Column:
    return F.octet_length(value) > max_bytes


def validate_sizes(
    records: DataFrame,
    raw_columns: Sequence[str],
    values: Mapping[str, Column],
    max_bytes: int,
) -> ValidatedRecords:
    """Flag values that exceed the store's cell size limit, without converting any values."""
    return ValidatedRecords(
        records,
        raw_columns,
        values,
        {name: is_oversize(value, max_bytes) for name, value in values.items()},
    )


def validate_against_schema(
    records: DataFrame, raw_columns: Sequence[str], schema: Schema, max_bytes: int
) -> ValidatedRecords:
    """Trim each field and convert it by its registered type, flagging invalid numbers and oversize values."""
    key_field, *fields = schema.fields
    column_types = {name.lower(): type_name for name, type_name in records.dtypes}
    values = {key_field.name: F.col("row_key")}
    error_conditions = {key_field.name: is_oversize(values[key_field.name], max_bytes)}
    numeric_columns = {}
    for i, field in enumerate(fields):
        type_name = get_primary_type(field.types)
        raw_value = F.expr(f"CAST(`{field.column}` AS STRING)")
        trimmed = trim(raw_value)
        if (type_name, column_types[field.column]) == ("long", "bigint"):
            values[field.name] = raw_value
        elif type_name in TEXT_TYPES:
            values[field.name] = trimmed
            error_conditions[field.name] = is_oversize(trimmed, max_bytes)
        else:
            parsed = parse(trimmed, type_name)
            if type_name in NUMBER_TYPES:
                # Use a separate column so the number is parsed once for both validation and formatting.
                numeric_columns[f"_number{i}"], parsed = parsed, F.col(f"_number{i}")
                error_conditions[field.name] = is_parse_error(trimmed, parsed)
            formatted = format_value(parsed, type_name)
            values[field.name] = (
                F.when(is_blank(trimmed), trimmed).otherwise(formatted)
                if preserves_blanks(field.types)
                else formatted
            )
    return ValidatedRecords(
        records.withColumns(numeric_columns), raw_columns, values, error_conditions
    )


def raise_if_invalid(invalid_records: DataFrame) -> None:
    """Raise `RejectedRecordError` if there is an invalid record. The message includes field names, not values."""
    first_invalid = invalid_records.select("source_table", "bad_fields").first()
    if first_invalid:
        raise RejectedRecordError(
            f"a record of {first_invalid.source_table} cannot be stored because of {first_invalid.bad_fields}"
        )
