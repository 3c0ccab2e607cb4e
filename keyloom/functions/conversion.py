"""Conversion of trimmed strings to the primitive types of a registered schema.

A field's type is a sequence of Avro type names: one for a simple type, several for a union. Union members
are tried in order. A member that yields no value falls through to the next; a parse failure is an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.text import is_blank

TEXT_TYPES = ("string", "bytes")
NUMBER_TYPES = ("int", "long", "float", "double")
PRIMITIVE_TYPES = ("null", "boolean", *NUMBER_TYPES, *TEXT_TYPES)

_TRUE_PATTERN = r"(?i)\Atrue\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# Number of significant digits guaranteed to round-trip through each floating-point type.
_EXACT_DIGITS = {"float": 6, "double": 15}


def get_primary_type(types: Sequence[str]) -> str:
    """Return the type used to parse non-blank text: the first non-null member, or "null" if there is none."""
    return next((name for name in types if name != "null"), "null")


def preserves_blanks(types: Sequence[str]) -> bool:
    """Return whether this type treats the empty string and "null" as literal values rather than missing data."""
    return any(name in TEXT_TYPES for name in types)


def parse(text: Column, type_name: str, finite: bool = True) -> Column:
    """Parse text as the given type. Non-text types yield null for blank, malformed or out-of-range input.

    The format is validated first because Spark's casts are more lenient ("yes", "1.5" as an integer, "inf").
    If `finite` is False, floating-point overflow yields infinity instead of null.
    """
    if type_name in TEXT_TYPES:
        return text
    if type_name == "null":
        return F.lit(None).cast("string")
    if type_name == "boolean":
        return F.when(~is_blank(text), text.rlike(_TRUE_PATTERN))
    if type_name in ("int", "long"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name))
    number = text.try_cast(type_name)
    is_valid = text.rlike(_DECIMAL_PATTERN)
    return F.when(
        is_valid & (F.abs(number) < float("inf")) if finite else is_valid, number
    )


def is_parse_error(text: Column, parsed: Column) -> Column:
    """Return whether non-null, non-blank text failed to parse as a number. The result is never null."""
    return text.isNotNull() & ~is_blank(text) & parsed.isNull()


def format_value(value: Column, type_name: str) -> Column:
    """Format a parsed value as cell text. Floats use their shortest representation, such as 5.0 or 1.25E7."""
    text = value.cast("string")
    if type_name not in _EXACT_DIGITS:
        return text
    # Before Java 19, the JVM prints redundant digits for some numbers in scientific notation.
    digits = _EXACT_DIGITS[type_name]
    as_double = value.cast("double")
    candidates = [
        F.format_string(f"%.{precision}E", as_double)
        for precision in range(digits - 1, digits + 2)
    ]
    shortest = F.coalesce(
        *[F.when(c.try_cast(type_name) == value, c) for c in candidates], text
    )
    normalized = F.regexp_replace(
        shortest, r"(\.[0-9]+?)0*E\+?(-?)0*([0-9]+)", "$1E$2$3"
    )
    return F.when(text.rlike(rf"\.[0-9]{{{digits},}}E"), normalized).otherwise(text)
