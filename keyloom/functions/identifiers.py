"""Format and checksum validation for IMEI, IMSI, bank card and national ID numbers."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTIFIER_PATTERNS = {
    "imei": r"\A[0-9]{15}\z",
    "imsi": r"\A[0-9]{15}\z",
    "bankCard": r"\A[0-9]{16,19}\z",
    "idNum": r"\A[0-9]{17}[0-9X]\z",
}

# ISO 7064 MOD 11-2: the weight of each digit, and the check character for each remainder.
_ID_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
_ID_CHECK_CHARACTERS = "10X98765432"


def _has_valid_id_checksum(number: Column) -> Column:
    products = [
        number.substr(position, 1).cast("int") * weight
        for position, weight in enumerate(_ID_WEIGHTS, 1)
    ]
    return F.substring(
        F.lit(_ID_CHECK_CHARACTERS), reduce(add, products) % 11 + 1, 1
    ) == number.substr(18, 1)


def verdict(label: Column, number: Column) -> Column:
    """Validate a number whose label is in `IDENTIFIER_PATTERNS`, returning "bad_form", "bad_check" or "ok"."""
    valid_format = F.coalesce(
        *[
            F.when(label == name, number.rlike(regex))
            for name, regex in IDENTIFIER_PATTERNS.items()
        ]
    )
    valid_checksum = (
        F.when(label == "imsi", True)
        .when(label == "idNum", _has_valid_id_checksum(number))
        .otherwise(F.call_function("luhn_check", number))
    )
    return (
        F.when(~valid_format, "bad_form")
        .when(~valid_checksum, "bad_check")
        .otherwise("ok")
    )
