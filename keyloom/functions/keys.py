"""Subscriber key validation and normalization.

The store key for the number 8612000000042 is `0042_8612000000042`. The last four digits act as a salt prefix
that distributes consecutive numbers across a sorted store. Daily feeds already use this format and are
only validated. History tables use legacy formats that must be normalized.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.text import trim

# A store key has 18 characters; an unsalted number has 13 and starts with the mobile prefix.
KEY_LENGTH = 18
NUMBER_LENGTH = 13
MOBILE_PREFIX = "861"

# Body of a regex character class matching any Unicode decimal digit below U+10000.
_DIGITS = r"0-9[\p{Nd}&&[\x{80}-\x{FFFF}]]"

# Fast path: nearly all keys match these patterns, so most rows skip the slower general checks.
_STANDARD_FEED_KEY_PATTERN = r"\A\d{4}_\d{13}\z"
_STANDARD_HISTORY_KEY_PATTERN = r"\A(?:\d{4}-)?861\d{10}\z"


def _is_numeric(text: Column, separator: str) -> Column:
    """Return whether the text contains only digits and separators, with at least one digit."""
    return text.rlike(rf"\A\{separator}*+[{_DIGITS}][\{separator}{_DIGITS}]*+\z")


def _is_bare_number(text: Column) -> Column:
    return (F.length(text) == NUMBER_LENGTH) & text.startswith(MOBILE_PREFIX)


def _add_salt_prefix(number: Column) -> Column:
    return F.concat(F.substring(number, -4, 4), F.lit("_"), number)


def is_feed_key(phonenum: Column | str) -> Column:
    """Return whether a daily feed's phonenum is valid. If so, the trimmed value is its store key."""
    return F.rlike(phonenum, F.lit(_STANDARD_FEED_KEY_PATTERN)) | _is_numeric(
        trim(phonenum), "_"
    )


def feed_key_fault(phonenum: Column) -> Column:
    """Return the rejection reason for a daily feed's phonenum, or null if it is valid."""
    return (
        F.when(phonenum.isNull(), "null_key")
        .when(is_feed_key(phonenum), None)
        .when(trim(phonenum).rlike(r"\A_*+\z"), "empty_key")
        .otherwise("not_numeric")
    )


def is_history_key(phonenum: Column | str) -> Column:
    """Return whether a history table's phonenum can be normalized by `history_key`."""
    trimmed = trim(phonenum)
    valid_format = (F.length(trimmed) == KEY_LENGTH) | _is_bare_number(trimmed)
    return F.rlike(phonenum, F.lit(_STANDARD_HISTORY_KEY_PATTERN)) | (
        valid_format & _is_numeric(trimmed, "-")
    )


def history_key(phonenum: Column | str) -> Column:
    """Normalize a phonenum to its store key. The input must satisfy `is_history_key`."""
    trimmed = trim(phonenum)
    return F.when(
        F.length(trimmed) == KEY_LENGTH, F.replace(trimmed, F.lit("-"), F.lit("_"))
    ).otherwise(_add_salt_prefix(trimmed))


def history_key_outcome(phonenum: Column) -> Column:
    """Classify a history table's phonenum by its normalization rule or rejection reason."""
    trimmed = trim(phonenum)
    return (
        F.when(phonenum.isNull(), "null_key")
        .when(~_is_numeric(trimmed, "-"), "not_numeric")
        .when(F.length(trimmed) == KEY_LENGTH, "full_length")
        .when(_is_bare_number(trimmed), "prefixed")
        .otherwise("wrong_shape")
    )


def normalize_request_key(term: Column) -> Column:
    """Convert a trimmed request term to a store key, adding the salt prefix if it is an unsalted number."""
    return F.when(_is_bare_number(term), _add_salt_prefix(term)).otherwise(term)


def subscriber_number(key: Column | str) -> Column:
    """Extract the subscriber number from a key in any format: trim it and take the text after the last underscore."""
    return F.substring_index(trim(key), "_", -1)


def canonical_key(row_key: Column | str) -> Column:
    """Return the canonical form of a stored key, or null if it does not end in a well-formed number."""
    number = F.substring_index(row_key, "_", -1)
    return F.when(
        _is_bare_number(number) & number.rlike(r"\A[0-9]+\z"), _add_salt_prefix(number)
    )


def repair_key(phonenum: Column | str) -> Column:
    """Rebuild a malformed key whose last digit sequence is a well-formed number; otherwise return null."""
    is_canonical = trim(phonenum).rlike(r"\A(\d{4})_861\d{6}\1\z")
    return F.when(
        ~is_canonical,
        canonical_key(F.regexp_extract(phonenum, r"(?<!\d)(\d++)\D*+\z", 1)),
    )
