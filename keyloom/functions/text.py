"""String normalization and masking helpers shared by all jobs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim(text: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends; `F.trim` would strip only spaces."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or the literal "null", the two upstream markers for a missing value."""
    return text.isin("", "null")


def blank_to_null(text: Column) -> Column:
    return F.when(~is_blank(text), text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, preserving the string length in every locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keep_initial(text: Column) -> Column:
    """Mask everything after the first character with a single asterisk, which also hides the length."""
    return F.concat(F.substring(text, 1, 1), F.lit("*"))


def keep_last_four(text: Column) -> Column:
    """Mask all but the last four characters. Strings of four characters or fewer are fully masked."""
    length = F.length(text)
    unmasked_length = F.when(length > 4, 4).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - unmasked_length), F.right(text, unmasked_length)
    )
