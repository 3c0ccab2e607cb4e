"""Document ids, pseudonyms and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_id(key: Column | str, label: Column | str, basis: Column | str) -> Column:
    """Compute a document id as an MD5 hex digest without leading zeros.

    Existing indexes pass the label as `basis`, so all values of an attribute share an id. Pass the value
    instead to get one id per value. The hash input resembles JSON, but nothing is escaped.
    """
    hash_input = F.concat(
        F.lit('{"phonenum":"'),
        key,
        F.lit('","attriname":"'),
        label,
        F.lit('","attrivalue":"'),
        basis,
        F.lit('"}'),
    )
    zero = F.lit("0")
    # An all-zero digest trims to the empty string, the only result that sorts below "0".
    return F.greatest(F.ltrim(F.md5(hash_input), zero), zero)


def pseudonym(key: Column | str, secret: Column) -> Column:
    """Pseudonymize a key with a deterministic hash that cannot be linked back to it without the secret."""
    return F.sha2(F.concat(secret, key), 256)


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """Return two 64-bit hashes that form a 128-bit fingerprint for comparing wide rows."""
    # Spark's hash functions skip nulls, so include null flags to distinguish ("a", null) from (null, "a").
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {hash_args}) AS _fingerprint{seed}")
        for seed in range(2)
    ]
