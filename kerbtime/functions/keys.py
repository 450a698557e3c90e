"""Surrogate keys and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5, sha2, struct, to_json, unhex

# Separator and null placeholder for surrogate keys. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
KEY_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the columns, concatenated in order as strings. Never null.

    The separator can occur inside values, so ('A-B', 'C') and ('A', 'B-C') produce the same key.
    `audits.keys` detects these collisions.
    """
    return md5(key_text(*columns))


def key_text(*columns: str) -> Column:
    """Return the `surrogate_key` hash input. Group by it to hash once per group, not per row."""
    parts = ", ".join(f"coalesce(string({column}), '{KEY_NULL}')" for column in columns)
    return expr(f"concat_ws('{KEY_SEPARATOR}', {parts})")


def may_have_key_collision(*columns: str) -> Column:
    """Check whether other values could share this `surrogate_key`; much cheaper than hashing."""
    text = " || ".join(f"string({column})" for column in columns)
    is_ambiguous = (
        f"contains({text}, '{KEY_SEPARATOR}') OR contains({text}, '{KEY_NULL}')"
    )
    return expr(f"coalesce({is_ambiguous}, true)")


def row_fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns for null-safe row equality checks."""
    return unhex(sha2(to_json(struct(*columns)), 256))
