"""Deterministic surrogate keys that are stable across runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    unhex,
    unix_micros,
    when,
)

_DIGEST_BYTES = 16


def surrogate_key(*cols: Column) -> Column:
    """Return a non-null MD5 hash of `cols`.

    Each value is length-prefixed, so null is distinct from every string and the boundaries
    between values are unambiguous.
    """
    strings = [col.cast("string") for col in cols]
    prefixed = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in strings
    ]
    return md5(concat(*prefixed))


def event_key(entity_id: str, ts_col: str) -> Column:
    """Return an event's surrogate key, derived from its entity id and timestamp."""
    return surrogate_key(F.col(entity_id), unix_micros(ts_col))


def location_key(lat: Column, lng: Column) -> Column:
    """Return the surrogate key of an unrounded coordinate pair. Adding zero normalizes -0.0 to 0.0."""
    return surrogate_key(lat + 0.0, lng + 0.0)


def pack_key(key: str) -> Column:
    """Encode a hex surrogate key as 16 bytes. Other strings are padded beyond that length to avoid collisions."""
    is_digest = F.col(key).rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    padded = concat(lit(bytes(_DIGEST_BYTES + 1)), F.col(key).cast("binary"))
    return when(is_digest, unhex(key)).otherwise(padded)


def unpack_key(packed: str) -> Column:
    """Decode a binary key produced by `pack_key` back to its original string."""
    text = expr(f"string(substring({packed}, {_DIGEST_BYTES + 2}))")
    return when(length(packed) == _DIGEST_BYTES, lower(F.hex(packed))).otherwise(text)
