"""Stable hashes: experiment buckets and repeatable event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^64 as a double: the first 8 hash bytes divided by it lie in [0, 1).
TWO_POW_64 = float(2 ** 64)


def bucket(experiment_id: Column, user_id: Column, purpose: str = "") -> Column:
    """SHA-256 of ``purpose``, then ``experiment_id:user_id`` (UTF-8), first 8 bytes read as an
    unsigned big-endian integer, divided by 2^64.  NULL if either id is NULL.

    ``conv`` turns the 16 hex digits into an exact decimal string; the
    decimal(20,0) cast keeps all 64 bits (a bigint would overflow) and the
    cast to double rounds once, to nearest.
    """
    key = F.concat(F.lit(purpose), experiment_id, F.lit(":"), user_id)
    prefix = F.substring(F.sha2(key, 256), 1, 16)
    unsigned = F.conv(prefix, 16, 10).cast("decimal(20,0)")
    return unsigned.cast("double") / F.lit(TWO_POW_64)


def pair_id(*parts: Column) -> Column:
    """32 lower-case hex characters that depend only on the given parts.

    Each part is length-prefixed, so different tuples never give the same
    hashed text (``("a:b", "c")`` and ``("a", "b:c")`` stay apart).
    """
    pieces = []
    for p in parts:
        text = p.cast("string")
        pieces += [F.length(text).cast("string"), F.lit(":"), text, F.lit("|")]
    return F.md5(F.concat(*pieces))
