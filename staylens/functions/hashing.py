"""Repeatable key-hash sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_fraction(key: Column, seed: int) -> Column:
    """The key's position in [0, 1): the first 8 hex digits of md5('seed:key') over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2 ** 32))


def in_sample(key: Column, fraction: float, seed: int) -> Column:
    """True for keys inside a seeded sample of the given fraction."""
    return key_fraction(key, seed) < F.lit(float(fraction))
