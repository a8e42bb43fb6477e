"""Repeatable pseudo-random numbers keyed by a seed and a value.

``draw(seed, key)`` reads the first 32 bits of the MD5 of the text
``"<seed>:<key>"`` as an unsigned number and scales it to [0, 1).  It depends
only on the row's own values, so a sample or a fault picks the same rows on
any partitioning, after any shuffle and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key_text(key) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def draw_bits(seed: int, key) -> Column:
    """The first 32 bits of MD5("seed:key") as a non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:"), _key_text(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw(seed: int, key) -> Column:
    """A repeatable number in [0, 1) for ``key`` under ``seed``; NULL for a NULL key."""
    return draw_bits(seed, key) / F.lit(TWO_POW_32)
