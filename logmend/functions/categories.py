"""Repeatable weighted assignment of rows to categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmend.functions.hashing import draw


def weighted_category(seed: int, key, weights: Sequence[tuple[str, float]]) -> Column:
    """Category of each row: the first whose cumulative weight exceeds ``draw(seed, key)``.

    Weights are taken in the given order; the last category also takes any
    remainder left by rounding.  A NULL key gives NULL.
    """
    if not weights:
        raise ValueError("weights must not be empty")
    u = draw(seed, key)
    total = 0.0
    expr = None
    for name, weight in weights[:-1]:
        total += weight
        cond = u < F.lit(total)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(weights[-1][0])
    return F.when(u.isNotNull(), last) if expr is None else expr.when(u.isNotNull(), last)


def pick_from_list(seed: int, key, values: Sequence[str]) -> Column:
    """One of ``values`` with equal weights: ``values[floor(draw * len)]``."""
    u = draw(seed, key)
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(u * F.lit(len(values))).cast("int")
    return F.when(u.isNotNull(), F.get(arr, idx))
