"""Labelled, repeatable fault injection for testing repair jobs.

Each injector picks rows with ``draw(seed, key) < frac``, so the choice
depends only on the row's own id and repeats on any partitioning.  With
``exact=True`` it picks exactly ``round(frac * n)`` rows instead: those first
by ``(draw, id)``, located with the sampler's histograms (one extra pass).  A picked
row gets the injector's label, replacing any earlier one.  Injectors are
narrow projections (the duplicate one adds a union), so a whole injection run
is a single pass over the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.functions.hashing import draw
from logmend.functions.timefmt import ntz_literal
from logmend.operators.sampling import pick_cases, pick_rows_exact
from logmend.schema import (
    DUPLICATE_EVENT, FUTURE_TIMESTAMP, MISSING_TIMESTAMP, NULL_RESOURCE, WRONG_SEQUENCE,
)

DEFAULT_FUTURE = dt.datetime(2027, 6, 1)


def _with_label(log: DataFrame) -> DataFrame:
    if "issue_type" in log.columns:
        return log
    return log.withColumn("issue_type", F.lit(None).cast("string"))


def _label(picked, label: str):
    return F.when(picked, F.lit(label)).otherwise(F.col("issue_type"))


def _picked(log: DataFrame, frac: float, seed: int, exact: bool, where=None):
    if exact:
        return pick_rows_exact(log, frac, seed, "event_id", where)
    hit = draw(seed, "event_id") < F.lit(frac)
    return hit if where is None else F.coalesce(where & hit, F.lit(False))


def inject_missing_timestamps(log: DataFrame, frac: float = 0.02, seed: int = 1,
                              exact: bool = False) -> DataFrame:
    """Blank the timestamp of picked rows; label ``MISSING_TIMESTAMP``."""
    log = _with_label(log)
    picked = _picked(log, frac, seed, exact)
    return log.withColumns({
        "timestamp": F.when(~picked, F.col("timestamp")),
        "issue_type": _label(picked, MISSING_TIMESTAMP),
    })


def inject_duplicate_cases(log: DataFrame, frac: float = 0.01, seed: int = 2,
                           exact: bool = False) -> DataFrame:
    """Append a labelled copy of every event of the picked cases.

    Ids become ``2 * event_id`` for originals and ``2 * event_id + 1`` for
    copies, so both stay unique and a copy points back to its original.
    """
    log = _with_label(log)
    originals = log.withColumn("event_id", F.col("event_id") * F.lit(2))
    picked = pick_cases(log, frac, seed) if exact else \
        F.col("case_id").isNotNull() & (draw(seed, "case_id") < F.lit(frac))
    copies = log.where(picked).withColumns({
        "event_id": F.col("event_id") * F.lit(2) + F.lit(1),
        "issue_type": F.lit(DUPLICATE_EVENT),
    })
    return originals.unionByName(copies)


def inject_wrong_activity(log: DataFrame, src: str = "Picking", dst: str = "Dispatch",
                          frac: float = 0.005, seed: int = 3, exact: bool = False) -> DataFrame:
    """Rename picked ``src`` rows to ``dst``; time and resource stay.  Label
    ``WRONG_SEQUENCE``.  With ``exact`` the fraction is of the ``src`` rows."""
    log = _with_label(log)
    picked = _picked(log, frac, seed, exact, F.col("activity") == F.lit(src))
    return log.withColumns({
        "activity": F.when(picked, F.lit(dst)).otherwise(F.col("activity")),
        "issue_type": _label(picked, WRONG_SEQUENCE),
    })


def inject_null_resources(log: DataFrame, frac: float = 0.015, seed: int = 4,
                          exact: bool = False) -> DataFrame:
    """Blank the resource of picked rows; label ``NULL_RESOURCE``."""
    log = _with_label(log)
    picked = _picked(log, frac, seed, exact)
    return log.withColumns({
        "resource": F.when(~picked, F.col("resource")),
        "issue_type": _label(picked, NULL_RESOURCE),
    })


def inject_future_timestamps(log: DataFrame, value: dt.datetime = DEFAULT_FUTURE,
                             frac: float = 0.003, seed: int = 5,
                             exact: bool = False) -> DataFrame:
    """Set picked timestamps, blank ones included, to ``value``; label
    ``FUTURE_TIMESTAMP``."""
    log = _with_label(log)
    picked = _picked(log, frac, seed, exact)
    return log.withColumns({
        "timestamp": F.when(picked, ntz_literal(value)).otherwise(F.col("timestamp")),
        "issue_type": _label(picked, FUTURE_TIMESTAMP),
    })


DEFAULT_RATES = {"missing": 0.02, "duplicate": 0.01, "wrong": 0.005, "null_resource": 0.015,
                 "future": 0.003}
DEFAULT_SEEDS = {"missing": 1, "duplicate": 2, "wrong": 3, "null_resource": 4, "future": 5}


def inject_issues(log: DataFrame, rates: dict | None = None, seeds: dict | None = None,
                  wrong: tuple[str, str] = ("Picking", "Dispatch"),
                  future: dt.datetime = DEFAULT_FUTURE, exact: bool = False) -> DataFrame:
    """Turn a clean log into a labelled dirty one: resets the label, then blanks
    times, duplicates cases, renames activities, blanks resources and sets
    future times, in that order.  The later steps see the copies' new ids."""
    r = {**DEFAULT_RATES, **(rates or {})}
    s = {**DEFAULT_SEEDS, **(seeds or {})}
    base = log.withColumn("issue_type", F.lit(None).cast("string"))
    return (
        base.transform(inject_missing_timestamps, r["missing"], s["missing"], exact)
        .transform(inject_duplicate_cases, r["duplicate"], s["duplicate"], exact)
        .transform(inject_wrong_activity, wrong[0], wrong[1], r["wrong"], s["wrong"], exact)
        .transform(inject_null_resources, r["null_resource"], s["null_resource"], exact)
        .transform(inject_future_timestamps, future, r["future"], s["future"], exact)
    )
