"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.session import materialize

logger = logging.getLogger(__name__)

# Largest lookup table, in rows, that is shipped to every executor.  Lookup
# rows here are a key and one or two short values (well under 1 KiB), so the
# broadcast stays below a few hundred MiB.
MAX_BROADCAST_ROWS = 1_000_000


def materialize_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute a small derived table once, written below the shared checkpoint
    folder, and return it with its row count.

    Writing it cuts the lineage: later joins read the written rows instead of
    recomputing the aggregate behind them, and a lost executor does not send
    the job back to the full scan.
    """
    written = materialize(df, "lookup")
    return written, written.count()


def collect_bounded(small: DataFrame, max_rows: int) -> DataFrame | None:
    """``small`` computed once and held as a local table, if it has at most
    ``max_rows`` rows; None (after one bounded read) if it is larger.

    Broadcasting ships a table through the driver anyway; reading at most
    ``max_rows + 1`` rows there first both checks the bound and keeps the
    aggregate behind ``small`` from running twice.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return small.sparkSession.createDataFrame(rows, small.schema)


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to the small table ``small``.

    Up to ``max_rows`` rows, ``small`` is computed once and broadcast, so
    ``big`` is not shuffled at all; above that it is written once to the
    shared work folder and the join is a regular shuffle join, which
    adaptive execution splits if a key is skewed.
    """
    local = collect_bounded(small, max_rows)
    if local is not None:
        return big.join(F.broadcast(local), on, how)
    logger.warning("lookup table has more than %d rows; using a shuffle join", max_rows)
    written, _ = materialize_small(small)
    return big.join(written, on, how)


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame | None:
    """``small`` computed once and marked for broadcast if it has at most
    ``max_rows`` rows, else None (the caller then uses a shuffle join)."""
    local = collect_bounded(small, max_rows)
    return F.broadcast(local) if local is not None else None
