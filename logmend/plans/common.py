"""Settings shared by the jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

# Cutoff the reports run with: a time after it is "in the future".  The
# business year is 2025, so the first instant of 2026 separates real events
# from clock errors.
REPORT_AS_OF = dt.datetime(2026, 1, 1)

# The same cutoff as SQL text.
REPORT_AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"


def write_output(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one output of a job as ``folder/name`` and return it as written."""
    path = f"{folder}/{name}"
    table.write.parquet(path)
    logger.info("wrote %s", path)
    return table.sparkSession.read.parquet(path)
