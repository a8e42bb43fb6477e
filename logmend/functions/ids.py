"""Case identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_case_id(zero_based_key) -> Column:
    """``ORD-`` and ``key + 1`` zero-padded to at least five digits.

    ``format_string`` widens past 99,999 (``ORD-123456``) where ``lpad`` would
    cut the number short and merge distinct cases.  NULL gives NULL.
    """
    key = F.col(zero_based_key) if isinstance(zero_based_key, str) else zero_based_key
    return F.when(key.isNotNull(), F.format_string("ORD-%05d", key + F.lit(1)))
