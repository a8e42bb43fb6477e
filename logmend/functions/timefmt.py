"""Timestamp text and arithmetic for zone-less (``timestamp_ntz``) values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Accepted timestamp text: date, a space, time to the second, and an optional
# fraction of one to six digits.
TS_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_EPOCH = dt.datetime(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal, built from text so that neither the Python
    process's zone nor the session's zone shifts it."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = dt.datetime.combine(value, dt.time()).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def format_ts_seconds(ts) -> Column:
    """Render as ``yyyy-MM-dd HH:mm:ss``; the fraction is dropped, never rounded up.

    A zone-less timestamp cast to text keeps its wall-clock value in any
    session zone (formatting through ``date_format`` would pass through the
    session zone and move times that fall in a daylight-saving gap).
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def parse_ts_lenient(text) -> Column:
    """Text to ``timestamp_ntz``; any other form or an impossible date gives NULL."""
    t = _col(text)
    return F.when(t.rlike(TS_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def parse_ts_strict(text) -> Column:
    """Text to ``timestamp_ntz``; a non-NULL value that does not parse raises an error
    naming it."""
    t = _col(text)
    parsed = parse_ts_lenient(t)
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("malformed timestamp text: '"), t, F.lit("'"))).cast(
        "timestamp_ntz"))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` of two zone-less timestamps.

    Subtracting gives a day-time interval whose fields are read back; unlike
    ``timestamp_diff`` this does not pass through the session zone, so a time
    inside a daylight-saving gap keeps its wall-clock value.
    """
    span = _col(end) - _col(start)

    def part(field: str) -> Column:
        return F.extract(F.lit(field), span)

    return (part("DAY").cast("bigint") * F.lit(86_400_000_000)
            + part("HOUR").cast("bigint") * F.lit(3_600_000_000)
            + part("MINUTE").cast("bigint") * F.lit(60_000_000)
            + (part("SECOND") * F.lit(1_000_000)).cast("bigint"))


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double: seconds / 3600."""
    return micros_between(start, end) / F.lit(1_000_000.0) / F.lit(3600.0)


def add_micros(ts, micros) -> Column:
    """``ts`` plus a whole number of microseconds."""
    return F.timestamp_add("MICROSECOND", _col(micros), _col(ts))


def truncate_to_second(ts) -> Column:
    """A zone-less timestamp without its fraction, as :func:`format_ts_seconds` renders it."""
    micros = (F.extract(F.lit("SECOND"), _col(ts)) * F.lit(1_000_000)).cast("bigint")
    return add_micros(ts, -F.pmod(micros, F.lit(1_000_000)))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return micros_between(ntz_literal(_EPOCH), ts)
