"""Column expressions shared by the operators; all are built-in Spark functions."""

from logmend.functions.hashing import draw, draw_bits
from logmend.functions.timefmt import (
    format_ts_seconds, parse_ts_lenient, parse_ts_strict, hours_between, micros_between,
    add_micros, TS_TEXT_PATTERN,
)
from logmend.functions.ids import format_case_id
from logmend.functions.categories import weighted_category, pick_from_list

__all__ = [
    "draw", "draw_bits", "format_ts_seconds", "parse_ts_lenient", "parse_ts_strict",
    "hours_between", "micros_between", "add_micros", "TS_TEXT_PATTERN",
    "format_case_id", "weighted_category", "pick_from_list",
]
