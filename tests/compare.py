"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["order_events", "order_cases", "process_steps", "landing_lines", "check_rules",
          "events", "orders"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, digits))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (2, float(v)) if abs(v) < 2**53 else (6, v)
    if isinstance(v, bool):
        return (7, v)
    return (8, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def same_rows(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = sorted(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
