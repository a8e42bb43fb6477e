"""Command-line entry points for the batch jobs.

    python -m logmend.cli clean --tables DIR --out DIR [--as-of TS]
    python -m logmend.cli validate --tables DIR [--as-of TS]
    python -m logmend.cli repair-and-validate --tables DIR --out DIR [--as-of TS]
    python -m logmend.cli incremental --tables DIR --out DIR [--as-of TS]
    python -m logmend.cli ingest-csv --tables DIR --out DIR

``validate`` and ``repair-and-validate`` print every check and the verdict and
exit with status 1 when the verdict is FAIL.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from logmend.operators import checks
from logmend.plans import incremental
from logmend.plans.repair import run_clean_job
from logmend.session import build_session
from logmend.sources import landing
from logmend.sources.tables import check_rules, landing_lines, order_events


def _rules(spark, tables: str) -> list[tuple[str, str]]:
    try:
        rows = check_rules(spark, tables).orderBy("check_name").collect()
    except Exception:
        return []
    return [(r["check_name"], r["sql_text"]) for r in rows]


def _validate(spark, log, rules, as_of) -> int:
    built_in = checks.run_quality_checks(log, as_of)
    custom = checks.run_custom_checks(spark, log, rules) if rules else None
    for row in built_in.collect():
        print(row.asDict())
    results = [built_in]
    if custom is not None:
        for row in custom.collect():
            print(row.asDict())
        results.append(custom)
    verdict = checks.quality_verdict(*results)
    row = verdict.first()
    print(f"VERDICT: {row['verdict']} ({row['checks_failed']} of {row['checks_voting']} failed)")
    try:
        checks.require_pass(verdict)
    except checks.QualityCheckFailed:
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logmend")
    parser.add_argument("command", choices=["clean", "validate", "repair-and-validate",
                                            "incremental", "ingest-csv"])
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--as-of", default=None, help="cutoff for future times (default: now)")
    args = parser.parse_args(argv)
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else \
        dt.datetime.now().replace(microsecond=0)
    spark = build_session()
    if args.command == "clean":
        print(run_clean_job(spark, order_events(spark, args.tables), args.out, as_of))
        return 0
    if args.command == "validate":
        return _validate(spark, order_events(spark, args.tables), _rules(spark, args.tables),
                         as_of)
    if args.command == "repair-and-validate":
        paths = run_clean_job(spark, order_events(spark, args.tables), args.out, as_of)
        cleaned = spark.read.parquet(paths["cleaned"]).withColumn(
            "timestamp", F.col("timestamp").cast("timestamp_ntz"))
        return _validate(spark, cleaned, [], as_of)
    if args.command == "incremental":
        cleaned = incremental.run_incremental(spark, order_events(spark, args.tables),
                                              args.out, as_of)
        print(f"cleaned rows: {cleaned.count()}")
        return 0
    lines = landing_lines(spark, args.tables)
    parsed = landing.parse_lines(lines)
    landing.typed_rows(parsed).write.mode("overwrite").parquet(f"{args.out}/log")
    landing.broken_lines(parsed).write.mode("overwrite").parquet(f"{args.out}/quarantine")
    return 0


if __name__ == "__main__":
    sys.exit(main())
