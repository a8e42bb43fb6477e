"""PASS/FAIL data-quality checks over an event log.

The five built-in checks share one pass over the log: rows are grouped by the
duplicate key ``(case_id, activity, timestamp)`` with per-key counters, and a
second, global aggregate sums them.  Both aggregates combine on the map side,
so the log is scanned once and a hot key costs one row per map task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from logmend.operators.repair import as_of_literal
from logmend.schema import (
    CHECK_DUPLICATES, CHECK_FUTURE, CHECK_MISSING, CHECK_NULL_RESOURCES, CHECK_SCORE,
)

logger = logging.getLogger(__name__)

DUPLICATE_KEY = ["case_id", "activity", "timestamp"]


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`require_pass` when the overall verdict is FAIL."""


def pass_fail(count: Column) -> Column:
    return F.when(count == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def quality_score(rows: Column, null_cells: Column) -> Column:
    """``(1 - null_cells / rows) * 100`` rounded to 2 decimals, halves away from
    zero; NULL for zero rows.  A row with both cells NULL counts twice."""
    ratio = F.try_divide(null_cells.cast("double"), rows.cast("double"))
    return F.round((F.lit(1.0) - ratio) * F.lit(100.0), 2)


def score_result(score: Column) -> Column:
    return F.when(score == F.lit(100.0), F.lit("PASS")).otherwise(F.lit("FAIL"))


def duplicate_event_groups(log: DataFrame, key=None) -> DataFrame:
    """Keys that occur on two or more rows, with their row count ``cnt``."""
    key = list(key or DUPLICATE_KEY)
    return (
        log.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def check_totals(log: DataFrame, as_of=None, by: list[str] | None = None) -> DataFrame:
    """Counters behind the checks, optionally per group ``by``.

    Columns: ``rows, missing_timestamps, future_timestamps, duplicate_keys,
    null_resources`` (plus the ``by`` columns).  One row for an empty log
    when ``by`` is empty.
    """
    by = list(by or [])
    cutoff = as_of_literal(as_of)
    ts = F.col("timestamp")
    per_key = log.groupBy(*by, *DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ts.isNull()).alias("n_missing"),
        F.count_if(ts > cutoff).alias("n_future"),
        F.count_if(F.col("resource").isNull()).alias("n_null_resource"),
    )
    zero = F.lit(0).cast("bigint")
    grouped = per_key.groupBy(*by) if by else per_key
    return grouped.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.sum("n_missing"), zero).cast("bigint").alias("missing_timestamps"),
        F.coalesce(F.sum("n_future"), zero).cast("bigint").alias("future_timestamps"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("n_null_resource"), zero).cast("bigint").alias("null_resources"),
    )


def _simple_totals(log: DataFrame, as_of=None) -> DataFrame:
    cutoff = as_of_literal(as_of)
    ts = F.col("timestamp")
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("missing_timestamps"),
        F.count_if(ts > cutoff).alias("future_timestamps"),
        F.count_if(F.col("resource").isNull()).alias("null_resources"),
    )


def _count_check(totals: DataFrame, name: str, column: str) -> DataFrame:
    n = F.col(column).cast("bigint")
    return totals.select(F.lit(name).alias("check_name"), n.alias("issue_count"),
                         pass_fail(n).alias("result"))


def check_missing_timestamps(log: DataFrame) -> DataFrame:
    """Check 1: rows without a timestamp."""
    return _count_check(_simple_totals(log), CHECK_MISSING, "missing_timestamps")


def check_future_timestamps(log: DataFrame, as_of=None) -> DataFrame:
    """Check 2: rows with a timestamp strictly after ``as_of``."""
    return _count_check(_simple_totals(log, as_of), CHECK_FUTURE, "future_timestamps")


def check_duplicate_events(log: DataFrame) -> DataFrame:
    """Check 3: duplicated keys, not surplus rows; three equal keys count once."""
    dup_keys = duplicate_event_groups(log).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    return _count_check(dup_keys, CHECK_DUPLICATES, "duplicate_keys")


def check_null_resources(log: DataFrame) -> DataFrame:
    """Check 4: rows without a resource; ``Unknown`` and blank text pass."""
    return _count_check(_simple_totals(log), CHECK_NULL_RESOURCES, "null_resources")


def check_quality_score(log: DataFrame) -> DataFrame:
    """Check 5: score from NULL timestamp and resource cells; PASS only at 100.00."""
    totals = _simple_totals(log)
    score = quality_score(F.col("rows"), F.col("missing_timestamps") + F.col("null_resources"))
    return totals.select(F.lit(CHECK_SCORE).alias("check_name"),
                         score.alias("quality_score_pct"),
                         score_result(score).alias("result"))


def checks_from_totals(totals: DataFrame) -> DataFrame:
    """Turn the one-row counters of :func:`check_totals` into the five check rows
    ``check_name, issue_count, quality_score_pct, result``."""
    score = quality_score(F.col("rows"), F.col("missing_timestamps") + F.col("null_resources"))
    null_score = F.lit(None).cast("double")
    null_count = F.lit(None).cast("bigint")

    def row(name: str, count: Column | None) -> Column:
        if count is None:
            return F.struct(F.lit(name).alias("check_name"), null_count.alias("issue_count"),
                            score.alias("quality_score_pct"), score_result(score).alias("result"))
        return F.struct(F.lit(name).alias("check_name"), count.alias("issue_count"),
                        null_score.alias("quality_score_pct"), pass_fail(count).alias("result"))

    rows = F.array(
        row(CHECK_MISSING, F.col("missing_timestamps")),
        row(CHECK_FUTURE, F.col("future_timestamps")),
        row(CHECK_DUPLICATES, F.col("duplicate_keys")),
        row(CHECK_NULL_RESOURCES, F.col("null_resources")),
        row(CHECK_SCORE, None),
    )
    return totals.select(F.inline(rows))


def run_quality_checks(log: DataFrame, as_of=None) -> DataFrame:
    """The five built-in checks in one table, from a single pass over ``log``."""
    return checks_from_totals(check_totals(log, as_of))


def check_results_by_channel(log: DataFrame, as_of=None) -> DataFrame:
    """The four counters and the score computed on each channel's rows alone."""
    totals = check_totals(log, as_of, by=["channel"])
    score = quality_score(F.col("rows"), F.col("missing_timestamps") + F.col("null_resources"))
    return totals.select(
        "channel", "rows", "missing_timestamps", "future_timestamps", "duplicate_keys",
        "null_resources", score.alias("quality_score_pct"),
    )


def query_event_log(spark: SparkSession, log: DataFrame, sql: str, args=None,
                    view_name: str = "event_log") -> DataFrame:
    """Expose ``log`` as the temporary view ``view_name`` (replacing any earlier
    one) and run ``sql`` on it, with optional named parameters ``args``."""
    log.createOrReplaceTempView(view_name)
    return spark.sql(sql, args=args)


def _literal_check(spark: SparkSession, name: str, result: str | None,
                   issue_count: int | None = None) -> DataFrame:
    return spark.range(1).select(
        F.lit(name).alias("check_name"),
        F.lit(issue_count).cast("bigint").alias("issue_count"),
        F.lit(result).cast("string").alias("result"),
    )


def _run_check(spark: SparkSession, name: str, sql_text: str) -> DataFrame:
    """Run one user's statement now, so that its failure stays its own."""
    stmt = spark.sql(sql_text)
    if "result" not in stmt.columns:
        return _literal_check(spark, name, None)
    # One row per check: a statement's row that does not say PASS wins, so a multi-row
    # check fails if any of its rows does; rows without a result come last.
    count = F.col("issue_count") if "issue_count" in stmt.columns else F.lit(None)
    result = F.col("result").cast("string")
    order = F.coalesce((result == "PASS").cast("int"), F.lit(2))
    row = stmt.agg(F.min_by(F.struct(count.cast("bigint").alias("n"), result.alias("r")),
                            order).alias("row")).first()["row"]
    return _literal_check(spark, name, row and row["r"], row and row["n"])


def run_custom_checks(spark: SparkSession, log: DataFrame, rules: list[tuple[str, str]],
                      view_name: str = "event_log") -> DataFrame:
    """Run users' own SQL checks against ``log`` exposed as ``view_name``.

    Each rule is ``(check_name, sql_text)`` and runs by itself.  A statement that
    cannot be analysed, or fails while running, yields ``result = 'ERROR'`` and its error is logged; the other
    checks still run.  A statement whose result has ``issue_count`` and
    ``result`` columns contributes its row; one without a ``result`` column
    yields NULLs and does not vote.
    """
    log.createOrReplaceTempView(view_name)
    parts: list[DataFrame] = []
    for name, sql_text in rules:
        try:
            parts.append(_run_check(spark, name, sql_text))
        except PySparkException as err:
            logger.warning("check %r cannot run: %s", name, err)
            parts.append(_literal_check(spark, name, "ERROR"))
    if not parts:
        return _literal_check(spark, "", None).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_verdict(*results: DataFrame) -> DataFrame:
    """Overall verdict: PASS unless some voting row says other than PASS.

    Tables without a ``result`` column, and rows whose result is NULL, do not
    vote.  Returns ``checks_voting, checks_failed, verdict``.
    """
    votes = None
    for r in results:
        if "result" not in r.columns:
            continue
        part = r.select(F.col("result").cast("string").alias("result"))
        votes = part if votes is None else votes.unionByName(part)
    if votes is None:
        raise ValueError("no table with a result column to vote")
    voting = F.count_if(F.col("result").isNotNull())
    failed = F.count_if(F.col("result").isNotNull() & (F.col("result") != F.lit("PASS")))
    return votes.agg(voting.cast("bigint").alias("checks_voting"),
                     failed.cast("bigint").alias("checks_failed")).withColumn(
        "verdict", pass_fail(F.col("checks_failed")))


def require_pass(verdict: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` unless the one-row verdict is PASS."""
    row = verdict.select("verdict", "checks_failed").first()
    if row is None or row["verdict"] != "PASS":
        failed = None if row is None else row["checks_failed"]
        raise QualityCheckFailed(f"quality verdict FAIL ({failed} failing checks)")
