"""Reports by case shuffle their events once, and the repair writes them once."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmend.operators import metrics, ordered, repair
from logmend.plans import validation
from tests.fixture_log import AS_OF, dirty_log


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange")


def test_process_map_shuffles_events_once(spark):
    # One shuffle by case, one of the folded pairs.
    assert _shuffles(metrics.process_map(dirty_log(spark))) == 2
    assert _shuffles(metrics.process_map(dirty_log(spark), ["channel"])) == 2


def test_process_map_of_large_cases_is_the_same(spark):
    log = dirty_log(spark)
    for by in ([], ["channel"]):
        assert sorted(metrics.process_map(log, by, max_rows=1).collect(), key=str) == \
            sorted(metrics.process_map(log, by).collect(), key=str)


def test_case_summary_shuffles_events_once(spark):
    assert _shuffles(metrics.case_summary(dirty_log(spark))) == 1


def test_conformance_sorts_no_copies_by_event(spark):
    template = spark.createDataFrame([("Online", 1, "Order Placed")], "channel string, step_no int, activity string")
    plan = validation.sequence_conformance(dirty_log(spark), template)._jdf.queryExecution().toString()
    assert "hashpartitioning(event_id" not in plan


def test_repair_until_stable_writes_each_round_once(spark, monkeypatch):
    written = []
    materialize = repair.materialize
    monkeypatch.setattr(repair, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    rounds = repair.clean_until_stable(dirty_log(spark), AS_OF).first()["rounds"]
    assert len(written) == rounds


def test_large_case_is_noticed(spark):
    log = spark.range(30).select(F.when(F.col("id") > 9, 9).otherwise(F.col("id") - 1).alias("case_id"))
    assert ordered.may_have_large_case(log, ["case_id"], 19)
    assert not ordered.may_have_large_case(log, ["case_id"], 20)


def test_rows_of_a_task_do_not_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(ordered.deal_rows, "__defaults__", (1_000,))
    log = spark.range(20_000).select(
        F.col("id").alias("event_id"), (F.col("id") % 5_000).cast("string").alias("case_id"),
        F.lit("Picking").alias("activity"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("timestamp"),
        *[F.lit("x").alias(c) for c in ("resource", "channel", "region")])
    for rows in (repair.repaired_and_deduplicated(log, AS_OF), ordered.gather_cases(log, ["case_id"])[0]):
        tasks = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 20_000 and max(r["count"] for r in tasks) < 2_000
