"""Planned logs and case tables derived from orders and process templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions.categories import weighted_category
from logmend.functions.ids import format_case_id
from logmend.operators import metrics, templates
from logmend.plans.common import write_output
from logmend.plans.sampling import _draw_sql
from logmend.schema import CHANNEL_WEIGHTS
from logmend.session import fresh_dir
from logmend.sources.tables import order_cases, process_steps, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "orders")


def expand_process_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct order case and step of its channel's template."""
    cases = order_cases(spark, tables_dir).drop("customer_key").distinct()
    out = templates.expand_process_template(cases, process_steps(spark, tables_dir))
    return out.select("case_key", "case_id", "channel", "region", "placed_at", "step_no",
                      "activity", "resource", "min_gap", "max_gap")


EXPAND_PROCESS_TEMPLATE_SQL = """
SELECT c.case_key, c.case_id, c.channel, c.region, c.placed_at, s.step_no, s.activity, s.resource,
       s.min_gap, s.max_gap
FROM (SELECT DISTINCT case_key, case_id, channel, region, placed_at FROM order_cases) c
JOIN process_steps s ON c.channel = s.channel
"""


def schedule_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned step times of every order case with mid-range gaps."""
    return templates.schedule_events(order_cases(spark, tables_dir),
                                     process_steps(spark, tables_dir))


SCHEDULE_EVENTS_SQL = """
WITH c AS (SELECT DISTINCT case_key, case_id, channel, placed_at FROM order_cases)
SELECT c.case_key * 100 + s.step_no AS event_id, c.case_id, s.step_no, s.activity,
       c.placed_at + to_microseconds(CAST(coalesce((
           SELECT sum(CAST(e.min_gap + e.max_gap AS BIGINT) * 30000000) FROM process_steps e
           WHERE e.channel = s.channel AND e.step_no < s.step_no), 0) AS BIGINT)) AS "timestamp"
FROM c JOIN process_steps s ON c.channel = s.channel
"""


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best- and worst-case gaps of every template step, normal and delayed."""
    return templates.step_durations(process_steps(spark, tables_dir))


STEP_DURATIONS_SQL = """
SELECT s.channel, s.step_no, p.position, d.delay,
       CAST(round((s.min_gap + p.position * (s.max_gap - s.min_gap)) * d.delay * 60000000.0) AS BIGINT) AS gap_us
FROM process_steps s, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(position),
     (VALUES (1.0::DOUBLE), (3.0::DOUBLE)) d(delay)
"""


def template_cycle_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest, mid-range and longest planned span of each channel's process."""
    return templates.template_cycle_bounds(process_steps(spark, tables_dir))


TEMPLATE_CYCLE_BOUNDS_SQL = """
WITH s AS (SELECT *, step_no = max(step_no) OVER (PARTITION BY channel) AS is_last FROM process_steps)
SELECT channel, count(*)::BIGINT AS steps,
       coalesce(sum(CASE WHEN NOT is_last THEN min_gap END), 0)::DOUBLE AS best_minutes,
       coalesce(sum(CASE WHEN NOT is_last THEN (min_gap + max_gap) / 2.0 END), 0)::DOUBLE AS mid_minutes,
       coalesce(sum(CASE WHEN NOT is_last THEN max_gap * 3.0 END), 0)::DOUBLE AS worst_minutes
FROM s GROUP BY channel
"""


def build_planned_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned event log of the order cases, with repeatable gaps and delays.

    Writes the log as ``log``, its events and distinct cases as ``totals`` and its events
    per channel as ``channels``; returns the log as written.
    """
    out = fresh_dir(spark, "build_planned_log")
    log = write_output(templates.build_planned_log(order_cases(spark, tables_dir),
                                                   process_steps(spark, tables_dir)), out, "log")
    write_output(metrics.log_totals(log), out, "totals")
    write_output(metrics.channel_event_counts(log), out, "channels")
    return log


BUILD_PLANNED_LOG_SQL = f"""
WITH c AS (SELECT DISTINCT case_key, case_id, channel, region, placed_at FROM order_cases),
st AS (
  SELECT c.case_key * 100 + s.step_no AS event_id, c.case_id, s.step_no, s.activity, s.resource,
         c.channel, c.region, c.placed_at,
         CAST(round((s.min_gap + {_draw_sql(14, 'c.case_key * 100 + s.step_no')} * (s.max_gap - s.min_gap))
              * (CASE WHEN {_draw_sql(13, 'c.case_id')} < 0.05 THEN 3.0 ELSE 1.0 END) * 60000000.0) AS BIGINT) AS gap
  FROM c JOIN process_steps s ON c.channel = s.channel
)
SELECT event_id, case_id, step_no, activity,
       placed_at + to_microseconds(CAST(coalesce(sum(gap) OVER (PARTITION BY case_id, event_id // 100
            ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)) AS "timestamp",
       resource, channel, region
FROM st
"""


def format_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case ids ``ORD-00001`` ... for the zero-based order keys."""
    return _orders(spark, tables_dir).select(
        "o_orderkey", format_case_id(F.col("o_orderkey")).alias("case_id"))


FORMAT_CASE_IDS_SQL = """
SELECT o_orderkey, 'ORD-' || lpad(CAST(o_orderkey + 1 AS VARCHAR),
       CAST(greatest(5, length(CAST(o_orderkey + 1 AS VARCHAR))) AS INTEGER), '0') AS case_id FROM orders
"""


def offset_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case start: order date plus day, hour and minute offsets from the keys."""
    o = _orders(spark, tables_dir)
    start = templates.offset_start_times(
        F.col("o_orderdate"), F.col("o_orderkey") % F.lit(3),
        F.lit(6) + F.col("o_custkey") % F.lit(17), F.col("o_orderkey") % F.lit(60))
    return o.select("o_orderkey", start.alias("start_ts"))


OFFSET_START_TIMES_SQL = """
SELECT o_orderkey, o_orderdate + to_days(CAST(o_orderkey % 3 AS INTEGER))
       + to_hours(CAST(6 + o_custkey % 17 AS INTEGER)) + to_minutes(CAST(o_orderkey % 60 AS INTEGER)) AS start_ts
FROM orders
"""


def assign_weighted_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales channel of each order at 60/25/15 percent, repeatable."""
    o = _orders(spark, tables_dir).withColumn("_key", format_case_id(F.col("o_orderkey")))
    return o.select("o_orderkey",
                    weighted_category(11, "_key", CHANNEL_WEIGHTS).alias("channel"))


_CASE_KEY_SQL = ("'ORD-' || lpad(CAST(o_orderkey + 1 AS VARCHAR), "
                 "CAST(greatest(5, length(CAST(o_orderkey + 1 AS VARCHAR))) AS INTEGER), '0')")

ASSIGN_WEIGHTED_CATEGORY_SQL = f"""
WITH o AS (SELECT o_orderkey, {_CASE_KEY_SQL} AS k FROM orders)
SELECT o_orderkey, CASE WHEN {_draw_sql(11, 'k')} < 0.60 THEN 'Online'
                        WHEN {_draw_sql(11, 'k')} < 0.85 THEN 'ClickCollect'
                        ELSE 'Marketplace' END AS channel
FROM o
"""


def case_table_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case table (id, channel, region, start, delay) prepared from ``orders``."""
    return templates.case_table_from_orders(_orders(spark, tables_dir))


CASE_TABLE_FROM_ORDERS_SQL = f"""
WITH o AS (SELECT *, {_CASE_KEY_SQL} AS case_id FROM orders)
SELECT case_id,
       CASE WHEN {_draw_sql(11, 'case_id')} < 0.60 THEN 'Online'
            WHEN {_draw_sql(11, 'case_id')} < 0.85 THEN 'ClickCollect' ELSE 'Marketplace' END AS channel,
       (['North','South','East','West','Online'])[CAST(floor({_draw_sql(12, 'case_id')} * 5) AS INTEGER) + 1] AS region,
       o_orderdate + to_days(CAST(o_orderkey % 3 AS INTEGER))
         + to_hours(CAST(6 + o_custkey % 17 AS INTEGER)) + to_minutes(CAST(o_orderkey % 60 AS INTEGER)) AS start_ts,
       CASE WHEN {_draw_sql(13, 'case_id')} < 0.05 THEN 3.0 ELSE 1.0 END::DOUBLE AS delay
FROM o
"""
