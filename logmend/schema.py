"""Declared schemas and the fixed names the checks and fault labels use."""

from __future__ import annotations

from pyspark.sql import types as T

# Event log as landed by the feed: one row per recorded step of an order.
ORDER_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("resource", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

# Order extract: the case attributes behind the event log.
ORDER_CASES_SCHEMA = T.StructType([
    T.StructField("case_key", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("placed_at", T.TimestampNTZType()),
    T.StructField("customer_key", T.LongType()),
])

# Process template: the ordered steps of each channel.
PROCESS_STEPS_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("step_no", T.IntegerType()),
    T.StructField("activity", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("min_gap", T.IntegerType()),
    T.StructField("max_gap", T.IntegerType()),
])

# Exported CSV files stored one physical line per row.
LANDING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Users' own checks: one SQL statement over the table ``event_log`` each.
CHECK_RULES_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("sql_text", T.StringType()),
])

# Generic user events and orders that jobs can derive logs and cases from.
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_events": ORDER_EVENTS_SCHEMA,
    "order_cases": ORDER_CASES_SCHEMA,
    "process_steps": PROCESS_STEPS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "check_rules": CHECK_RULES_SCHEMA,
    "events": EVENTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
}

# The six columns of an exported event log, in file order.
EXPORT_COLUMNS = ["case_id", "activity", "timestamp", "resource", "channel", "region"]

# The seven columns of an exported dirty log, in file order.
LABELLED_EXPORT_COLUMNS = EXPORT_COLUMNS + ["issue_type"]

# Fault labels, one per kind of injected corruption.
MISSING_TIMESTAMP = "MISSING_TIMESTAMP"
DUPLICATE_EVENT = "DUPLICATE_EVENT"
WRONG_SEQUENCE = "WRONG_SEQUENCE"
NULL_RESOURCE = "NULL_RESOURCE"
FUTURE_TIMESTAMP = "FUTURE_TIMESTAMP"

# Names of the five built-in quality checks, as reports print them.
CHECK_MISSING = "CHECK 1 - Missing Timestamps"
CHECK_FUTURE = "CHECK 2 - Future Timestamps"
CHECK_DUPLICATES = "CHECK 3 - Duplicate Events"
CHECK_NULL_RESOURCES = "CHECK 4 - Null Resources"
CHECK_SCORE = "CHECK 5 - Overall Quality Score"

# Resource given to an activity that never has one.
UNKNOWN_RESOURCE = "Unknown"

# Regions cases are spread over, in the order weighted draws index them.
REGIONS = ["North", "South", "East", "West", "Online"]

# Sales channels and their default shares of orders.
CHANNEL_WEIGHTS = [("Online", 0.60), ("ClickCollect", 0.25), ("Marketplace", 0.15)]
