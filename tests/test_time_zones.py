"""Zone-less times keep their wall-clock value whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logmend.functions.timefmt import epoch_micros, format_ts_seconds, ntz_literal
from logmend.operators import repair

GAP = dt.datetime(2025, 3, 9, 2, 30, 15, 900000)  # inside a daylight-saving gap in the US


def test_text_and_literals_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2025-03-09 02:30:15.9",)], "t string") \
            .select(F.col("t").cast("timestamp_ntz").alias("ts"))
        row = df.select(format_ts_seconds("ts").alias("text"),
                        (F.col("ts") == ntz_literal(GAP)).alias("same"),
                        epoch_micros("ts").alias("us")).first()
        assert row["text"] == "2025-03-09 02:30:15"
        assert row["same"] is True
        assert row["us"] == int((GAP - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        log = spark.createDataFrame(
            [(1, "A", "x", None, "r", "Online", "North"), (2, "A", "y", GAP, "r", "Online", "North")],
            "event_id bigint, case_id string, activity string, timestamp timestamp_ntz, "
            "resource string, channel string, region string")
        got = {r["event_id"]: r["timestamp"] for r in
               repair.clean_event_log(log, "2026-01-01 00:00:00").collect()}
        assert got == {1: "2025-03-09 02:30:15", 2: "2025-03-09 02:30:15"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
