"""CSV export round trip and landing-line parsing on made-up lines."""

from __future__ import annotations

import datetime as dt

from logmend.sources import csv_files
from logmend.session import fresh_dir

D = dt.datetime


def test_export_round_trip_keeps_values(spark):
    # Made-up rows with quotes, commas, spaces and a non-breaking space.
    rows = [("ORD-1", "Pick", "2025-01-01 10:00:00", 'Desk "B"', "Online", "North"),
            ("ORD-1", "Pack", None, "Pick_Crew, Hall 2", "Online", " North"),
            ("ORD-2", "Ship ", "2025-01-02 00:00:00", "Courier ", None, "West")]
    df = spark.createDataFrame(rows, "case_id string, activity string, timestamp string, "
                                     "resource string, channel string, region string")
    out = fresh_dir(spark, "test-export")
    csv_files.write_event_log_csv(df, out)
    back = csv_files.read_event_log_csv(spark, out, parse_times=False)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_missing_path_is_reported(spark):
    import pytest

    with pytest.raises(FileNotFoundError):
        csv_files.read_event_log_csv(spark, "/nonexistent/logmend/folder")
