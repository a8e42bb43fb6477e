"""CSV interchange of event logs: the six-column export layout and labelled logs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmend.functions.timefmt import parse_ts_lenient
from logmend.schema import EXPORT_COLUMNS, LABELLED_EXPORT_COLUMNS
from logmend.session import path_exists

# Every column is read as text; the timestamp is parsed afterwards, value by value.
EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
LABELLED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LABELLED_EXPORT_COLUMNS])

# Writer and reader options that keep every value as it is: double-quote
# quoting with doubled quotes inside, no trimming, empty field = NULL.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# A file whose values hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 1_000_000


def write_event_log_csv(log: DataFrame, path: str, columns=EXPORT_COLUMNS,
                        sort: bool = True) -> None:
    """Write ``log`` as CSV files with a header, replacing earlier output.

    Timestamps must already be text.  With ``sort`` the files hold the rows
    ordered by ``case_id``, then time with NULLs last (a range-partitioned
    global sort, so each file holds one contiguous slice).
    """
    out = log.select(*columns)
    if sort:
        out = out.orderBy(F.col("case_id").asc_nulls_last(), F.col("timestamp").asc_nulls_last())
    out.write.mode("overwrite").options(**_CSV_OPTIONS) \
        .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def has_line_breaks(log: DataFrame, columns=EXPORT_COLUMNS) -> bool:
    """Whether some value of ``log`` holds a line break, which readers have to know."""
    breaks = [F.coalesce(F.col(c).cast("string").rlike("[\r\n]"), F.lit(False)) for c in columns]
    return not log.where(reduce(or_, breaks)).isEmpty()


def read_event_log_csv(spark: SparkSession, path: str, labelled: bool = False,
                       parse_times: bool = True, line_breaks: bool = False) -> DataFrame:
    """Read CSV files in the export layout with a declared schema.

    Empty fields are NULL; with ``parse_times`` the timestamp is parsed
    leniently (malformed text becomes NULL, to be repaired as missing).  A
    missing path raises ``FileNotFoundError`` naming it.  ``line_breaks`` has to be set if values
    hold line breaks; each file then goes to one task, while others are split.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"event log not found: {path}")
    schema = LABELLED_TEXT_SCHEMA if labelled else EXPORT_TEXT_SCHEMA
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(
        path, multiLine=line_breaks)
    if parse_times:
        df = df.withColumn("timestamp", parse_ts_lenient(F.col("timestamp")))
    return df
