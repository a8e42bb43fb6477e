"""Orders as cases: backlog, delays per step, checks of the order extract, case attributes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import micros_between
from logmend.operators.lookup import lookup_join
from logmend.operators.repair import as_of_literal, is_valid_time

# Characters that hand-typed values carry at their ends: space, tab, no-break space.
BLANKS = " \t "
MICROS_PER_MINUTE = 60_000_000


def daily_order_backlog(log: DataFrame) -> DataFrame:
    """Orders started, ended and still in process per channel and day.

    An order counts once, in the smallest channel among its rows, from the day of its first
    event to that of its last.  Days on which none of a channel's orders starts or ends have no
    row.  Starts and ends are counted per day first, so the running total only
    meets one row per channel and day, never one per order and day in process.
    """
    orders = log.where("case_id is not null").groupBy("case_id").agg(
        F.min("channel").alias("channel"), F.to_date(F.min("timestamp")).alias("first"),
        F.to_date(F.max("timestamp")).alias("last")).where("first is not null")
    days = orders.select("channel", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    ).groupBy("channel", "day").agg(F.sum("starts").alias("started"), F.sum("ends").alias("ended"))
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("in_process", F.sum(F.col("started") - F.col("ended")).over(so_far))


def step_delay_report(log: DataFrame, template: DataFrame, as_of=None) -> DataFrame:
    """Per template step, how many orders waited longer or shorter for the next than planned.

    An activity happened at its earliest valid time within an order and channel.  Each event is
    matched to the steps it begins or ends before any shuffle, so one aggregate with two minimums
    per order and step pairs them, however many events an order has.  Steps that no order
    reached have counts of 0.
    """
    following = Window.partitionBy("channel").orderBy("step_no")
    steps = template.select(
        "channel", "step_no", "activity", "min_gap", "max_gap",
        F.lead("activity").over(following).alias("next_activity")).where("next_activity is not null")
    roles = steps.select("channel", "step_no", F.inline(F.array(
        F.struct("activity", F.lit(True).alias("begins")),
        F.struct(F.col("next_activity").alias("activity"), F.lit(False).alias("begins")))))
    roles = roles.groupBy("channel", "activity").agg(
        F.collect_list(F.struct("step_no", "begins")).alias("roles"))

    timed = log.where(is_valid_time(F.col("timestamp"), as_of_literal(as_of)) &
                      F.col("case_id").isNotNull() & F.col("channel").isNotNull())
    waits = lookup_join(timed.select("case_id", "channel", "activity", "timestamp"), roles,
                        ["channel", "activity"], "inner").select(
        "case_id", "channel", "timestamp", F.inline("roles")).groupBy(
        "case_id", "channel", "step_no").agg(
        F.min(F.when(F.col("begins"), F.col("timestamp"))).alias("begin"),
        F.min(F.when(~F.col("begins"), F.col("timestamp"))).alias("end")
    ).select("channel", "step_no", micros_between("begin", "end").alias("wait")).where(
        "wait is not null")
    minutes = lambda gap: F.col(gap).cast("long") * MICROS_PER_MINUTE
    found = lookup_join(waits, steps.select("channel", "step_no", "min_gap", "max_gap"),
                        ["channel", "step_no"]).groupBy("channel", "step_no").agg(
        F.count("*").alias("cases"), F.count_if(F.col("wait") > minutes("max_gap")).alias("late"),
        F.count_if(F.col("wait") < minutes("min_gap")).alias("early"),
        (F.avg("wait") / MICROS_PER_MINUTE).alias("avg_minutes"))
    none = {c: F.coalesce(c, F.lit(0)) for c in ("cases", "late", "early")}
    return steps.join(found, ["channel", "step_no"], "left").withColumns(none).select(
        "channel", "step_no", "activity", "next_activity", "cases", "late", "early", "avg_minutes")


def normal_form(value: Column) -> Column:
    """A name without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(value, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def case_table_quality(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Check each order for its channel, its region and repeated rows, against the event log.

    ``channel_check`` is ``MISSING``, ``OK`` for a channel of the log, ``MISSPELT`` for one
    that equals a channel of the log in normal form only, else ``UNKNOWN``.  ``log_channel`` is
    the smallest channel among the order's own events.  Values are reported as read.
    """
    rows = orders.groupBy("case_key").agg(
        F.min(F.struct("case_id", "channel", "region")).alias("order"), F.count("*").alias("copies"))
    rows = rows.select("case_key", "order.*", "copies")
    channels = log.where("channel is not null").select("channel").distinct()
    exact = channels.withColumn("_exact", F.lit(True))
    alike = channels.select(normal_form(F.col("channel")).alias("_form"),
                            F.lit(True).alias("_alike")).distinct()
    of_case = log.where("case_id is not null").groupBy("case_id").agg(
        F.min("channel").alias("log_channel"))
    rows = lookup_join(rows, exact, "channel").withColumn("_form", normal_form(F.col("channel")))
    rows = lookup_join(rows, alike, "_form").join(of_case, "case_id", "left")
    check = (F.when(F.col("channel").isNull(), "MISSING").when(F.col("_exact"), "OK")
             .when(F.col("_alike"), "MISSPELT").otherwise("UNKNOWN"))
    passed = (check == "OK") & F.col("region").isNotNull() & (F.col("copies") == 1)
    return rows.select("case_key", "case_id", "channel", "region", "copies",
                       check.alias("channel_check"), "log_channel", passed.alias("passed"))


def mining_case_table(log: DataFrame, orders: DataFrame, template: DataFrame) -> DataFrame:
    """The case table for a process-mining tool: one row per case of ``log``.

    Key, time and customer come from the order with the case's id, the one with the smallest
    key if there are several.  The channel is the order's if the template knows it, else the
    smallest among the case's events; the region is the order's, else likewise.
    """
    cases = log.where("case_id is not null").groupBy("case_id").agg(
        F.min("channel").alias("_channel"), F.min("region").alias("_region"))
    first = orders.where("case_id is not null").groupBy("case_id").agg(F.min(F.struct(
        "case_key", "placed_at", "customer_key", "channel", "region")).alias("order"))
    rows = cases.join(first, "case_id", "left").select("case_id", "order.*", "_channel", "_region")
    known = template.select("channel", F.lit(True).alias("_known")).distinct()
    return lookup_join(rows, known, "channel").select(
        "case_id", "case_key",
        F.when(F.col("_known"), F.col("channel")).otherwise(F.col("_channel")).alias("channel"),
        F.coalesce("region", "_region").alias("region"), "placed_at", "customer_key")
