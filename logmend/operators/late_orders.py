"""Warn early that an order will finish late, learned from finished orders.

A delayed order is slow from the start.  So the warning looks at how much of the planned time an
order used from its first known step to the start of picking, and warns above a share that told
late orders best in the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import micros_between, ntz_literal
from logmend.operators.lookup import lookup_join
from logmend.operators.repair import as_of_literal, is_valid_time
from logmend.session import materialize

MICROS_PER_MINUTE = 60_000_000
STEPS_PER_SHARE = 100  # shares are compared in hundredths
LARGEST_SHARE = 10.0


def order_progress(log: DataFrame, template: DataFrame, watched: str = "Picking", as_of=None
                   ) -> DataFrame:
    """Orders with the watched and the last activity: ``case_id, channel, started_at, ended_at,
    late, used_share``.

    ``late`` tells whether the last activity came after the longest planned time from the watched
    one.  ``used_share`` is the time from the order's first known step to the watched one, as a
    share of the longest planned time between them; NULL if no earlier step is known.  It only
    looks at events up to the watched one.
    """
    after = Window.partitionBy("channel").orderBy("step_no").rowsBetween(0, Window.unboundedFollowing)
    last = F.max("step_no").over(Window.partitionBy("channel"))
    plan = template.withColumn("last", last).withColumn("left", F.sum(  # longest time to the end
        F.when(F.col("step_no") < F.col("last"), F.col("max_gap")).otherwise(0)).over(after))
    steps = plan.select("channel", "activity", "step_no", "last", F.col("left").cast("long"))

    timed = log.where(is_valid_time(F.col("timestamp"), as_of_literal(as_of)) & F.col("case_id").isNotNull())
    firsts = lookup_join(timed.select("case_id", "channel", "activity", "timestamp"), steps,
                         ["channel", "activity"], "inner").groupBy(
        "case_id", "channel", "activity", "step_no", "last", "left").agg(F.min("timestamp").alias("at"))
    is_watched, is_last = F.col("activity") == watched, F.col("step_no") == F.col("last")
    orders = firsts.groupBy("case_id", "channel").agg(  # at most one entry per template step
        F.min(F.when(is_watched, F.struct("step_no", "at", "left"))).alias("watched"),
        F.min(F.when(is_last, F.col("at"))).alias("ended_at"),
        F.array_sort(F.collect_list(F.struct("step_no", "at", "left"))).alias("steps"),
    ).where("watched is not null and ended_at is not null")
    first = F.get(F.filter("steps", lambda s: (s["step_no"] < F.col("watched.step_no"))
                           & (s["at"] <= F.col("watched.at"))), F.lit(0))
    planned = (F.col("first.left") - F.col("watched.left")) * MICROS_PER_MINUTE
    return orders.withColumn("first", first).select(
        "case_id", "channel", F.col("watched.at").alias("started_at"), "ended_at",
        (micros_between("watched.at", "ended_at") > F.col("watched.left") * MICROS_PER_MINUTE).alias("late"),
        F.try_divide(micros_between("first.at", "watched.at"), planned).alias("used_share"))


def learn_share(orders: DataFrame) -> float:
    """The used share from which on a warning was right most often (highest F1) for ``orders``."""
    step = F.floor(F.least("used_share", F.lit(LARGEST_SHARE)) * STEPS_PER_SHARE)
    counts = orders.groupBy(step.alias("step")).agg(  # about a thousand rows at most
        F.count_if("late").alias("late"), F.count("*").alias("orders")).collect()
    late_in_all = sum(r.late for r in counts)
    late = warned = 0
    best = (0.0, LARGEST_SHARE)
    for row in sorted((r for r in counts if r.step is not None), key=lambda r: -r.step):
        late, warned = late + row.late, warned + row.orders
        best = max(best, (2 * late / (late_in_all + warned), row.step / STEPS_PER_SHARE))
    return best[1]


def late_order_warning(log: DataFrame, template: DataFrame, since: dt.datetime, as_of=None) -> DataFrame:
    """Orders whose picking started from ``since`` on, with ``late`` and whether they are ``warned``.

    The warning is learned from orders that ended before ``since``.  An order without a known
    step before picking is not warned.
    """
    orders = materialize(order_progress(log, template, as_of=as_of), "order-progress")
    share = learn_share(orders.where(F.col("ended_at") < ntz_literal(since)))
    return orders.where(F.col("started_at") >= ntz_literal(since)).select(
        "case_id", "channel", F.col("started_at").alias("picking_at"), "late",
        F.coalesce(F.col("used_share") >= share, F.lit(False)).alias("warned"))
