"""Process metrics over an event log: totals, channel mix, cycle times,
variants and the directly-follows graph.

Every grouped metric is an aggregate that Spark combines on the map side, so
a channel, activity or case holding a large share of the rows costs no more
than a small one.  Shares are divided by a scalar subquery, not by a window
over the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import epoch_micros, hours_between, micros_between
from logmend.operators.ordered import CASE_HASH, DEFAULT_MAX_CASE_ROWS, gather_cases, with_next




def log_totals(log: DataFrame) -> DataFrame:
    """Events (rows) and distinct non-NULL cases."""
    return log.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("case_id").alias("cases"),
    )


def distinct_cases(log: DataFrame) -> DataFrame:
    """Distinct case ids; NULL, if present, is one row."""
    return log.select("case_id").distinct()


def channel_event_counts(log: DataFrame) -> DataFrame:
    """Events per non-NULL channel, largest first, ties by channel."""
    return (
        log.where(F.col("channel").isNotNull())
        .groupBy("channel").agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc("channel"))
    )


def issue_type_counts(log: DataFrame) -> DataFrame:
    """Rows per fault label, largest first; untouched rows are the NULL group."""
    return (
        log.groupBy("issue_type").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("issue_type"))
    )


def channel_summary(log: DataFrame) -> DataFrame:
    """Orders, events and events per order (one decimal) per channel, most orders first."""
    agg = log.groupBy("channel").agg(
        F.count_distinct("case_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return agg.withColumn(
        "avg_events_per_order",
        F.round(F.try_divide(F.col("total_events").cast("double"),
                             F.col("total_orders").cast("double")), 1),
    ).orderBy(F.desc("total_orders"), F.asc_nulls_last("channel"))


def channel_orders(log: DataFrame) -> DataFrame:
    """Distinct non-NULL cases per non-NULL channel."""
    return (
        log.where(F.col("channel").isNotNull())
        .groupBy("channel").agg(F.count_distinct("case_id").alias("orders"))
    )


def channel_share(log: DataFrame) -> DataFrame:
    """Percentage of orders in each channel; shares add up to 100."""
    orders = channel_orders(log)
    total = orders.select(F.sum("orders")).scalar()
    return orders.withColumn("share_pct", F.lit(100.0) * F.col("orders") / total)


def most_used_channel(log: DataFrame) -> DataFrame:
    """The channel with the most orders; ties to the smallest name.  A top-1 report."""
    return channel_orders(log).orderBy(F.desc("orders"), F.asc("channel")).limit(1)


def case_spans(log: DataFrame, by: list[str] | None = None) -> DataFrame:
    """First and last timestamp and cycle hours per non-NULL case (and ``by``)."""
    by = list(by or [])
    return (
        log.where(F.col("case_id").isNotNull())
        .groupBy("case_id", *by)
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .withColumn("cycle_hours", hours_between("first_ts", "last_ts"))
    )


def avg_cycle_time(log: DataFrame) -> DataFrame:
    """Mean hours from first to last event over cases that have a timestamp."""
    spans = case_spans(log).where(F.col("first_ts").isNotNull())
    return spans.agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("cycle_hours").alias("avg_cycle_hours"),
    )


def cycle_time_by_channel_region(log: DataFrame) -> DataFrame:
    """Case count and mean, min and max cycle hours per channel and region."""
    spans = case_spans(log, ["channel", "region"]).where(F.col("first_ts").isNotNull())
    return spans.groupBy("channel", "region").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("cycle_hours").alias("avg_hours"),
        F.min("cycle_hours").alias("min_hours"),
        F.max("cycle_hours").alias("max_hours"),
    )


def cycle_time_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate cycle-hour quantiles per channel (relative rank error 1/accuracy).

    Spans are per ``(case, channel, region)`` as in
    :func:`cycle_time_by_channel_region`, grouped by channel only.
    """
    spans = case_spans(log, ["channel", "region"]).where(F.col("first_ts").isNotNull())
    qs = [float(q) for q in quantiles]
    agg = spans.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("cycle_hours", qs, accuracy).alias("_hours"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_hours").alias("hours"))
    return agg.select("channel", "cases", F.explode(pairs).alias("_p")).select(
        "channel", F.col("_p.q").alias("q"), "cases", F.col("_p.hours").alias("hours")
    )


def approx_cases_per_channel(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and a HyperLogLog++ estimate of distinct cases per channel."""
    return log.groupBy("channel").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("case_id", rsd).cast("double").alias("approx_cases"),
    )


def case_summary(log: DataFrame) -> DataFrame:
    """One row per case: channel, events, distinct activities, first/last time, cycle hours."""
    rows, _ = gather_cases(log.where(F.col("case_id").isNotNull()).select(
        "case_id", "channel", "activity", "timestamp"), ["case_id"])
    agg = rows.groupBy(CASE_HASH, "case_id").agg(
        F.min("channel").alias("channel"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("activity").alias("activities"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).drop(CASE_HASH)
    return agg.withColumn("cycle_hours", hours_between("first_ts", "last_ts"))


def daily_channel_volume(log: DataFrame) -> DataFrame:
    """Events and distinct cases per calendar day and channel; untimed rows left out."""
    return (
        log.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "channel")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("case_id").alias("cases"))
    )


def activity_resource_counts(log: DataFrame) -> DataFrame:
    """Rows per (activity, resource) pair and its share of the activity's rows."""
    pairs = log.groupBy("activity", "resource").agg(F.count(F.lit(1)).alias("rows"))
    per_activity = Window.partitionBy("activity")
    return pairs.withColumn(
        "share_pct", F.lit(100.0) * F.col("rows") / F.sum("rows").over(per_activity)
    )


def trace_variants(log: DataFrame) -> DataFrame:
    """Distinct activity sequences of cases with case counts, shares and mean cycle.

    A case's variant is its activities ordered by time (NULLs last), then
    ``event_id``.  The sequence is gathered per case; the variant of a case is
    as long as the case itself.
    """
    ordered = F.struct(
        F.col("timestamp").isNull().alias("k0"), F.col("timestamp").alias("k1"),
        F.col("event_id").alias("k2"), F.col("activity").alias("a"),
    )
    per_case = log.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.array_sort(F.collect_list(ordered)).alias("_steps"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).select(
        F.transform("_steps", lambda s: s["a"]).alias("variant"),
        hours_between("first_ts", "last_ts").alias("cycle_hours"),
    )
    variants = per_case.groupBy("variant").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("cycle_hours").alias("avg_cycle_hours")
    )
    total = per_case.select(F.count(F.lit(1))).scalar()
    return variants.select(
        "variant", "cases", (F.lit(100.0) * F.col("cases") / total).alias("share_pct"),
        "avg_cycle_hours",
    )


def transitions(log: DataFrame, by: list[str] | None = None,
                max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """Consecutive event pairs of each case (and ``by`` group) in (time, event_id) order.

    Rows without a case or a time are left out.  Returns the group columns,
    ``case_id, source, target, gap_seconds`` and ``_case_hash``, a hash of case and group.
    """
    by = list(by or [])
    timed = log.where(F.col("case_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *by, "case_id", "event_id", "activity", "timestamp")
    nxt = with_next(
        timed, ["case_id", *by], [F.col("timestamp"), F.col("event_id")],
        [epoch_micros(F.col("timestamp")), F.col("event_id")], ["activity", "timestamp"],
        max_rows=max_rows,
    )
    pairs = nxt.where(F.col("next_timestamp").isNotNull()).select(
        *by, "case_id", CASE_HASH,
        F.col("activity").alias("source"), F.col("next_activity").alias("target"),
        (micros_between("timestamp", "next_timestamp") / F.lit(1_000_000.0)).alias("gap_seconds"),
    )
    return pairs


def process_map(log: DataFrame, by: list[str] | None = None,
                max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """Directly-follows graph: transitions, distinct cases and mean gap per edge."""
    by = list(by or [])
    # A case's pairs are still together here, so they are folded before the shuffle.
    per_case = transitions(log, by, max_rows).groupBy(CASE_HASH, "case_id", *by, "source", "target").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gap_seconds").alias("seconds"))
    return per_case.groupBy(*by, "source", "target").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("cases"),
        (F.sum("seconds") / F.sum("n")).alias("avg_seconds"))


# Load-delay buckets in hours, lower bounds; a row falls in the last bucket
# whose bound is at most its delay.
DELAY_BUCKETS = [0, 1, 24, 24 * 7, 24 * 30]
DELAY_LABELS = ["under 1 hour", "1 to 24 hours", "1 to 7 days", "7 to 30 days", "30 days or more"]


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Rows per channel and load-delay bucket (``loaded_at`` minus ``timestamp``).

    Rows without a time, or loaded before their time, form their own buckets.
    ``max_delay_hours`` is the longest delay in the bucket; it sizes how far
    back an incremental repair has to reach.
    """
    hours = micros_between("timestamp", "loaded_at") / F.lit(3.6e9)
    bucket = F.when(F.col("timestamp").isNull(), F.lit("no timestamp")) \
        .when(hours < 0, F.lit("loaded before its time"))
    for bound, label in reversed(list(zip(DELAY_BUCKETS, DELAY_LABELS))):
        bucket = bucket.when(hours >= F.lit(float(bound)), F.lit(label))
    return log.select("channel", bucket.alias("delay_bucket"), hours.alias("_h")).groupBy(
        "channel", "delay_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("_h") >= 0, F.col("_h"))).alias("max_delay_hours"),
    )


def resource_spellings(log: DataFrame) -> DataFrame:
    """Resource spellings that differ only in case or surrounding spaces.

    Names are normalised by trimming spaces (non-breaking ones included) and
    folding case.  One row per spelling of a normalised name that has more
    than one spelling: its rows and the commonest spelling of the name (ties
    to the smallest), the proposed replacement.
    """
    norm = F.lower(F.regexp_replace(F.col("resource"), r"^[\s ]+|[\s ]+$", ""))
    spellings = log.where(F.col("resource").isNotNull()).groupBy(
        norm.alias("normalized"), F.col("resource").alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows"))
    per_name = spellings.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.min(F.struct((-F.col("rows")).alias("n"), F.col("spelling").alias("s"))).alias("_best"),
    ).where(F.col("_variants") > 1).select("normalized", F.col("_best.s").alias("canonical"))
    return spellings.join(per_name, "normalized").select(
        "normalized", "spelling", "rows", "canonical")
