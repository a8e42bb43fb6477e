"""Planned event logs from process templates.

A template lists each channel's ordered steps with the fewest and most
minutes from a step to the next.  A case expands to one event per step of its
channel; an event's time is the case start plus the gaps of all earlier
steps (a step's gap comes after it, so the last gap reaches no event).

The template is tiny, so it is broadcast after a size check and expanding a
case needs no shuffle.  The running sum of earlier gaps is a window per case
over at most as many rows as the channel has steps; it reuses the hash
partitioning of the deduplicated cases, so it adds a sort but no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.hashing import draw
from logmend.functions.ids import format_case_id
from logmend.functions.categories import pick_from_list, weighted_category
from logmend.functions.timefmt import add_micros
from logmend.operators.lookup import bounded_broadcast
from logmend.schema import CHANNEL_WEIGHTS, REGIONS

# Largest template accepted for broadcasting.
MAX_TEMPLATE_ROWS = 100_000

MICROS_PER_MINUTE = 60_000_000


def _broadcast_template(template: DataFrame) -> DataFrame:
    """The template, broadcast within the bound and joined by a shuffle beyond it."""
    small = bounded_broadcast(template, MAX_TEMPLATE_ROWS)
    return template if small is None else small


def gap_micros(min_gap: Column, max_gap: Column, position: Column, delay: Column) -> Column:
    """``(min_gap + position * (max_gap - min_gap)) * delay`` minutes in whole
    microseconds, computed in double precision and rounded half away from zero."""
    minutes = (min_gap.cast("double") + position * (max_gap - min_gap).cast("double")) * delay
    return F.round(minutes * F.lit(float(MICROS_PER_MINUTE)), 0).cast("bigint")


def expand_process_template(cases: DataFrame, template: DataFrame) -> DataFrame:
    """One row per case and step of the case's channel (exact, byte-wise match).

    Cases without a matching channel give no rows.
    """
    steps = _broadcast_template(template)
    return cases.join(steps.withColumnRenamed("channel", "_t_channel"),
                      F.col("channel") == F.col("_t_channel"), "inner").drop("_t_channel")


def step_durations(template: DataFrame, positions=(0.0, 1.0), delays=(1.0, 3.0)) -> DataFrame:
    """Gap of every template step for each (position, delay) combination."""
    combos = F.array(*[F.struct(F.lit(float(p)).alias("position"), F.lit(float(d)).alias("delay"))
                       for p in positions for d in delays])
    exploded = template.select("channel", "step_no", "min_gap", "max_gap",
                               F.explode(combos).alias("_c"))
    return exploded.select(
        "channel", "step_no", F.col("_c.position").alias("position"),
        F.col("_c.delay").alias("delay"),
        gap_micros(F.col("min_gap"), F.col("max_gap"), F.col("_c.position"),
                   F.col("_c.delay")).alias("gap_us"),
    )


def template_cycle_bounds(template: DataFrame) -> DataFrame:
    """Shortest, mid-range and longest planned span of each channel, in minutes.

    The last step's gap is left out; ``worst`` assumes a delayed order (x3).
    """
    last = F.max("step_no").over(Window.partitionBy("channel"))
    inner = template.withColumn("_last", last).withColumn(
        "_counted", F.col("step_no") != F.col("_last"))
    counted = F.col("_counted")
    zero = F.lit(0.0)
    return inner.groupBy("channel").agg(
        F.count(F.lit(1)).alias("steps"),
        F.coalesce(F.sum(F.when(counted, F.col("min_gap").cast("double"))), zero).alias("best_minutes"),
        F.coalesce(F.sum(F.when(counted, (F.col("min_gap") + F.col("max_gap")) / F.lit(2.0))), zero)
        .alias("mid_minutes"),
        F.coalesce(F.sum(F.when(counted, F.col("max_gap") * F.lit(3.0))), zero).alias("worst_minutes"),
    )


def plan_events(cases: DataFrame, template: DataFrame, key_col: str = "case_key",
                start_col: str = "placed_at", position=None, delay=None) -> DataFrame:
    """Planned events of ``cases`` (``case_id, channel, region``, a key and a start).

    ``position(event_id)`` and ``delay`` are column functions or numbers:
    ``position`` places each gap between its bounds (0 best, 1 worst) and
    ``delay`` multiplies it.  ``event_id = key * 100 + step_no``.

    ``cases`` should hold one row per key.  The template is broadcast (after
    a size check), so expanding a case needs no shuffle; the running sum of
    earlier gaps is a window per case, which reuses the case partitioning
    when ``cases`` was deduplicated on its key, and a case never has more
    rows than its channel has steps.
    """
    steps = _broadcast_template(template).withColumnRenamed("channel", "_t_channel")
    joined = cases.join(steps, F.col("channel") == F.col("_t_channel"), "inner")
    event_id = F.col(key_col) * F.lit(100) + F.col("step_no")
    pos = position(event_id) if callable(position) else \
        F.lit(float(0.5 if position is None else position))
    dly = delay if isinstance(delay, Column) else F.lit(float(1.0 if delay is None else delay))
    with_gap = joined.withColumn("event_id", event_id).withColumn(
        "_gap", gap_micros(F.col("min_gap"), F.col("max_gap"), pos, dly))
    earlier = Window.partitionBy(key_col).orderBy("step_no").rowsBetween(
        Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_gap").over(earlier), F.lit(0)).cast("bigint")
    return with_gap.select(
        "event_id", "case_id", "step_no", "activity",
        add_micros(F.col(start_col), offset).alias("timestamp"),
        "resource", "channel", "region",
    )


def build_planned_log(cases: DataFrame, template: DataFrame, delay_seed: int = 13,
                      position_seed: int = 14, delay_rate: float = 0.05,
                      delay_factor: float = 3.0) -> DataFrame:
    """Planned log of existing orders with repeatable durations and delays.

    ``delay`` is ``delay_factor`` for a ``delay_rate`` share of cases
    (``draw(delay_seed, case_id)``); each step's position between its bounds is
    ``draw(position_seed, event_id)``.  Copies of a case row count once.
    """
    distinct_cases = cases.dropDuplicates(["case_key"])
    delay = F.when(draw(delay_seed, "case_id") < F.lit(delay_rate), F.lit(delay_factor)) \
        .otherwise(F.lit(1.0))
    return plan_events(distinct_cases, template, position=lambda eid: draw(position_seed, eid),
                       delay=delay)


def schedule_events(cases: DataFrame, template: DataFrame) -> DataFrame:
    """Planned times with mid-range gaps ((min + max) / 2 minutes) and no delay."""
    planned = plan_events(cases.dropDuplicates(["case_key"]), template, position=0.5, delay=1.0)
    return planned.select("event_id", "case_id", "step_no", "activity", "timestamp")


def offset_start_times(base: Column, days: Column, hours: Column, minutes: Column) -> Column:
    """``base`` plus whole days, hours and minutes, zone-less; NULL in gives NULL."""
    micros = (days.cast("bigint") * F.lit(86_400) + hours.cast("bigint") * F.lit(3_600)
              + minutes.cast("bigint") * F.lit(60)) * F.lit(1_000_000)
    return add_micros(base, micros)


def case_table_from_orders(orders: DataFrame, channel_seed: int = 11, region_seed: int = 12,
                           delay_seed: int = 13) -> DataFrame:
    """Case attributes for an orders table: id, channel (60/25/15), region
    (uniform), start time and delay factor (x3 for 5%)."""
    case_id = format_case_id(F.col("o_orderkey"))
    with_id = orders.withColumn("case_id", case_id)
    return with_id.select(
        "case_id",
        weighted_category(channel_seed, "case_id", CHANNEL_WEIGHTS).alias("channel"),
        pick_from_list(region_seed, "case_id", REGIONS).alias("region"),
        offset_start_times(
            F.col("o_orderdate"), F.col("o_orderkey") % F.lit(3),
            F.lit(6) + F.col("o_custkey") % F.lit(17), F.col("o_orderkey") % F.lit(60),
        ).alias("start_ts"),
        F.when(draw(delay_seed, "case_id") < F.lit(0.05), F.lit(3.0)).otherwise(F.lit(1.0))
        .alias("delay"),
    )
