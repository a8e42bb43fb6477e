"""Streaming jobs: quality checks, channel summary, hourly load counts, CSV
ingest and low-latency repair."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions.timefmt import add_micros, epoch_micros
from logmend.operators.checks import checks_from_totals
from logmend.operators.repair import as_of_literal
from logmend.schema import LANDING_LINES_SCHEMA, ORDER_EVENTS_SCHEMA
from logmend.session import materialize, path_exists
from logmend.sources import landing

logger = logging.getLogger(__name__)

def read_event_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The event feed: Parquet files of ``order_events`` rows, oldest file first."""
    return (spark.readStream.schema(ORDER_EVENTS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def read_landing_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing files (``file_name, line_no, line``), each export arriving whole."""
    return (spark.readStream.schema(LANDING_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id:012d}"


def _latest_batch(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """The newest batch folder of ``out`` with an id below ``before``."""
    if not path_exists(spark, out):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in system.listStatus(path)]
    ids = [int(name.split("=")[1]) for name in names if name.startswith("batch_id=")]
    newest = max((i for i in ids if i < before), default=None)
    return None if newest is None else spark.read.parquet(_batch_path(out, newest))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- running totals

def _fold_totals(batch: DataFrame, batch_id: int, folder: str, by: list[str],
                 sums: list[str]) -> None:
    """Add this batch's sums to the newest earlier totals and write them under
    the batch id, so a replayed batch overwrites its own result."""
    spark = batch.sparkSession
    delta = batch.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]) \
        if by else batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    prev = _latest_batch(spark, folder, batch_id)
    if prev is not None:
        union = delta.unionByName(prev.select(*by, *sums))
        grouped = union.groupBy(*by) if by else union
        delta = grouped.agg(*[F.sum(c).alias(c) for c in sums])
    delta.select(*by, *[F.col(c).cast("bigint").alias(c) for c in sums]) \
        .write.mode("overwrite").parquet(_batch_path(folder, batch_id))


# The keys seen so far can outgrow the executors' memory, so they are kept on disk, and a
# batch saves its changes only.  Every part of the state costs each batch some file
# operations, so there is one part per core.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would look each one up again before it is saved.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_batches(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append"):
    """Start a query that hands each micro-batch to ``fn``, with its state kept on disk.

    The session's own settings are back in place when this returns."""
    conf = df.sparkSession.conf
    parts = str(df.sparkSession.sparkContext.defaultParallelism)
    wanted = STATE_CONF | {"spark.sql.shuffle.partitions": parts}
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        return (df.writeStream.outputMode(mode).foreachBatch(fn)
                .option("checkpointLocation", checkpoint).trigger(availableNow=available_now)
                .start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# ---------------------------------------------------------------- quality checks

COUNTER_COLUMNS = ["rows", "missing_timestamps", "future_timestamps", "null_resources"]
DUPLICATE_KEY = ["case_id", "activity", "timestamp"]


def stream_quality_checks(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                          as_of=None, available_now: bool = True) -> list:
    """Running five-check results over the feed, as two streaming queries.

    * counters: row, missing-time, future-time and NULL-resource counts of each
      batch, folded into running totals (no state);
    * duplicate keys: a streaming aggregation counts rows per
      ``(case_id, activity, timestamp)`` in the state store; in update mode a
      batch sees the keys it touched with their new totals, and those at two
      or more that are not yet in ``out/dup_keys`` are added there.  A key
      therefore counts once, whichever batches its rows arrive in, and the
      table of counted keys holds duplicated keys only.

    Returns the started queries; :func:`read_quality_checks` combines them.
    """
    cutoff = as_of_literal(as_of)
    ts = F.col("timestamp")
    counters = feed.select(
        F.lit(1).alias("rows"),
        ts.isNull().cast("long").alias("missing_timestamps"),
        F.coalesce(ts > cutoff, F.lit(False)).cast("long").alias("future_timestamps"),
        F.col("resource").isNull().cast("long").alias("null_resources"),
    )
    q1 = start_batches(counters,
                       lambda b, i: _fold_totals(b, i, f"{out}/counters", [], COUNTER_COLUMNS),
                       f"{checkpoint}/counters", available_now)

    per_key = feed.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    dup_dir = f"{out}/dup_keys"

    def add_duplicates(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        found = batch.where(F.col("n") >= 2).select(*DUPLICATE_KEY)
        if path_exists(spark_, dup_dir):
            known = spark_.read.parquet(dup_dir).where(F.col("batch_id") < batch_id)
            cond = [found[k].eqNullSafe(known[k]) for k in DUPLICATE_KEY]
            found = found.join(known, cond, "left_anti")
        found.write.mode("overwrite").parquet(_batch_path(dup_dir, batch_id))

    q2 = start_batches(per_key, add_duplicates, f"{checkpoint}/dup_keys", available_now, "update")
    return [q1, q2]


def read_quality_checks(spark: SparkSession, out: str) -> DataFrame:
    """The five check rows from the newest totals and the counted duplicate keys."""
    totals = _latest_batch(spark, f"{out}/counters", 1 << 62)
    if totals is None:
        raise FileNotFoundError(f"no batch written below {out}")
    dup_dir = f"{out}/dup_keys"
    dups = F.lit(0).cast("bigint")
    if path_exists(spark, dup_dir):
        dups = spark.read.parquet(dup_dir).select(F.count(F.lit(1))).scalar()
    return checks_from_totals(totals.withColumn("duplicate_keys", dups.cast("bigint")))


# ---------------------------------------------------------------- channel summary

def stream_channel_summary(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> list:
    """Running orders, events and events per order for each channel.

    Events are folded per batch without state; orders come from streaming
    deduplication of ``(channel, case_id)``, whose state store emits each
    pair once, in the batch where it is first seen.
    """
    events = feed.select("channel", F.lit(1).alias("total_events"))
    q1 = start_batches(events,
                       lambda b, i: _fold_totals(b, i, f"{out}/events", ["channel"], ["total_events"]),
                       f"{checkpoint}/events", available_now)
    firsts = feed.where(F.col("case_id").isNotNull()).select("channel", "case_id") \
        .dropDuplicates(["channel", "case_id"]).select("channel",
                                                       F.lit(1).alias("total_orders"))
    q2 = start_batches(firsts,
                       lambda b, i: _fold_totals(b, i, f"{out}/orders", ["channel"], ["total_orders"]),
                       f"{checkpoint}/orders", available_now)
    return [q1, q2]


def read_channel_summary(spark: SparkSession, out: str) -> DataFrame:
    events = _latest_batch(spark, f"{out}/events", 1 << 62)
    if events is None:
        raise FileNotFoundError(f"no batch written below {out}")
    orders = _latest_batch(spark, f"{out}/orders", 1 << 62)
    if orders is None:
        orders = spark.createDataFrame([], "channel string, total_orders bigint")
    joined = events.join(orders, events["channel"].eqNullSafe(orders["channel"]), "left") \
        .select(events["channel"],
                F.coalesce(orders["total_orders"], F.lit(0)).cast("bigint").alias("total_orders"),
                events["total_events"])
    return joined.withColumn(
        "avg_events_per_order",
        F.round(F.try_divide(F.col("total_events").cast("double"),
                             F.col("total_orders").cast("double")), 1),
    )


# ---------------------------------------------------------------- hourly load counts

HOUR_MICROS = 3_600_000_000


def _hour(time: Column) -> Column:
    """Start of the hour of a zone-less time."""
    return add_micros(time, -F.pmod(epoch_micros(time), F.lit(HOUR_MICROS)))


def stream_hourly_load_counts(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                              lateness: dt.timedelta = dt.timedelta(0), available_now: bool = True):
    """Rows, labelled rows and missing times per one-hour window of ``loaded_at`` and channel.

    A window closes once a row was loaded ``lateness`` after its end.  It is then written to
    ``out/closed``, once.  Windows that can still change are carried from batch to batch in
    ``out/open``, so a restart goes on where the last batch ended, and a batch that runs again
    overwrites its own folders.  Rows that come after their window closed go to ``out/late``.
    """
    counted = ["rows", "labelled", "missing_timestamps"]

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = materialize(batch.groupBy(_hour(F.col("loaded_at")).alias("window_start"), "channel").agg(
            F.count(F.lit(1)).alias("rows"), F.count("issue_type").alias("labelled"),
            F.count_if(F.col("timestamp").isNull()).alias("missing_timestamps"),
            F.max("loaded_at").alias("newest")), "hourly-counts")
        before = _latest_batch(batch.sparkSession, f"{out}/open", batch_id)
        both = counts if before is None else before.unionByName(counts)
        closing = lambda rows: _hour(rows.agg(F.max("newest")).scalar() - F.lit(lateness))
        in_time = both
        if before is not None:
            is_late = F.coalesce(F.col("window_start") < closing(before), F.lit(False))
            counts.where(is_late).write.mode("overwrite").parquet(_batch_path(f"{out}/late", batch_id))
            in_time = both.where(~is_late)
        # The newest row's window is open, so the time that has been reached is never lost.
        windows = in_time.groupBy("window_start", "channel").agg(
            *[F.sum(c).alias(c) for c in counted], F.max("newest").alias("newest"))
        closed = F.coalesce(F.col("window_start") < closing(both), F.lit(False))
        windows.where(closed).drop("newest").write.mode("overwrite").parquet(
            _batch_path(f"{out}/closed", batch_id))
        windows.where(~closed).write.mode("overwrite").parquet(_batch_path(f"{out}/open", batch_id))

    return (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())


def read_hourly_load_counts(spark: SparkSession, out: str) -> DataFrame:
    """All closed windows, and the open ones as they are now."""
    closed = spark.read.parquet(f"{out}/closed").drop("batch_id")
    return closed.unionByName(_latest_batch(spark, f"{out}/open", 2 ** 62).drop("newest"))


# ---------------------------------------------------------------- landing ingest

def stream_ingest_landing(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True):
    """Parse landing files as they arrive: typed rows to ``out/log``, broken lines
    to ``out/quarantine``, both in folders named by batch id."""

    def write(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()  # both tables are made of it
        landing.typed_rows(parsed).write.mode("overwrite").parquet(
            _batch_path(f"{out}/log", batch_id))
        landing.broken_lines(parsed).write.mode("overwrite").parquet(
            _batch_path(f"{out}/quarantine", batch_id))
        parsed.unpersist()

    return (landing.parse_lines(feed).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())


def read_ingested(spark: SparkSession, out: str, table: str = "log") -> DataFrame:
    return spark.read.parquet(f"{out}/{table}").drop("batch_id")


def run_to_end(queries) -> None:
    """Wait for available-now queries (one or a list) and re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        _run(q)
