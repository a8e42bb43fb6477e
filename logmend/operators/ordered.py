"""Ordered computations within each case that stay balanced when one case is huge.

A window partitioned by ``case_id`` puts every row of a case in one task.  A
case holding a large share of the log (a long-running test order, a feed
replaying one case) would then run as a single straggler, or not at all.

Here a case with more than ``max_rows`` rows is cut into *chunks*: contiguous
ranges of its order key, with split points from ``percentile_approx``.  The
windows run per ``(case, chunk)``, and a small per-chunk summary, windowed per
case, carries what crosses a chunk border: row-number offsets, the next
chunk's first row, the last non-NULL value of earlier chunks.  The summary has
one row per ordinary case and at most ``MAX_CHUNKS + 1`` rows per large one.

Ordinary cases take chunk 0.  When no case is large, the per-case
windows run as they are.  To learn that, rows are first counted in a fixed number of
buckets of cases, which costs next to nothing; only if a bucket is large are the cases
themselves counted.  Split
points only need to respect the order, not to be exact, so approximate
percentiles are enough; their table is broadcast up to a checked size.  Many rows of
a case may share one time, or have none (NULLs sort last): those are split again by the
next order key, such as ``event_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators.lookup import MAX_BROADCAST_ROWS, materialize_small

# Rows per case above which a case is split into chunks.
DEFAULT_MAX_CASE_ROWS = 2_000_000

# Upper bound on chunks per case; it sizes the percentile sketch.
MAX_CHUNKS = 4096

# Buckets that cases are dealt into to rule out a large one cheaply.
SIZE_BUCKETS = 1 << 16

# Rows that a task sorts at once; they take some 100 MB.
SORTED_ROWS = 500_000

CASE_HASH = "_case_hash"
CASE_NULL = "_case_null"
CASE_KEY = "_case_key"
CHUNK = "_chunk"
TIED = "_tied"


def case_sizes(df: DataFrame, case_cols: list[str]) -> tuple[int, int]:
    """Number of rows of ``df``, and a bound on those of its largest case."""
    bucket = F.pmod(F.xxhash64(*case_cols), F.lit(SIZE_BUCKETS)).alias("bucket")
    rows, most = df.groupBy(bucket).count().agg(F.sum("count"), F.max("count")).first()
    return rows or 0, most or 0


def deal_rows(df: DataFrame, cols: list[str], rows: int, task_rows: int = SORTED_ROWS) -> DataFrame:
    """Bring rows equal in ``cols`` together, about ``task_rows`` of all ``rows`` in a task.

    Spark sizes tasks by their compressed bytes.  The rows of a case compress so well that a
    task of a long log could not sort its rows in memory.  A log too short for that is
    left to Spark.
    """
    parts = math.ceil(rows / task_rows)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*cols)
    return df.repartition(parts, *cols)


def may_have_large_case(df: DataFrame, case_cols: list[str], max_rows: int = DEFAULT_MAX_CASE_ROWS) -> bool:
    """False if no case of ``df`` has more than ``max_rows`` rows."""
    return case_sizes(df, case_cols)[1] > max_rows


def gather_cases(df: DataFrame, case_cols: list[str],
                 max_rows: int = DEFAULT_MAX_CASE_ROWS) -> tuple[DataFrame, bool]:
    """Add ``_case_hash`` and bring the rows of each case together, unless one may be large.

    Returns the rows and whether they were brought together.  Then all that is grouped by
    ``_case_hash`` and ``case_cols``, with or without further columns, needs no other
    shuffle.  The hash comes first because ids that begin alike are slow to compare.
    """
    count, largest = case_sizes(df, case_cols)
    large = largest > max_rows
    rows = df if large else deal_rows(df, case_cols, count)
    return rows.withColumn(CASE_HASH, F.xxhash64(*case_cols)), not large


def _with_case_keys(df: DataFrame, case_cols: list[str]) -> DataFrame:
    """Null-safe case key as two non-NULL columns, so joins stay plain equi-joins."""
    case = F.col(case_cols[0]) if len(case_cols) == 1 else F.to_json(F.struct(*case_cols))
    return df.withColumn(CASE_NULL, case.isNull()).withColumn(CASE_KEY, F.coalesce(case, F.lit("")))


def assign_chunks(df: DataFrame, case_col: str, split_key: Column | list[Column],
                  max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """Add the null-safe case key columns and ``_chunk``.

    ``split_key`` is a ``long`` that orders rows within a case (for example a
    time in microseconds), or a list of them, the later ones for rows equal in the
    earlier ones.  Rows equal in all of them land in one chunk.
    """
    return _chunked(df, [case_col], split_key, max_rows)[0]


def _chunked(df: DataFrame, case_cols: list[str], split_key: Column | list[Column],
             max_rows: int) -> tuple[DataFrame, bool]:
    """:func:`assign_chunks` and whether any case was split."""
    keys = split_key if isinstance(split_key, list) else [split_key]
    rows = _with_case_keys(df, case_cols).withColumns(
        {CHUNK: F.lit(0).cast("bigint"), TIED: F.lit(True)})
    for i, key in enumerate(keys):
        rows, found = _split_ties(rows.withColumn("_split_key", key), max_rows)
        if not found:
            return rows.drop(TIED), i > 0
    return rows.drop(TIED), True


def _split_ties(rows: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Split large chunks whose rows are equal in all earlier keys by ``_split_key``.

    Rows equal to a split point, and those without a key, get chunks of their own, so that a
    later key can split them further.
    """
    group = [CASE_NULL, CASE_KEY, CHUNK]
    large = rows.where(TIED).groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > F.lit(max_rows))
    n_large, largest = large.agg(F.count(F.lit(1)), F.max("_n")).first()
    if not n_large:
        return rows.drop("_split_key"), False
    n_chunks = max(2, min(MAX_CHUNKS, math.ceil(largest / max_rows)))
    fractions = [i / n_chunks for i in range(1, n_chunks)]
    # Small tables are broadcast, so that a large case is not shuffled for them.
    small = F.broadcast if n_large * n_chunks <= MAX_BROADCAST_ROWS else lambda table: table
    splits, _ = materialize_small(
        rows.where(TIED).join(small(large.select(*group)), group, "left_semi").groupBy(*group)
        .agg(F.coalesce(F.percentile_approx("_split_key", fractions, max(10_000, 4 * n_chunks)),
                        F.array().cast("array<bigint>")).alias("_splits")))
    key, points = F.col("_split_key"), F.col("_splits")
    on_point = F.coalesce(F.array_contains(points, key), F.lit(False))
    place = (
        F.when(points.isNull(), F.lit(0))
        .when(key.isNull(), F.lit(2 * MAX_CHUNKS))
        .otherwise(2 * F.size(F.filter(points, lambda s: s <= key)) - on_point.cast("int"))
    )
    return rows.join(small(splits), group, "left").withColumns({
        CHUNK: F.col(CHUNK) * (2 * MAX_CHUNKS + 1) + place,
        TIED: F.when(points.isNull(), F.col(TIED)).otherwise(key.isNull() | on_point),
    }).drop("_splits", "_split_key"), True


def _case_window(case_cols: list[str], order_cols: list[Column]) -> Window:
    return Window.partitionBy(CASE_HASH, *case_cols).orderBy(*order_cols)


def _chunk_window(order_cols: list[Column]) -> Window:
    return Window.partitionBy(CASE_NULL, CASE_KEY, CHUNK).orderBy(*order_cols)


def _summary_window() -> Window:
    return Window.partitionBy(CASE_NULL, CASE_KEY).orderBy(CHUNK)


def _attach(rows: DataFrame, summary: DataFrame) -> DataFrame:
    return rows.join(summary, [CASE_NULL, CASE_KEY, CHUNK], "left")


def _drop_keys(df: DataFrame) -> DataFrame:
    return df.drop(CASE_NULL, CASE_KEY, CHUNK)


def sequence_number(df: DataFrame, case_col: str, order_cols: list[Column], split_key: Column | list[Column],
                    out: str = "event_seq", max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """1-based rank of each row within its case (NULL case a group of its own)."""
    rows, gathered = gather_cases(df, [case_col], max_rows)
    if gathered:
        return rows.withColumn(out, F.row_number().over(_case_window([case_col], order_cols)).cast(
            "bigint")).drop(CASE_HASH)
    chunked, split = _chunked(df, [case_col], split_key, max_rows)
    local = chunked.withColumn("_rn", F.row_number().over(_chunk_window(order_cols)))
    if not split:
        return _drop_keys(local.withColumn(out, F.col("_rn").cast("bigint")).drop("_rn"))
    sizes = chunked.groupBy(CASE_NULL, CASE_KEY, CHUNK).agg(F.count(F.lit(1)).alias("_size"))
    before = _summary_window().rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        CASE_NULL, CASE_KEY, CHUNK,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("bigint").alias("_offset"),
    )
    out_df = _attach(local, offsets).withColumn(
        out, (F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return _drop_keys(out_df.drop("_rn", "_offset"))


def with_next(df: DataFrame, case_col: str | list[str], order_cols: list[Column], split_key: Column | list[Column],
              cols: list[str], prefix: str = "next_",
              max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the next row of the case
    in ``order_cols`` order, NULL on the last row.

    ``order_cols`` are plain ascending, NULL-free columns forming a total
    order (end them with a unique id).  ``case_col`` may list several columns.  The rows come
    back with ``_case_hash``, for grouping by case as :func:`gather_cases` says.
    """
    case_cols = [case_col] if isinstance(case_col, str) else case_col
    rows, gathered = gather_cases(df, case_cols, max_rows)
    if gathered:
        in_case = _case_window(case_cols, order_cols)
        return rows.withColumns({prefix + c: F.lead(F.col(c)).over(in_case) for c in cols})
    chunked, split = _chunked(rows, case_cols, split_key, max_rows)
    w = _chunk_window(order_cols)
    local = chunked
    for c in cols:
        local = local.withColumn(prefix + c, F.lead(F.col(c)).over(w))
    if not split:
        return _drop_keys(local)
    local = local.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    # First row of every chunk, as a struct ordered like the rows.
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    first = chunked.groupBy(CASE_NULL, CASE_KEY, CHUNK).agg(
        F.min(F.struct(order_struct.alias("o"), F.struct(*[F.col(c) for c in cols]).alias("v")))
        .alias("_first")
    )
    carry = first.select(
        CASE_NULL, CASE_KEY, CHUNK,
        F.lead(F.col("_first.v")).over(_summary_window()).alias("_next_chunk"),
    )
    joined = _attach(local, carry)
    for c in cols:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_is_last"), F.col("_next_chunk")[c]).otherwise(F.col(prefix + c)),
        )
    return _drop_keys(joined.drop("_is_last", "_next_chunk"))


def fill_forward_backward(df: DataFrame, case_col: str, order_cols: list[Column],
                          split_key: Column | list[Column], value: str, out: str | None = None,
                          max_rows: int = DEFAULT_MAX_CASE_ROWS) -> DataFrame:
    """Fill NULLs of ``value`` with the nearest earlier non-NULL value of the case
    in ``order_cols`` order, else the nearest later one.

    Rows without a case are left alone.  ``order_cols`` are plain ascending
    columns.  The backward pass runs over the reversed order with a running
    frame, which stays linear.
    """
    out = out or value
    chunked, split = _chunked(df, [case_col], split_key, max_rows)
    fwd = _chunk_window(order_cols).rowsBetween(Window.unboundedPreceding, 0)
    rev = Window.partitionBy(CASE_NULL, CASE_KEY, CHUNK).orderBy(
        *[_reverse(o) for o in order_cols]
    ).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_prev", F.last(F.col(value), ignorenulls=True).over(fwd)) \
        .withColumn("_nextv", F.last(F.col(value), ignorenulls=True).over(rev))
    if not split:
        filled = F.when(F.col(case_col).isNotNull(),
                        F.coalesce(F.col(value), F.col("_prev"), F.col("_nextv"))) \
            .otherwise(F.col(value))
        return _drop_keys(local.withColumn(out, filled).drop("_prev", "_nextv"))
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    present = F.when(F.col(value).isNotNull(), order_struct)
    ends = chunked.groupBy(CASE_NULL, CASE_KEY, CHUNK).agg(
        F.max_by(F.col(value), present).alias("_last_v"),
        F.min_by(F.col(value), present).alias("_first_v"),
    )
    earlier = _summary_window().rowsBetween(Window.unboundedPreceding, -1)
    later = _summary_window().rowsBetween(1, Window.unboundedFollowing)
    carry = ends.select(
        CASE_NULL, CASE_KEY, CHUNK,
        F.last("_last_v", ignorenulls=True).over(earlier).alias("_carry_prev"),
        F.first("_first_v", ignorenulls=True).over(later).alias("_carry_next"),
    )
    joined = _attach(local, carry)
    filled = F.when(
        F.col(case_col).isNotNull(),
        F.coalesce(F.col(value), F.col("_prev"), F.col("_carry_prev"), F.col("_nextv"),
                   F.col("_carry_next")),
    ).otherwise(F.col(value))
    return _drop_keys(
        joined.withColumn(out, filled).drop("_prev", "_nextv", "_carry_prev", "_carry_next")
    )


def _reverse(order: Column) -> Column:
    """Descending version of an ascending order column."""
    return order.desc()
