"""Repeatable samples of an event log.

Exact samples pick the ``k = round(frac * n)`` rows (or cases) that come
first in the order of ``(draw(seed, key), key)``.  Sorting the whole log to
take a prefix would send ``k`` rows through one task, so the boundary is found
with histograms instead: 65,536 buckets on the top 16 bits of the draw, then
65,536 on the low 16 bits inside the boundary bucket, then the few keys that
share the boundary's 32-bit value.  Each histogram is a map-side combined
aggregate with at most 65,536 rows, read on the driver to place the
boundary; the sample itself is then a plain filter on the log, so it needs no
join and no shuffle of the chosen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.hashing import draw, draw_bits
from logmend.session import materialize

_V = "_v"


def sample_size(frac: float, n: int) -> int:
    """``frac * n`` rounded to the nearest integer, halves to even."""
    return int(round(frac * n))


def _histogram(df: DataFrame, bucket: Column) -> list[tuple[object, int]]:
    # At most 65,536 buckets (or the keys sharing one 32-bit draw), so the
    # histogram is small enough to read on the driver.
    rows = df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()
    return sorted(((r["_b"], r["_n"]) for r in rows), key=lambda t: _sort_key(t[0]))


def _sort_key(value):
    if isinstance(value, str):
        return value.encode("utf-8")
    return value


def _locate(hist: list[tuple[object, int]], need: int) -> tuple[object, int, int]:
    """Bucket holding the ``need``-th row, rows needed from it, and its size."""
    seen = 0
    for bucket, n in hist:
        if seen + n >= need:
            return bucket, need - seen, n
        seen += n
    raise ValueError("histogram holds fewer rows than needed")


def _boundary(keyed: DataFrame, key: str, k: int) -> tuple[int, object, int, int]:
    """(v*, key*, rows needed with that (v, key), rows with that (v, key))."""
    v = F.col(_V)
    b1, need, _ = _locate(_histogram(keyed, F.shiftright(v, 16)), k)
    in_b1 = keyed.where(F.shiftright(v, 16) == F.lit(b1))
    b2, need, _ = _locate(_histogram(in_b1, F.col(_V).bitwiseAND(F.lit(0xFFFF))), need)
    v_star = (int(b1) << 16) | int(b2)
    at_v = keyed.where(v == F.lit(v_star))
    key_star, need, size = _locate(_histogram(at_v, F.col(key)), need)
    return v_star, key_star, need, size


def _first_k(keyed: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows first in ``(_v, key)`` order; rows equal in both are copies."""
    v = F.col(_V)
    v_star, key_star, need, size = _boundary(keyed, key, k)
    before = (v < F.lit(v_star)) | ((v == F.lit(v_star)) & (F.col(key) < F.lit(key_star)))
    at = (v == F.lit(v_star)) & (F.col(key) == F.lit(key_star))
    if need == size:
        return keyed.where(before | at)
    return keyed.where(before).unionByName(_some_copies(keyed.where(at), need))


def _some_copies(copies: DataFrame, need: int) -> DataFrame:
    """``need`` of the identical rows in ``copies``, taken where they lie.

    Rows are counted per input partition, quotas are assigned in partition
    order, and each partition keeps its first rows; no partition receives
    more rows than it already held.
    """
    tagged = copies.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = sorted((r["_pid"], r["_n"]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    quota, left = {}, need
    for pid, n in counts:
        take = min(n, left)
        if take:
            quota[pid] = take
        left -= take
    quota_map = F.create_map(*[x for pid, q in quota.items() for x in (F.lit(pid), F.lit(q))])
    w = Window.partitionBy("_pid").orderBy("_mid")
    return (
        tagged.where(F.col("_pid").isin(list(quota)))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= F.element_at(quota_map, F.col("_pid")))
        .drop("_pid", "_mid", "_rn")
    )


def sample_rows_exact(log: DataFrame, frac: float, seed: int, key: str = "event_id",
                      where: Column | None = None) -> DataFrame:
    """Exactly ``round(frac * n)`` rows: those first by ``(draw(seed, key), key)``.

    With ``where`` the sample is drawn from the matching rows only, and ``n``
    counts those.  Rows with equal ``key`` must be copies of each other; the
    result is the same on any partitioning.
    """
    if where is not None:
        log = log.where(where)
    n = log.count()
    k = sample_size(frac, n)
    if k <= 0:
        return log.where(F.lit(False))
    if k >= n:
        return log
    keyed = log.withColumn(_V, draw_bits(seed, key))
    return _first_k(keyed, key, k).drop(_V)


def pick_rows_exact(log: DataFrame, frac: float, seed: int, key: str = "event_id",
                    where: Column | None = None) -> Column:
    """Predicate picking the ``round(frac * n)`` rows (of those matching ``where``)
    first by ``(draw(seed, key), key)``.

    Rows sharing a key are copies and are picked together, so when the boundary
    falls inside a group of copies the whole group is taken.
    """
    pool = log if where is None else log.where(where)
    n = pool.count()
    k = sample_size(frac, n)
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return cond
    v_star, key_star, _, _ = _boundary(pool.withColumn(_V, draw_bits(seed, key)), key, k)
    v = draw_bits(seed, key)
    return cond & ((v < F.lit(v_star)) | ((v == F.lit(v_star)) & (F.col(key) <= F.lit(key_star))))


def sample_rows_bernoulli(log: DataFrame, frac: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``frac`` (size approximate)."""
    return log.sample(withReplacement=False, fraction=frac, seed=seed)


def pick_cases(log: DataFrame, frac: float, seed: int, case_col: str = "case_id") -> Column:
    """Predicate selecting exactly ``round(frac * cases)`` cases of ``log``, those first
    by ``(draw(seed, case_id), case_id)``; NULL cases are never picked."""
    cases = log.where(F.col(case_col).isNotNull()).select(case_col).distinct() \
        .withColumn(_V, draw_bits(seed, case_col))
    # One row per case: written once, then read by the histogram passes.
    cases = materialize(cases, "cases")
    c = cases.count()
    k = sample_size(frac, c)
    if k <= 0:
        return F.lit(False)
    v = draw_bits(seed, case_col)
    if k >= c:
        return F.col(case_col).isNotNull()
    v_star, key_star, _, _ = _boundary(cases, case_col, k)
    return F.col(case_col).isNotNull() & (
        (v < F.lit(v_star)) | ((v == F.lit(v_star)) & (F.col(case_col) <= F.lit(key_star))))


def sample_cases(log: DataFrame, frac: float, seed: int, case_col: str = "case_id") -> DataFrame:
    """Every event of an exact, repeatable sample of the cases (cluster sample)."""
    return log.where(pick_cases(log, frac, seed, case_col))


def filter_cases(log: DataFrame, cases: DataFrame, case_col: str = "case_id") -> DataFrame:
    """Events whose case appears in ``cases`` (semi join; each event at most once).

    A task holds the distinct cases of its part and streams the events past them, so the
    events are never sorted.
    """
    keys = cases.select(case_col).where(F.col(case_col).isNotNull()).distinct()
    return log.join(keys.hint("shuffle_hash"), case_col, "left_semi").select(*log.columns)
