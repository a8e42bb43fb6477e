"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key of 32 hexadecimal digits: a hash of the text, then a
hash of the id.  The shard borders (*splitters*) are key prefixes.  A round counts the
exact bytes behind every candidate prefix and takes those that meet a border's target;
where none does, the next round counts longer prefixes around that target only.  Once
all splitters are known, every document moves once.

Equal texts are neighbours in this order.  A border is moved to the edge of such a
group if that is near enough to the target; only larger groups are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.running import running_total
from logmend.session import materialize

ROW_BYTES = 16
TEXT_DIGITS = 16
PROBE_DIGITS = 3
TOLERANCE = 0.01
GROUP_TOLERANCE = 0.05


def _digits(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), TEXT_DIGITS, "0")


def _histogram(keys: DataFrame, wanted: dict[str, int]) -> dict[str, list[tuple]]:
    """Bytes behind each longer prefix of the ``wanted`` prefixes, in key order.

    ``wanted`` maps a prefix to the length to count at.  The result is at most
    ``16 ** PROBE_DIGITS`` counts for each border still open.
    """
    counts = []
    for length in set(wanted.values()):
        roots = [p for p, n in wanted.items() if n == length]
        by_size: dict[int, list[str]] = {}
        for root in roots:
            by_size.setdefault(len(root), []).append(root)
        for size, same in by_size.items():
            counts.append(keys.withColumn("root", F.substring("key", 1, size))
                          .where(F.col("root").isin(same))
                          .groupBy("root", F.substring("key", 1, length).alias("prefix"))
                          .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"),
                               (F.min("text_key") == F.max("text_key")).alias("one_text")))
    found: dict[str, list[tuple]] = {}
    for table in counts:
        for row in table.collect():
            found.setdefault(row.root, []).append((row.prefix, row.bytes, row.rows, row.one_text))
    return {root: sorted(rows) for root, rows in found.items()}


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE,
                   group_tolerance: float = GROUP_TOLERANCE) -> list[str]:
    """Key prefixes that cut ``keys`` (``key``, ``text_key``, ``bytes``) into equal bytes."""
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    exact, loose = tolerance * total / shards, group_tolerance * total / shards
    splitters: dict[int, str] = {}
    # border -> (prefix that holds its target, bytes before that prefix, length to count at)
    open_borders = {k: ("", 0, PROBE_DIGITS) for k in range(1, shards)} if total else {}
    while open_borders:
        counted = _histogram(keys, {p: n for p, _, n in open_borders.values()})
        still_open = {}
        for border, (root, before, length) in open_borders.items():
            target = total * border / shards
            for prefix, size, rows, one_text in counted[root]:
                if before + size >= target:
                    break
                before += size
            after = before + size
            near = min(target - before, after - target)
            whole_group = one_text and length <= TEXT_DIGITS
            if near <= (loose if whole_group else exact) or rows == 1 or length >= 2 * TEXT_DIGITS:
                # "~" sorts after every digit, so this splitter lies behind the prefix.
                splitters[border] = prefix if target - before <= after - target else prefix + "~"
            elif whole_group:
                still_open[border] = (prefix, before, TEXT_DIGITS + PROBE_DIGITS)
            else:
                step = length + PROBE_DIGITS
                limit = TEXT_DIGITS if length < TEXT_DIGITS else 2 * TEXT_DIGITS
                still_open[border] = (prefix, before, min(step, limit))
        open_borders = still_open
    return [splitters[k] for k in sorted(splitters)]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    ``size`` is the text's UTF-8 bytes plus 16 for the row; a NULL text has none.
    Shards get near-equal total sizes, as far as single documents allow.  Equal texts share
    a shard where moving a border by 5% of a shard is enough for that.  Repeated
    rows each take a slot, NULL ids are placed like others, very long texts stay whole, an
    empty table stays empty, and columns of ``docs`` that have one of the added names are
    replaced.
    """
    given = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    text_key = _digits(F.coalesce("text", F.lit("")))
    docs = docs.select(  # the caller's columns travel in one struct, so no name clashes
        F.struct(*given).alias("document"), text_key.alias("text_key"),
        F.concat(text_key, _digits(F.col("doc_id"))).alias("key"),
        F.xxhash64("doc_id", "text").alias("order"),
        (F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + ROW_BYTES).alias("size"))
    keys = materialize(docs.select("key", "text_key", F.col("size").alias("bytes")), "shard-keys")
    splitters = find_splitters(keys, shards)
    borders = F.array(*map(F.lit, splitters)).cast("array<string>")
    shard = F.size(F.filter(borders, lambda s: s <= F.col("key")))
    return running_total(docs.withColumn("shard", shard), "shard", F.lit(1).cast("long"), "order",
                         keys.count()).select("document.*", "size", "shard",
                                              F.col("before").alias("slot"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place every row of ``documents`` in one of 40 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
