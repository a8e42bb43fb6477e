"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Equal blocks get equal integer names
and different blocks different ones.  Then each pair of adjacent names is named
the same way, over and over, until every document is left with one name.  Two
documents carry the same name exactly when their texts are identical.

A name is a 64-bit digest of what it stands for plus a rank.  The distinct
values are sorted out by digest, and where several values share one digest they
are ranked in sort order, so names never collide, whatever the digest does.
Only distinct values cross the network for this; copies are folded before the
shuffle, and no document or group of copies is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.session import materialize

BLOCK_BYTES = 4096


def name_values(rows: DataFrame, values: list[str],
                digest: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Replace the columns ``values`` by ``name``, equal exactly for equal values.

    ``digest`` may be any function of the columns; a weak one only makes more
    values share a digest and need a rank.
    """
    rows = rows.withColumn("digest", digest(*[F.col(c) for c in values]))
    distinct = rows.select("digest", *values).distinct()
    shared = materialize(distinct.groupBy("digest").count().where("count > 1").select("digest"),
                         "shared-digests")
    if shared.isEmpty():
        rank = F.lit(0)
    else:
        order = Window.partitionBy("digest").orderBy(*values)
        ranks = (distinct.join(shared, "digest", "left_semi")
                 .withColumn("rank", F.row_number().over(order)))
        ranks = ranks.select("rank", *[F.col(c).alias(f"_{c}") for c in ("digest", *values)])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("digest", *values)]
        rows = rows.join(ranks, same, "left").select(*rows.columns, "rank")
        rank = F.coalesce("rank", F.lit(0))
    name = F.struct("digest", rank.alias("rank"))
    return rows.withColumn("name", name).drop("digest", "rank", *values)


def text_blocks(text: Column, size: int) -> Column:
    """The UTF-8 bytes of a text in blocks of ``size``; one empty block for no text."""
    raw = F.coalesce(text, F.lit("")).cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.length(raw) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * size + 1, size))


def find_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                    digest: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` with the group of identical texts it is in.

    Columns: ``doc_id``; ``keep_id``, the largest ``doc_id`` of the group;
    ``group_size``; ``kept``, true for one row of each group; ``text_sha256``.

    A NULL text equals an empty one.  Of rows that repeat a ``doc_id`` and text
    one is kept.  A NULL ``doc_id`` stays only where its group has no other.
    An empty table gives an empty result; other columns are not read.
    """
    blocks = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        text_blocks(F.col("text"), block_bytes).alias("blocks"),
    ).select("row", F.size("blocks").alias("n"), "doc_id", "text_sha256",
             F.posexplode("blocks").alias("pos", "block"))
    first = F.col("pos") == 0
    level = materialize(
        name_values(blocks, ["block"], digest).withColumns(
            {c: F.when(first, F.col(c)) for c in ("doc_id", "text_sha256")}),
        "block-names")
    heads = level.where(first).select("row", "doc_id", "text_sha256")
    longest = level.agg(F.max("n")).first()[0] or 1

    left = F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left")
    right = F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right")
    level = level.select("row", "n", "pos", "name")
    identities, width = level.where("n = 1"), 1
    while width < longest:
        pairs = (level.where(F.col("n") > width)
                 .groupBy("row", "n", F.floor(F.col("pos") / 2).alias("half")).agg(left, right)
                 .withColumnRenamed("half", "pos"))
        level = materialize(name_values(pairs, ["left", "right"], digest), "pair-names")
        width *= 2
        identities = identities.unionByName(level.where(F.col("n") <= width))

    rows = materialize(heads.join(identities.select("row", "n", "name"), "row"), "identities")
    # Written, so that the join below reads both sides afresh and can split a hot group.
    groups = materialize(rows.groupBy("n", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return rows.join(groups, ["n", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical texts in the ``documents`` table."""
    return find_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
