"""From raw documents to a tokenised training mix, stage by stage.

Every stage takes the documents its predecessor kept and returns those it keeps, in the
same columns; the last one returns their tokens.  ``run`` writes each stage's documents
below the shared work folder and reads them back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm import bpe, exact_dedup, mixing, simhash, toxicity
from logmend.session import materialize


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` as structs ``document``, with the row's place in its file for its ``doc_id``.

    Deduplication then tells apart rows that repeat an id or have none, and the texts need
    not be written again for it.  Rows that were not read from files are written first.
    """
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs, "documents")
        file = docs.metadataColumn("_metadata")
    return docs.select(F.struct(file["file_path"], file["row_index"]).alias("doc_id"), "text",
                       F.struct("*").alias("document"))


def _kept(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose decision is ``kept``."""
    return rows.join(decisions.where("kept").select("doc_id"), "doc_id", "left_semi").select(
        "document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects; empty texts stay."""
    rows = docs.select("text", F.struct("*").alias("document"))
    model = toxicity.read_model(spark, sf_dir)
    return toxicity.score_toxicity(rows, model).where("predicted = 0").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts; NULL and empty texts are one group."""
    rows = _placed(docs)
    return _kept(rows, exact_dedup.find_duplicates(rows))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows = _placed(docs)
    first = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return _kept(rows, simhash.find_near_duplicates(rows).select("doc_id", first))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of each source up to its target; documents come back once per pass."""
    return mixing.mixed_rows(_placed(docs).select(F.col("doc_id").alias("row"), "document"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they decode to the same text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, tokenizer).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
