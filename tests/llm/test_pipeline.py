"""The corpus pipeline's stages on a small table."""

from __future__ import annotations

import os

import corpus_pipeline
from logmend.llm import exact_dedup, mixing, simhash
from logmend.session import materialize


def test_stages_keep_columns_and_take_effect(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables), "stage")
        kept[name] = docs
        if name != "tokens":
            assert docs.columns == columns
    assert kept["exact dedup"].groupBy("text").count().where("count > 1").isEmpty()
    assert kept["tokens"].where("not lossless").isEmpty()
    assert kept["tokens"].count() == kept["source mixing"].count() > 0


def test_stages_write_no_copy_of_the_texts(spark, monkeypatch):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001/documents.parquet"))
    written = []

    def watched(df, name="table"):
        written.append(df.schema.simpleString())
        return materialize(df, name)

    for module in (corpus_pipeline, exact_dedup, mixing, simhash):
        monkeypatch.setattr(module, "materialize", watched)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.mix_to_weights):
        stage(spark, docs, "")
    assert written and not [columns for columns in written if "text:" in columns]
