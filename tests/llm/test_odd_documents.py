"""Documents and columns that once stopped an operator or were lost by it."""

import corpus_pipeline
from logmend.llm import mixing, pii, sharding, substring_dedup

CLASHING = ("doc_id long, text string, source string, n_chars int, before string, pass string, "
            "row string, _id string, _text string, _key string, _spans string, _ranges string, "
            "score string, predicted string, document string, spread string, text_key string")


def clashing(spark, rows):
    """Rows with columns named like those that operators use inside."""
    extra = CLASHING.count(",") - 3
    return spark.createDataFrame([(*r, len(r[1] or ""), *["mine"] * extra) for r in rows], CLASHING)


def test_numbers_of_any_length_are_no_addresses():
    text = "0" * 5000 + "1.1.1.1 and 000.00.0.01 and " + "9" * 5000 + ".1.1.1"
    assert [(k, text[a:b][-7:]) for k, a, b, _ in pii.find_spans(text) if k == "ip"] == [
        ("ip", "1.1.1.1"), ("ip", ".00.0.01"[-7:])]


def test_columns_of_the_caller_stay(spark):
    docs = clashing(spark, [(i, f"some words of text {i}", "s") for i in range(30)])
    mine = docs.columns[4:]
    for result in (sharding.shard_documents(docs, 3), mixing.mixed_texts(docs),
                   substring_dedup.remove_copied_spans(docs)):
        assert set(docs.columns) <= set(result.columns)
        assert {tuple(r) for r in result.select(*mine).collect()} == {("mine",) * len(mine)}


def test_mix_counts_every_row_by_itself(spark):
    rows = [(None, f"no id {i} " * 20, None) for i in range(20)]
    rows += [(5, "twice the same " * 20, "b")] * 2 + [(6, None, "b"), (7, "", None)]
    docs = clashing(spark, rows)
    mixed = mixing.mixed_texts(docs, block_words=8, share=2.0)
    words = {r.source: r.n for r in mixed.selectExpr("source", "size(split(trim(text), ' +')) n")
             .groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()}
    assert words == {None: 2 * 20 * 60, "b": 2 * 2 * 60}  # twice all the words of each source


def test_dedup_stages_keep_one_row_of_repeated_and_nameless_copies(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text, "a")] * 3 + [(None, text, "a"), (2, "other", "b"), (None, None, "b"), (3, "", "b")]
    kept = corpus_pipeline.drop_exact_copies(spark, clashing(spark, rows), "")
    assert sorted(r.text or "" for r in kept.collect()) == ["", "other", text]
    near = clashing(spark, [(None, text, "a"), (None, text + " end", "a"), (4, "other", "b")])
    kept = corpus_pipeline.drop_near_copies(spark, near, "")
    assert kept.count() == 2 and kept.columns == near.columns
    assert corpus_pipeline.drop_exact_copies(spark, near.limit(0), "").count() == 0
