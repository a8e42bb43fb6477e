"""Exact samples against a brute-force sort, and their stability."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmend.functions.hashing import draw_bits
from logmend.operators import faults, sampling


def _log(spark):
    # Made-up rows: ids 0..1999, with ten copies of id 7 and three of id 11.
    base = spark.range(2000).select(F.col("id").alias("event_id"),
                                    F.concat(F.lit("C"), (F.col("id") % 97).cast("string"))
                                    .alias("case_id"))
    copies = base.where(F.col("event_id").isin(7, 11))
    extra = copies.where("event_id = 7")
    for _ in range(9):
        copies = copies.unionByName(extra)
    copies = copies.unionByName(base.where("event_id = 11"))
    return base.unionByName(copies)


def _brute(df, frac, seed, key):
    rows = df.withColumn("_v", draw_bits(seed, key)).collect()
    rows.sort(key=lambda r: (r["_v"], r[key]))
    k = sampling.sample_size(frac, len(rows))
    return sorted((r["event_id"], r["case_id"]) for r in rows[:k])


def test_exact_rows_match_brute_force(spark):
    log = _log(spark)
    for frac, seed in [(0.02, 1), (0.1, 7), (0.5, 3), (0.0, 1), (1.0, 1)]:
        got = sorted((r["event_id"], r["case_id"]) for r in
                     sampling.sample_rows_exact(log, frac, seed).collect())
        assert got == _brute(log, frac, seed, "event_id"), (frac, seed)


def test_boundary_inside_a_group_of_copies(spark):
    log = _log(spark)
    ranked = sorted(log.withColumn("_v", draw_bits(1, "event_id")).collect(),
                    key=lambda r: (r["_v"], r["event_id"]))
    first7 = next(i for i, r in enumerate(ranked) if r["event_id"] == 7)
    frac = (first7 + 4) / len(ranked)
    got = sampling.sample_rows_exact(log, frac, 1)
    assert got.count() == sampling.sample_size(frac, len(ranked))
    assert got.where("event_id = 7").count() == 4


def test_exact_sample_stable_under_repartition(spark):
    log = _log(spark)
    a = sorted(sampling.sample_rows_exact(log, 0.05, 9).collect())
    b = sorted(sampling.sample_rows_exact(log.repartition(7), 0.05, 9).collect())
    assert a == b


def test_sample_cases_exact(spark):
    log = _log(spark)
    cases = sorted({r["case_id"] for r in log.select("case_id").distinct().collect()},
                   key=lambda c: c.encode())
    picked = sampling.sample_cases(log, 0.1, 2)
    chosen = {r["case_id"] for r in picked.select("case_id").distinct().collect()}
    assert len(chosen) == sampling.sample_size(0.1, len(cases))
    expected = sorted(log.select("case_id").distinct().withColumn("_v", draw_bits(2, "case_id"))
                      .collect(), key=lambda r: (r["_v"], r["case_id"].encode()))[:len(chosen)]
    assert chosen == {r["case_id"] for r in expected}
    assert picked.count() == log.join(picked.select("case_id").distinct(), "case_id").count()


def test_bernoulli_size_is_near(spark):
    log = spark.range(100000).withColumnRenamed("id", "event_id")
    n = sampling.sample_rows_bernoulli(log, 0.02, seed=5).count()
    assert abs(n - 2000) <= 5 * (100000 * 0.02 * 0.98) ** 0.5 + 1


def test_injectors_label_and_keep_rows(spark):
    log = _log(spark).withColumns({
        "activity": F.when(F.col("event_id") % 3 == 0, F.lit("Picking")).otherwise(F.lit("Pack")),
        "timestamp": F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"),
        "resource": F.lit("r"), "channel": F.lit("Online"), "region": F.lit("North")})
    dirty = faults.inject_issues(log, rates={"wrong": 0.2})
    n = log.count()
    copies = log.where(F.col("case_id").isNotNull()).withColumn("_v", draw_bits(2, "case_id")) \
        .where(F.col("_v") / 4294967296.0 < 0.01).count()
    assert dirty.count() == n + copies
    labels = {r["issue_type"] for r in dirty.select("issue_type").distinct().collect()}
    assert {"MISSING_TIMESTAMP", "WRONG_SEQUENCE", "NULL_RESOURCE"} <= labels
    wrong = dirty.where(F.col("issue_type") == "WRONG_SEQUENCE")
    assert wrong.where(F.col("activity") != "Dispatch").count() == 0


def test_exact_injectors_pick_exact_counts(spark):
    log = spark.range(10100).select(
        F.col("id").alias("event_id"),
        F.concat(F.lit("C"), (F.col("id") % 500).cast("string")).alias("case_id"),
        F.when(F.col("id") % 2 == 0, F.lit("Picking")).otherwise(F.lit("Pack")).alias("activity"),
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("timestamp"),
        F.lit("r").alias("resource"))
    wrong = faults.inject_wrong_activity(log, frac=0.01, seed=3, exact=True)
    assert wrong.where(F.col("issue_type") == "WRONG_SEQUENCE").count() == \
        sampling.sample_size(0.01, 5050)
    missing = faults.inject_missing_timestamps(log, frac=0.02, seed=1, exact=True)
    assert missing.where(F.col("timestamp").isNull()).count() == sampling.sample_size(0.02, 10100)
    dup = faults.inject_duplicate_cases(log, frac=0.01, seed=2, exact=True)
    assert dup.where(F.col("issue_type") == "DUPLICATE_EVENT").select("case_id").distinct() \
        .count() == sampling.sample_size(0.01, 500)
    where = sampling.sample_rows_exact(log, 0.01, 3, where=F.col("activity") == "Picking")
    assert sorted(r[0] for r in where.select("event_id").collect()) == sorted(
        r[0] for r in wrong.where(F.col("issue_type") == "WRONG_SEQUENCE")
        .select("event_id").collect())


def test_case_filter_does_not_sort_the_events(spark):
    log = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (3, None)], "event_id long, case_id string")
    cases = spark.createDataFrame([("A",), ("A",), (None,), ("C",)], "case_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many cases
    try:
        kept = sampling.filter_cases(log, cases)
        assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, kept.collect())) == [(1, "A"), (1, "A")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
