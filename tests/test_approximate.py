"""Approximate and random queries against their stated bounds, and users' checks
against the same SQL run by DuckDB."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmend.operators import metrics
from logmend.plans import reports, sampling, validation
from logmend.plans.repair import cleaned_log
from logmend.sources.tables import check_rules
from tests.compare import duck
from tests.conftest import data_dir


def test_approx_cases_within_five_percent(spark):
    tables = data_dir("sf0.01")
    got = {r["channel"]: (r["events"], r["approx_cases"])
           for r in reports.approx_cases_per_channel(spark, tables).collect()}
    exact = dict(((c, (e, n)) for c, e, n in duck(tables).sql(
        "SELECT channel, count(*), count(DISTINCT case_id) FROM order_events GROUP BY channel"
    ).fetchall()))
    assert set(got) == set(exact)
    for ch, (events, approx) in got.items():
        e, n = exact[ch]
        assert events == e
        assert abs(approx - n) <= max(0.05 * n, 2)


def test_cycle_time_quantiles_rank_bounds(spark):
    tables = data_dir("sf0.01")
    rows = reports.cycle_time_quantiles(spark, tables).collect()
    per = metrics.case_spans(cleaned_log(spark, tables), ["channel", "region"]) \
        .where(F.col("first_ts").isNotNull()).select("channel", "cycle_hours").collect()
    by_channel: dict = {}
    for r in per:
        by_channel.setdefault(r["channel"], []).append(r["cycle_hours"])
    assert {(r["channel"], r["q"]) for r in rows} == \
        {(c, q) for c in by_channel for q in (0.5, 0.9, 0.99)}
    for r in rows:
        values = sorted(by_channel[r["channel"]])
        n = len(values)
        assert r["cases"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["hours"]]
        slack = 0.01 * n + 1
        assert any(abs(k - r["q"] * n) <= slack for k in ranks), (r, n)


def test_bernoulli_sample_shares(spark):
    tables = data_dir("sf0.01")
    sample = sampling.sample_rows_bernoulli(spark, tables)
    n = 46408
    got = sample.count()
    bound = 5 * (n * 0.02 * 0.98) ** 0.5 + 1
    assert abs(got - 0.02 * n) <= bound
    per = {r["channel"]: r["count"] for r in sample.groupBy("channel").count().collect()}
    exact = dict(duck(tables).sql(
        "SELECT channel, count(*) FROM order_events GROUP BY channel").fetchall())
    for ch, total in exact.items():
        expected = 0.02 * total
        sd = (total * 0.02 * 0.98) ** 0.5
        assert abs(per.get(ch, 0) - expected) <= 5 * sd + 1


def test_custom_checks_match_duckdb(spark):
    tables = data_dir("sf0.01")
    got = {r["check_name"]: (r["issue_count"], r["result"])
           for r in validation.run_custom_checks(spark, tables).collect()}
    con = duck(tables)
    con.execute("CREATE VIEW event_log AS SELECT * FROM order_events")
    for row in check_rules(spark, tables).collect():
        name, sql = row["check_name"], row["sql_text"]
        try:
            rel = con.sql(sql)
            cols = rel.columns
            rows = rel.fetchall()
        except Exception:
            assert got[name] == (None, "ERROR")
            continue
        if "result" in cols and "issue_count" in cols:
            rec = dict(zip(cols, rows[0]))
            assert got[name] == (rec["issue_count"], rec["result"])
        else:
            assert got[name] == (None, None)
    verdict = validation.quality_verdict(spark, tables).first()
    assert verdict["verdict"] == "FAIL"
    assert verdict["checks_voting"] == 5 + sum(1 for v in got.values() if v[1] is not None)
