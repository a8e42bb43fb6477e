"""The repair against a direct row-by-row reading of its rules, on generated logs.

Generated logs mix NULL and repeated case ids, activities, times and
resources, future times, replays and ties, in few distinct values so that
keys collide often.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmend.operators import repair

AS_OF = dt.datetime(2026, 1, 1)
TIMES = [None, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10, 0, 0, 400000),
         dt.datetime(2025, 1, 1, 11), AS_OF, dt.datetime(2027, 6, 1)]
row = st.tuples(
    st.sampled_from([None, "A", "B", "c"]),
    st.sampled_from([None, "Pick", "Pack"]),
    st.sampled_from(TIMES),
    st.sampled_from([None, "r1", "r2", "R1"]),
)


def brute_force(rows):
    """The rules applied one row at a time."""
    valid = [(t if t is not None and t <= AS_OF else None) for _, (_, _, t, _) in rows]
    latest = {}
    for (eid, (case, _, _, _)), v in zip(rows, valid):
        if case is not None and v is not None:
            latest[case] = max(latest.get(case, v), v)
    new = [v if v is not None else (latest.get(r[1][0]) if r[1][0] is not None else None)
           for r, v in zip(rows, valid)]
    best = {}
    for (eid, (case, act, t, res)), nt in zip(rows, new):
        key = (case, act, nt)
        order = (t is None, t or dt.datetime.min, eid)
        if key not in best or order < best[key][0]:
            best[key] = (order, eid, case, act, nt, res)
    kept = [b[1:] for b in best.values()]
    counts = {}
    for _, _, act, _, res in kept:
        if res is not None:
            counts[(act, res)] = counts.get((act, res), 0) + 1
    modes = {}
    for (act, res), n in counts.items():
        cur = modes.get(act)
        if cur is None or (-n, res.encode()) < (-cur[1], cur[0].encode()):
            modes[act] = (res, n)
    out = set()
    for eid, case, act, nt, res in kept:
        if res is None and act is not None:
            res = modes[act][0] if act in modes else "Unknown"
        text = nt.strftime("%Y-%m-%d %H:%M:%S") if nt is not None else None
        out.add((eid, case, act, text, res))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=14))
def test_clean_matches_rules(spark, rows):
    numbered = [(i, r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, c, a, t, r, "Online", "North") for i, (c, a, t, r) in numbered],
        "event_id bigint, case_id string, activity string, timestamp timestamp_ntz, "
        "resource string, channel string, region string")
    got = {(r["event_id"], r["case_id"], r["activity"], r["timestamp"], r["resource"])
           for r in repair.clean_event_log(df, AS_OF).collect()}
    assert got == brute_force(numbered)


def test_deduplication_sorts_rows_only_after_the_shuffle(spark):
    log = spark.range(10).selectExpr("id event_id", "'A' case_id", "string(id % 2) activity", "'R' resource")
    kept = repair.dedupe_events(log, key=["case_id", "activity"])
    assert sorted(r.event_id for r in kept.collect()) == [0, 1]
    plan = kept._jdf.queryExecution().sparkPlan().toString() + kept._jdf.queryExecution().executedPlan().toString()
    after_shuffle = plan[plan.rindex("Exchange"):]
    assert "Sort" not in after_shuffle and "WindowGroupLimit" not in plan
