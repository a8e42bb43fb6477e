"""Hard negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmend.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def all_pairs(rows, is_anchor, positives=5, negatives=5, least=80):
    """The same result by scoring every anchor with every row."""
    rows = list({(i, label, tuple(v)) for i, label, v, _ in rows
                 if None not in (i, label, v) and None not in v})
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        others = sorted((-score(anchor[2], r[2]), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for p, pid, _ in [o for o in others if o[2] == anchor[1]][:positives]:
            fitting = [o for o in others if o[2] != anchor[1]
                       and least * -p <= 100 * -o[0] <= 100 * -p][:negatives]
            found |= {(anchor[0], pid, rank, n[1], -p, -n[0]) for rank, n in enumerate(fitting, 1)}
    return found


def mined(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = hn.mine_hard_negatives(table, F.col("vec_id") % 4 == 0, **options).collect()
    assert len(result) == len(set(map(tuple, result)))
    return set(map(tuple, result))


def random_rows(seed, count, size=20, spread=60):
    random = np.random.default_rng(seed)
    centres = random.normal(0, spread, (4, size))
    vectors = (centres[random.integers(0, 4, count)] + random.normal(0, spread / 2, (count, size)))
    return [(i, int(label), v.tolist(), "x") for i, (label, v) in
            enumerate(zip(random.integers(0, 3, count), vectors.astype(int)))]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rows = random_rows(seed, 250)
    assert mined(spark, rows) == all_pairs(rows, lambda i: i % 4 == 0)


def test_several_blocks_of_anchors_and_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hn, "TASK_ROWS", 7)
    monkeypatch.setattr(hn, "TASK_ANCHORS", 5)
    rows = random_rows(3, 200)
    assert mined(spark, rows, positives=2, negatives=3, least_percent=60) == all_pairs(
        rows, lambda i: i % 4 == 0, 2, 3, 60)


def test_odd_rows(spark):
    same = [(100 + i, i % 2, [5, 5, 1], "y") for i in range(40)]  # ties only
    rows = same + same[:10] + [
        (None, 1, [5, 5, 1], "a"), (4, None, [5, 5, 1], "a"), (8, 1, None, "a"),
        (12, 1, [5, None, 1], "a"), (16, 1, [0, 0, 0], "a"), (20, 0, [9, 9], None),
        (20, 1, [4, 6, 2], "a"), (24, 0, [], "a"), (28, 7, [-5, -5, -1], "a"),
        (32, 1, [3_000_000_000, 5, 1], "a"), (33, 0, [2_900_000_000, 5, 1], "a"),
        (35, 1, [2_999_999_999, 5, 1], "a")]
    padded = [(i, label, v and v + [0] * (3 - len(v)) if v != [] else [0, 0, 0], x)
              for i, label, v, x in rows]
    assert mined(spark, rows) == all_pairs(padded, lambda i: i % 4 == 0)


def test_nothing_to_mine(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(1, 1, [1], "a"), (2, 2, [1], "a")]) == set()
    assert mined(spark, [(4, 1, [1], "a"), (5, 2, [1], "a")]) == set()


def test_threshold_join_keeps_every_pair_over_the_threshold():
    random = np.random.default_rng(5)
    rows, anchors = (random.integers(-90, 90, (n, 24)) for n in (300, 40))
    exact = rows @ anchors.T
    for share in (0.2, 0.6, 0.9):
        least = (share * np.square(anchors).sum(axis=1)).astype(np.int64)
        places, scores = hn.scores_over(rows, anchors, least)
        assert (scores == exact[places]).all()
        missed = np.setdiff1d(np.arange(len(rows)), places)
        assert not (exact[missed] >= least).any()
    assert len(missed)
