"""Nearest neighbours against brute force over generated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmend.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, node string, score string"


def _exact(rows, query, nearest):
    ids = np.array([r[0] for r in rows if r[0] != query])
    vectors = {r[0]: np.array(r[1], np.float32).astype(float) for r in rows}
    scores = np.array([vectors[query] @ vectors[i] for i in ids])
    return [int(ids[i]) for i in np.lexsort((ids, -scores))[:nearest]]


def _found(result):
    lists = {}
    for row in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        lists.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(lists[row["query_id"]])
    return lists


@pytest.mark.parametrize("stretch", [False, True])
def test_recall_against_brute_force(spark, stretch):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if stretch:
        vectors *= random.uniform(0.2, 5, size=(3000, 1))
    vectors[1000:1400] = vectors[1000]  # one vector repeated many times
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    found = _found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA),
                                      F.col("vec_id") % 50 == 0, nearest=10))
    assert sorted(found) == list(range(0, 3000, 50))
    hits = [len(set(_exact(rows, q, 10)) & set(got)) / 10 for q, got in found.items()]
    assert np.mean(hits) >= 0.95
    assert found[1050] == list(range(1000, 1010)) or stretch


def test_odd_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], None, None), (1, [1.0, 0.0], None, None), (2, [0.5, 0.5], None, None),
            (3, [-1.0, 0.0], None, None)]
    odd = [(4, None, None, None), (6, [0.0, 0.0], None, None), (8, [1.0, None], None, None),
           (10, [float("nan"), 1.0], None, None), (12, [float("inf"), 1.0], None, None),
           (None, [1.0, 1.0], None, None), (14, [1.0], None, None), (16, [], None, None)]
    table = spark.createDataFrame(good + odd + good[:2], SCHEMA)
    found = _found(nearest_neighbours(table, F.col("vec_id") % 2 == 0))
    assert found == {0: [1, 2, 3], 2: [0, 1, 3]}


def test_tables_without_pairs(spark):
    for rows in ([], [(0, [1.0, 2.0], None, None)], [(0, None, None, None)]):
        assert nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0
