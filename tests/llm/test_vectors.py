"""Vector searches against brute force, with copies, ties and invalid vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from userlens.llm import neighbour_graph, sorted_lists


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (900, 12)).astype(float)
    vectors[100:140] = vectors[7]
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(bad)] + [(2000, [0.0] * 12)]
    return vectors, spark.createDataFrame(rows, "id long, vector array<double>")


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        out[q] = [(i, scores[i]) for i in order]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_graph_search_recall(table):
    vectors, df = table
    got = found(neighbour_graph.nearest_neighbours(df, df.where("id % 20 = 0"), k=10).collect())
    want = brute_force(vectors, range(0, 900, 20), 10)
    assert set(got) == set(want)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) > 0.95
    assert got[100] == want[100]


def test_graph_search_of_few_and_no_vectors(table):
    _, df = table
    few = df.where("id < 3")
    assert neighbour_graph.nearest_neighbours(few, few, k=10).count() == 6
    assert neighbour_graph.nearest_neighbours(few.limit(0), few.limit(0), k=10).count() == 0


def test_sorted_lists_are_exact(table):
    vectors, df = table
    whole = df.where("id < 2000").withColumn("vector", F.transform("vector", lambda x: x.try_cast("long")))
    got = found(sorted_lists.highest_scores(whole.where("id < 1000"), whole.where("id % 30 = 0 and id < 1000"), k=10).collect())
    assert got == brute_force(vectors, range(0, 900, 30), 10)
    few = whole.where("id < 3")
    assert sorted_lists.highest_scores(few, few, k=10).count() == 6
    assert sorted_lists.highest_scores(few.limit(0), few.limit(0), k=10).count() == 0
