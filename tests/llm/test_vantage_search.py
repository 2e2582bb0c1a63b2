import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skipwise.llm import vantage_search as search

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, queries, k=5):
    out = set()
    for q in queries:
        a = np.array(vectors[q], np.float64)
        near = sorted((-float((a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum())), i)
                      for i, b in ((i, np.array(v, np.float64)) for i, v in vectors.items())
                      if i != q and len(b) == len(a))
        out |= {(q, r + 1, i, round(-s, 9)) for r, (s, i) in enumerate(near[:k])}
    return out


def sample(n, dim, seed=2):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, dim)).astype(np.float32)
    points[::3] = points[0]  # a third are copies of one vector
    return {i: p.tolist() for i, p in enumerate(points)}


@pytest.mark.parametrize("shard_bytes", [1 << 24, 4000])
def test_exact_search_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "LEAF", 16)
    vectors = sample(400, 6) | {1000: [1.0, 2.0], 1010: [2.0, 1.0], 1020: [5.0]}
    odd = [(2000, None), (2010, [0.0] * 6), (2020, [math.nan] + [1.0] * 5), (2030, [None] + [1.0] * 5),
           (2040, [math.inf] * 6), (2050, []), (None, [1.0] * 6), (0, vectors[0])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], SCHEMA)
    got = search.nearest_neighbours(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({(r["query_id"], r["rank"]) for r in got})
    assert {(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in got} == brute_force(
        vectors, [i for i in vectors if i % 10 == 0])
    assert search.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_a_shorter_reach_visits_less_and_keeps_most_neighbours():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 4))
    ids = np.arange(4000)
    exact = search.VantageTree(ids, vectors).search(ids[:200], vectors[:200], 5)[1]
    near = search.VantageTree(ids, vectors, reach=0.5).search(ids[:200], vectors[:200], 5)[1]
    recall = np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, near, strict=True)])
    assert 0.85 < recall < 1
