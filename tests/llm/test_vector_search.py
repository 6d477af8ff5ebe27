"""Largest inner products against computing all of them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from feedlake.llm import vector_search
from feedlake.llm.vector_search import scaled_vectors, top_products


def brute_force(rows, k):
    ok = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
          if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ok:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, query_rows", [(0.0, 1 << 12), (1.5, 30)])
def test_same_as_all_products(spark, monkeypatch, spread, query_rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)  # the small one makes several blocks
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(6)]
    rows = []
    for i in range(400):
        size = math.exp(rng.gauss(0, spread))
        rows.append((i, [size * (c + rng.gauss(0, 0.3)) for c in rng.choice(centres)]))
    rows += [(1000 + i, centres[0]) for i in range(60)]  # ties
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan]), (2030, [math.inf]), (2040, []), (None, [1.0]),
             (2050, [0.5] * 30), (2060, [0.0] * 24)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, length int")
    vectors = scaled_vectors(table, "embedding")
    got = top_products(spark, vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    vectors = scaled_vectors(table, "embedding")
    assert top_products(spark, vectors, F.col("vec_id") == 0).collect() == [(0, 1, 3, -1024 * 1024)]
    assert top_products(spark, vectors.limit(0), F.col("vec_id") == 0).count() == 0
