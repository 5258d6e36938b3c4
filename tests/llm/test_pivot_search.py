"""The search returns what scoring every pair returns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import pivot_search
from casebook.llm.pivot_search import nearest_vectors, usable


def expected(vectors, queries, k):
    out = []
    for q, x in sorted(queries.items()):
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("rows", [1, 4, 300])
def test_matches_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(pivot_search, "_CANDIDATES", 70)
    monkeypatch.setattr(pivot_search, "_QUERIES", 9)
    draw = np.random.default_rng(rows)
    vectors = {i: draw.integers(-4, 5, 3 if i % 7 else 2).tolist() for i in range(rows)}
    df = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:3], (None, [1]), (999, None)], "id long, vector array<long>")
    got = nearest_vectors(df, df.filter("id % 5 = 0"), 5, 4)
    queries = {i: v for i, v in vectors.items() if i % 5 == 0}
    assert sorted(map(tuple, got.collect())) == expected(vectors, queries, 5)


def test_usable_vectors(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), (None,), ([float("nan")],), ([float("-inf")],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(usable("v")).collect()] == [True, False, False, False, False]


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, vector array<long>")
    assert nearest_vectors(df, df).count() == 0


def test_vectors_do_not_pass_through_the_driver(spark):
    df = spark.range(3000).selectExpr("id", "array(id % 7, id % 11) as vector")
    got = nearest_vectors(df, df.filter("id % 50 = 0"))
    assert len(got.collect()) == 300
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
