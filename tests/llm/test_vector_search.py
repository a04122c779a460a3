"""Highest inner products against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from polltally.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, rank string"


def expected(rows, k):
    known = {(i, tuple(math.floor(256 * x) for x in v)) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, q in known:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in known if j != i)[:k]
            out += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 10_000])
def test_matches_all_pairs(spark, block):
    rng = random.Random(8)
    vector = lambda: [rng.choice([-1.0, -0.3, 0.0, 0.25, 0.5, rng.gauss(0, 1)]) for _ in range(6)]
    rows = [(i, vector(), "x") for i in range(120)]
    rows += [(i, [0.5] * 6, "x") for i in range(200, 240)] + [rows[5], rows[5], (5, vector(), "x")]
    rows += [(300, None, "x"), (305, [1.0, None], "x"), (310, [float("nan")] * 6, "x"), (315, [float("inf")] * 6, "x"),
             (320, [], "x"), (325, [0.0] * 6, "x"), (330, [2.0], "x"), (None, vector(), "x")]
    rows = [(i, None if v is None else [None if x is None else float(f"{x:.3g}") for x in v], s) for i, v, s in rows]
    table = spark.createDataFrame(rows, SCHEMA)
    exact = [(r.vec_id, r.embedding, r.rank) for r in table.collect()]
    found = top_products(table, table.where("vec_id % 5 = 0"), candidate_rows=block, query_rows=block)
    assert sorted(map(tuple, found.collect())) == expected(exact, 5)


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0], "x"), (5, [2.0], "x")], SCHEMA)
    assert [tuple(r) for r in top_products(one, one.where("vec_id = 5")).collect()] == [(5, 1, 1, 131072)]
    assert top_products(one.limit(0), one.limit(0)).collect() == []


def test_large_components_are_exact(spark):
    rows = [(0, [1.0], "x"), (1, [300_000.0], "x"), (2, [400_000.0], "x"), (5, [2.0 ** 26], "x"), (9, [-3.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    exact = [(r.vec_id, r.embedding, r.rank) for r in table.collect()]
    assert sorted(map(tuple, top_products(table, table.where("vec_id % 5 = 0")).collect())) == expected(exact, 5)


def test_scores_beyond_64_bits(spark):
    """One that is not among the best does no harm; others are an error."""
    table = spark.createDataFrame([(0, [-(2.0 ** 45)], "x"), (1, [2.0 ** 45], "x"), (2, [2.0 ** -8], "x")], SCHEMA)
    query = table.where("vec_id = 0")
    assert [tuple(r) for r in top_products(table, query, k=1).collect()] == [(0, 1, 2, -(2 ** 53))]
    with pytest.raises(Exception, match="too large"):
        top_products(table, query, k=2).collect()
