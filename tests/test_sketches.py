"""Approximate answers stay inside their error bounds at sf0.01 and on the
odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from polltally.operators import sketches
from polltally.sources.tables import read_votes


@pytest.fixture(params=["sf0.01", "odd"])
def votes(request, spark, data_root):
    return read_votes(spark, os.path.join(data_root, request.param))


def test_distinct_voters(votes):
    handle = F.when(F.col("twitter_id") != "", F.col("twitter_id"))
    exact = {r.ticker: r.n for r in votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
             .agg(F.count_distinct(handle).alias("n")).collect()}
    got = {r.ticker: r for r in sketches.approx_distinct_voters(votes).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        bound = 0.05 if n <= 100 else 0.10
        assert abs(got[key].est_voters - n) <= bound * n + 1e-9


def test_top_candidates(votes):
    counts = {r.ticker: r.c for r in votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    got = {r.ticker: r for r in sketches.approx_top_candidates(votes, tracked=4096).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, row in got.items():
        assert abs(counts[key] - row.est_c) <= 3.5 / 4096 * n
        assert row.share == pytest.approx(row.est_c / n)


def test_top_candidates_default_bound(votes):
    counts = {r.ticker: r.c for r in votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    got = {r.ticker: r.est_c for r in sketches.approx_top_candidates(votes).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n} | {
        k for k in got if counts[k] >= 0.009 * n}
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_vote_counts_never_below(votes):
    rows = sketches.approx_vote_counts(votes).collect()
    n = sum(r.c for r in rows)
    assert all(r.est_c >= r.c for r in rows)
    over = sum(1 for r in rows if r.est_c - r.c > 0.001 * n)
    assert over <= max(1, 0.01 * len(rows))
