"""Approximate answers for very large vote tables.

* Distinct authors per key: DataSketches HLL sketches (``hll_sketch_agg``),
  which stay small for the long tail of rarely used keys.
* Heavy keys: a frequent-items sketch (``approx_top_k``) of bounded size.
* Count lookups: a count-min sketch of ``depth x width`` cells built with
  ordinary aggregation, queried by a join of each key's cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def approx_distinct_voters(votes: DataFrame, lg_k: int = 12) -> DataFrame:
    """(ticker, est_voters, c): estimated distinct non-empty handles per key.

    ``lg_k = 12`` gives a relative standard error near 1.6%; small groups are
    counted exactly by the sketch's list mode.
    """
    handle = F.when(F.col("twitter_id") != "", F.col("twitter_id"))
    return (votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.hll_sketch_agg(handle, lg_k).alias("_sketch"), F.count(F.lit(1)).alias("c"))
            .select("ticker", F.hll_sketch_estimate("_sketch").cast("double").alias("est_voters"), "c"))


def approx_top_candidates(votes: DataFrame, share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """(ticker, est_c, share): keys holding at least ``share`` of the votes.

    One frequent-items sketch counts all keys; its estimates are off by at most
    3.5 / ``tracked`` of the votes, so a key at or above the share never gets
    lost and one a tenth below it never appears. Only keys that pass leave the
    sketch, at most about 1 / ``share``.
    """
    slack = 3.5 / tracked
    most = int(1 / (share - 2 * slack)) + 1
    summary = votes.where(F.col("ticker").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(ticker, {most}, {tracked})").alias("top"))
    keys = summary.select("n", F.explode("top").alias("t"))
    return (keys.select(F.col("t.item").alias("ticker"), F.col("t.count").cast("double").alias("est_c"), "n")
            .where(F.col("est_c") >= (share - slack) * F.col("n"))
            .select("ticker", "est_c", (F.col("est_c") / F.col("n")).alias("share")))


def count_min_sketch(votes: DataFrame, epsilon: float = 0.001, delta: float = 0.01,
                     key: str = "ticker") -> DataFrame:
    """(row, cell, n): a count-min sketch of the non-null keys.

    ``width = ceil(e / epsilon)`` cells per row and ``depth = ceil(ln(1 / delta))``
    rows bound each estimate above the exact count by at most epsilon * N with
    probability 1 - delta. The sketch has depth * width rows whatever the data
    size, and the per-task partial aggregation keeps the shuffle that small.
    """
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / delta))
    cells = _cells(F.col(key), depth, width)
    return (votes.where(F.col(key).isNotNull())
            .select(F.posexplode(cells).alias("row", "cell"))
            .groupBy("row", "cell").agg(F.count(F.lit(1)).alias("n")))


def _cells(key, depth: int, width: int):
    return F.array(*[F.pmod(F.xxhash64(F.lit(seed), key), F.lit(width)) for seed in range(depth)])


def estimate_counts(sketch: DataFrame, keys: DataFrame, epsilon: float = 0.001, delta: float = 0.01,
                    key: str = "ticker") -> DataFrame:
    """Add ``est_c`` to each row of ``keys``: the smallest sketch cell of its key."""
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / delta))
    probes = keys.select(key, F.posexplode(_cells(F.col(key), depth, width)).alias("row", "cell"))
    # The sketch has depth * width rows (13,595 by default) at any data size.
    estimates = (probes.join(F.broadcast(sketch), ["row", "cell"], "left")
                 .groupBy(key).agg(F.min(F.coalesce("n", F.lit(0))).alias("est_c")))
    return keys.join(estimates, key, "left")


def approx_vote_counts(votes: DataFrame, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """(ticker, est_c, c): count-min estimates with the exact counts beside."""
    exact = (votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("c")))
    sketch = count_min_sketch(votes, epsilon, delta)
    return estimate_counts(sketch, exact, epsilon, delta).select("ticker", "est_c", "c")
