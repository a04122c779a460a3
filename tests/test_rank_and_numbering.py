"""Competition ranks, running totals and row numbers against brute force,
including a key that holds a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from polltally.operators.ranking import competition_rank, rank_groups
from polltally.operators.sequence import number_rows, running_total


def test_ranks_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 42), ("b", 6), ("c", 6), ("d", 5)], "ticker string, c long")
    got = {r.ticker: r.r for r in competition_rank(df).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_sample_shaped_tally(spark):
    # Votes per key as in a small poll: 42, 6, 5, 4, 4, 3, 3, seven 2s and seventeen 1s.
    counts = [42, 6, 5, 4, 4, 3, 3] + [2] * 7 + [1] * 17
    df = spark.createDataFrame([(f"k{i:02d}", c) for i, c in enumerate(counts)], "ticker string, c long")
    ranks = {r.c: r.r for r in competition_rank(df).collect()}
    assert ranks == {42: 1, 6: 2, 5: 3, 4: 4, 3: 6, 2: 8, 1: 15}
    groups = [tuple(r) for r in rank_groups(competition_rank(df)).orderBy("r").collect()]
    assert groups[-1] == (15, 1, 17, 32)
    assert all(a[3] == b[0] for a, b in zip(groups, groups[1:]))


def _skewed(spark, n=3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randint(0, 40)}")
        t = None if i % 89 == 0 else f"2026-11-{rng.randint(1, 30):02d} {rng.randint(0, 23):02d}:00:00"
        rows.append((i, key, t, rng.randint(0, 25)))
    return spark.createDataFrame(rows, "id long, ticker string, tweet_at string, n long")


def test_number_rows_matches_window(spark):
    df = _skewed(spark).repartition(7)
    order = [F.col("tweet_at").asc_nulls_first(), F.col("id")]
    got = {r.id: r.row_no for r in number_rows(df, ["ticker"], order, "row_no").collect()}
    w = Window.partitionBy("ticker").orderBy(*order)
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_running_total_matches_window(spark):
    df = _skewed(spark)
    got = {r.id: r.total for r in running_total(df, [F.col("id")], "n", "total", inclusive=False).collect()}
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.id: r.t for r in df.select("id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("t")).collect()}
    assert got == want


def test_hot_key_is_split_across_tasks(spark):
    """The hot key's rows are numbered in several tasks, not one."""
    df = _skewed(spark, 6000)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = number_rows(df, ["ticker"], [F.col("tweet_at").asc_nulls_first(), F.col("id")], "row_no")
        tasks = (numbered.where(F.col("ticker") == "hot").select(F.spark_partition_id().alias("p"))
                 .distinct().count())
    finally:
        spark.conf.set(key, before)
    assert tasks > 1
