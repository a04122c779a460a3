"""Competition ranking of candidates by vote count.

``rank() over (order by c desc)`` sends every candidate to one task. Keys are
free text, so the number of candidates is not bounded. Instead rank the
histogram of counts: candidates with equal counts share a rank, and a rank is
1 + the number of candidates with a strictly larger count. If the counts sum
to N, the histogram has at most sqrt(2N) rows (distinct counts c1 < c2 < ...
< ck need N >= k(k+1)/2), so it is ranked in one task and broadcast back:
about 1.1 million rows (18 MB) at 650 billion votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, by: str = "c", out: str = "r") -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly larger ``by``.

    Counts 42, 6, 6, 5 give ranks 1, 2, 2, 4. Rows with a null ``by`` get a
    null rank.
    """
    histogram = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("_rows"))
    larger = Window.orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        by, (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).cast("long").alias(out))
    return df.join(F.broadcast(ranks), by, "left")


def rank_groups(ranked: DataFrame, by: str = "c", rank_col: str = "r") -> DataFrame:
    """(r, c, tied, next_r): one row per distinct rank of a ranked table."""
    return (ranked.groupBy(rank_col, by).agg(F.count(F.lit(1)).alias("tied"))
            .withColumn("next_r", F.col(rank_col) + F.col("tied"))
            .select(rank_col, by, "tied", "next_r"))
