"""Counting votes per candidate and building the candidate dimension.

Counts are aggregated before any join: the dimension's key is unique, so
joining the per-key counts gives the same answer as joining every vote, and
the partial (map-side) aggregation shrinks a hot key to one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vote_counts(votes: DataFrame) -> DataFrame:
    """(ticker, c): votes per non-null key, '' included; every row counts."""
    return (votes.where(F.col("ticker").isNotNull())
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("c")))


def labelled_counts(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, c, name): counts of keys the dimension knows, with its label.

    Keys compare exactly; '' matches a stored '' row, null never matches.
    """
    return vote_counts(votes).join(candidates.select("ticker", "name"), "ticker", "inner")


def first_seen_candidates(votes: DataFrame) -> DataFrame:
    """(ticker, name): each non-null key labelled with the fund of its
    lowest-id vote, copied exactly (even null).

    ``min_by`` is deterministic where ``first`` or ``dropDuplicates`` are not,
    and it aggregates partially, so a hot key is reduced before the shuffle.
    """
    return (votes.where(F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.min_by(F.struct("fund"), "id")["fund"].alias("name")))


def new_candidates(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, name): keys used by votes that the dimension lacks, each with
    the label of its earliest vote."""
    return first_seen_candidates(votes).join(candidates.select("ticker"), "ticker", "left_anti")


def merge_candidates(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, name, is_new): insert-if-absent merge; stored labels stay."""
    kept = candidates.select("ticker", "name", F.lit(False).alias("is_new"))
    added = new_candidates(votes, candidates).select("ticker", "name", F.lit(True).alias("is_new"))
    return kept.unionByName(added)
