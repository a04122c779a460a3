"""The leaderboard through time: by day, by vote and from year to year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polltally.functions.text import strict_time
from polltally.operators.ranking import competition_rank
from polltally.operators.tally import first_seen_candidates, vote_counts


def cumulative_standing(votes: DataFrame, candidates: DataFrame, first: date, last: date) -> DataFrame:
    """(day, ticker, c_to_date, r) for every poll day from ``first`` to ``last``.

    A vote counts from the UTC day of its post time on, and from the first day
    if it is older. Votes without a readable time count on no day. A candidate
    is listed from its first vote on. Ranks are competition ranks within a day.

    Votes are counted per key and day first, so what follows has one row for
    each candidate and day however many votes there are.
    """
    day = F.greatest(F.to_date(F.substring("tweet_at", 1, 10)), F.lit(first))
    daily = (votes.where(strict_time("tweet_at").isNotNull()).select("ticker", day.alias("day")).where(F.col("day") <= F.lit(last))
             .groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("c"))
             .join(candidates.select("ticker"), "ticker", "left_semi"))
    listed = daily.groupBy("ticker").agg(F.min("day").alias("since")).select(
        "ticker", F.explode(F.sequence("since", F.lit(last))).alias("day"))
    so_far = Window.partitionBy("ticker").orderBy("day")
    standing = listed.join(daily, ["ticker", "day"], "left").select(
        "day", "ticker", F.sum(F.coalesce("c", F.lit(0))).over(so_far).alias("c_to_date"))
    # Ranks come from the counts that occur on a day, far fewer than candidates.
    larger = Window.partitionBy("day").orderBy(F.desc("c_to_date")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = standing.groupBy("day", "c_to_date").agg(F.count(F.lit(1)).alias("n")).select(
        "day", "c_to_date", (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).alias("r"))
    return standing.join(ranks, ["day", "c_to_date"]).select("day", "ticker", "c_to_date", "r")


def standing_when_cast(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(id, ticker, c_before, r_before): votes and rank of each vote's candidate
    just before the second in which the vote was cast.

    Votes of known keys with a readable time count. A candidate stands behind all
    that had more than its ``c`` votes, which are those that got their vote
    number ``c + 1`` at an earlier time. So ranks come from running counts within
    each vote number, with one row for a candidate at most, and no state of the
    whole leaderboard is ever rebuilt.
    """
    counted = votes.select("id", "ticker", strict_time("tweet_at").alias("at")).where(F.col("at").isNotNull()).join(
        candidates.select("ticker"), "ticker", "left_semi")
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # One row for a candidate and second, however many votes fall into it.
    seconds = counted.groupBy("ticker", "at").agg(F.count("*").alias("n"))
    seconds = seconds.withColumn("c_before", F.coalesce(F.sum("n").over(earlier("ticker")), F.lit(0)))
    reached = seconds.select("at", F.explode(F.sequence(F.col("c_before") + 1, F.col("c_before") + F.col("n"))).alias("number"))
    ahead = reached.groupBy("number", "at").agg(F.count("*").alias("m")).select(
        (F.col("number") - 1).alias("c_before"), "at", (F.coalesce(F.sum("m").over(earlier("number")), F.lit(0)) + 1).alias("r_before"))
    return counted.join(seconds.join(ahead, ["c_before", "at"]), ["ticker", "at"]).select("id", "ticker", "c_before", "r_before")


def year_comparison(votes: DataFrame, last_votes: DataFrame) -> DataFrame:
    """(ticker, name, r, c, last_r, last_c, climb): every key of either poll with
    its rank and votes in both. A key without votes has no rank. Its label is
    that of its first vote, of this poll if it has one."""
    def board(of: DataFrame, prefix: str) -> DataFrame:
        ranked = competition_rank(vote_counts(of), "c", "r").join(first_seen_candidates(of), "ticker")
        return ranked.select("ticker", *[F.col(c).alias(f"{prefix}{c}") for c in ("name", "r", "c")])

    both = board(votes, "").join(board(last_votes, "last_"), "ticker", "full")
    return both.select(
        "ticker", F.when(F.col("c").isNotNull(), F.col("name")).otherwise(F.col("last_name")).alias("name"),
        "r", F.coalesce("c", F.lit(0)).alias("c"), "last_r", F.coalesce("last_c", F.lit(0)).alias("last_c"),
        (F.col("last_r") - F.col("r")).alias("climb"))
