"""Checks of the vote table and its dimension, for reviewing data before a
report: repeat voting, repeated captures, times outside the poll, keys the
leaderboard drops, labels that drifted and rows that break the load rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polltally.functions.text import LINE_TOKEN, candidate_key, line_count, strict_time
from polltally.operators.ranking import competition_rank


def _earliest(col: str):
    """Value of ``col`` on the lowest-id row of a group (null kept)."""
    return F.min_by(F.struct(col), "id")[col]


def _known(counted: DataFrame, candidates: DataFrame) -> DataFrame:
    """The counts of keys that the dimension holds. Joining counts in place of
    votes keeps a hot key out of any single task."""
    return counted.join(candidates.select("ticker"), "ticker", "left_semi")


def label_variants(votes: DataFrame) -> DataFrame:
    """(ticker, fund, votes, first_id, variants): every distinct choice line
    per key, with its votes, first id and the key's number of variants."""
    pairs = (votes.where(F.col("ticker").isNotNull() & F.col("fund").isNotNull())
             .groupBy("ticker", "fund")
             .agg(F.count(F.lit(1)).alias("votes"), F.min("id").alias("first_id")))
    variants = pairs.groupBy("ticker").agg(F.count(F.lit(1)).alias("variants"))
    return pairs.join(variants, "ticker").select("ticker", "fund", "votes", "first_id", "variants")


def repeat_voters(votes: DataFrame) -> DataFrame:
    """(twitter_id, votes, candidates, first_id, last_id) for handles with
    two or more votes; '' and null handles are left out."""
    return (votes.where(F.col("twitter_id").isNotNull() & (F.col("twitter_id") != ""))
            .groupBy("twitter_id")
            .agg(F.count(F.lit(1)).alias("votes"),
                 F.count_distinct("ticker").alias("candidates"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("votes") >= 2))


CONTENT_COLUMNS = ["ticker", "twitter_id", "name", "fund", "comment", "tweet_at"]


def repeated_posts(votes: DataFrame) -> DataFrame:
    """(first_id, copies, ids, ticker, twitter_id, tweet_at): groups of votes
    equal in every column but id (nulls equal), with two or more members.

    ``ids`` lists a whole group; see ``repeated_post_members`` for the long
    form that stays distributed however large a group grows.
    """
    return (votes.groupBy(*CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", "ids", "ticker", "twitter_id", "tweet_at"))


def repeated_post_members(votes: DataFrame) -> DataFrame:
    """(first_id, id, copies): one row per member of a repeated group."""
    groups = (votes.groupBy(*CONTENT_COLUMNS)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
              .where(F.col("copies") >= 2))
    cond = [votes[c].eqNullSafe(groups[c]) for c in CONTENT_COLUMNS]
    return votes.join(groups, cond).select("first_id", votes["id"], "copies")


def votes_outside_window(votes: DataFrame, opens_at: datetime, closes_at: datetime) -> DataFrame:
    """(id, ticker, tweet_at, status): votes whose time is unreadable
    ('unparsed') or outside [opens_at, closes_at] ('before', 'after')."""
    t = strict_time("tweet_at")
    status = (F.when(t.isNull(), "unparsed")
              .when(t < F.lit(opens_at), "before")
              .when(t > F.lit(closes_at), "after"))
    return (votes.select("id", "ticker", "tweet_at", status.alias("status"))
            .where(F.col("status").isNotNull()))


def unmatched_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, c, first_id, label): votes the leaderboard drops, grouped by
    key (null is one group): null keys and keys missing from the dimension."""
    grouped = (votes.groupBy("ticker")
               .agg(F.count(F.lit(1)).alias("c"), F.min("id").alias("first_id"),
                    _earliest("fund").alias("label")))
    return grouped.join(candidates.select("ticker"), "ticker", "left_anti")


def unused_candidates(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, name): stored candidates that received no vote."""
    used = votes.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return candidates.join(used, "ticker", "left_anti").select("ticker", "name")


def candidate_label_drift(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, stored_name, first_name, votes): stored labels that differ
    from the label of the key's earliest vote (null vs value differs)."""
    seen = (votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(_earliest("fund").alias("first_name"), F.count(F.lit(1)).alias("votes")))
    stored = candidates.select("ticker", F.col("name").alias("stored_name"))
    return (stored.join(seen, "ticker", "inner")
            .where(~F.col("stored_name").eqNullSafe(F.col("first_name")))
            .select("ticker", "stored_name", "first_name", "votes"))


def ranking_distinct_voters(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, r, voters, c, name): leaderboard by distinct authors.

    Distinct counting is rewritten by Spark into a (ticker, handle) shuffle
    followed by a per-key count, so a hot key is spread by handle.
    """
    handle = F.when(F.col("twitter_id") != "", F.col("twitter_id"))
    counted = (votes.where(F.col("ticker").isNotNull()).groupBy("ticker")
               .agg(F.count_distinct(handle).alias("voters"), F.count(F.lit(1)).alias("c")))
    labelled = counted.join(candidates.select("ticker", "name"), "ticker", "inner")
    return competition_rank(labelled, "voters", "r").select("ticker", "r", "voters", "c", "name")


def comment_stats_by_candidate(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, c, with_comment, lines, max_lines) per labelled candidate."""
    n = line_count("comment")
    grouped = votes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(F.col("comment") != "", 1)).alias("with_comment"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("lines"),
        F.max(n).alias("max_lines"),
    )
    return _known(grouped, candidates)


def validation_reason():
    """The first load rule a vote row breaks, or null."""
    t = strict_time("tweet_at")
    return (F.when(F.col("ticker").isNull(), "null ticker")
            .when(F.col("fund").isNull(), "null fund")
            .when(F.col("ticker") != candidate_key("fund"), "key mismatch")
            .when(t.isNull(), "bad time")
            .when(F.col("name").isNull() | F.col("twitter_id").isNull() | F.col("comment").isNull(),
                  "null text"))


def split_valid_votes(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed votes unchanged, rejected (id, reason) rows)."""
    checked = votes.withColumn("_reason", validation_reason())
    passed = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return passed, rejected


PASSED = "passed"
QUARANTINE = "quarantine"


def write_validated(votes: DataFrame, path: str) -> None:
    """Write ``passed`` (the votes that break no rule, unchanged) and
    ``quarantine`` (id, reason of the others) under ``path``."""
    passed, rejected = split_valid_votes(votes)
    passed.write.mode("errorifexists").parquet(f"{path}/{PASSED}")
    rejected.write.mode("errorifexists").parquet(f"{path}/{QUARANTINE}")


def vote_validation(votes: DataFrame) -> DataFrame:
    """(id, reason) for every vote that breaks a load rule."""
    return split_valid_votes(votes)[1]



def daily_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, day, c): votes of known keys per UTC day of a readable post
    time, to follow the campaign day by day."""
    t = strict_time("tweet_at")
    counted = (votes.where(t.isNotNull()).groupBy("ticker", F.to_date(F.substring("tweet_at", 1, 10)).alias("day"))
               .agg(F.count(F.lit(1)).alias("c")))
    return _known(counted, candidates)


def ranking_in_window(votes: DataFrame, candidates: DataFrame, opens_at: datetime, closes_at: datetime) -> DataFrame:
    """(ticker, r, c, name): the leaderboard over votes whose post time is
    readable and inside [opens_at, closes_at], to see how early, late and
    unreadable votes move the ranking."""
    t = strict_time("tweet_at")
    timely = votes.where(t.isNotNull() & (t >= F.lit(opens_at)) & (t <= F.lit(closes_at)))
    counted = (timely.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("c"))
               .join(candidates.select("ticker", "name"), "ticker", "inner"))
    return competition_rank(counted, "c", "r").select("ticker", "r", "c", "name")


def comment_terms(votes: DataFrame, candidates: DataFrame, top: int = 10) -> DataFrame:
    """(ticker, pos, term, n): the ``top`` most used words in the reasons of
    each known candidate, most used first, ties by term in binary order.

    Words are the pieces of a comment split on the line token and on runs of
    Unicode White_Space. Terms are counted per (key, term) with a partial
    aggregate, so only each candidate's vocabulary, not its votes, meets in
    one task for the final top-``top``.
    """
    words = F.split(F.replace(F.col("comment"), F.lit(LINE_TOKEN), F.lit(" ")), r"\p{IsWhite_Space}+", -1)
    terms = _known(votes.where(F.col("comment").isNotNull())
                   .select("ticker", F.explode(words).alias("term")).where(F.col("term") != "")
                   .groupBy("ticker", "term").agg(F.count(F.lit(1)).alias("n")), candidates)
    order = Window.partitionBy("ticker").orderBy(F.col("n").desc(), F.col("term"))
    return (terms.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= top)
            .select("ticker", F.col("pos").cast("long").alias("pos"), "term", "n"))


def switched_voters(votes: DataFrame) -> DataFrame:
    """(twitter_id, votes, first_id, first_ticker, last_id, last_ticker):
    authors (non-empty handle) whose highest-id vote names another key than
    their lowest-id vote (null keys compare as values)."""
    handle = F.col("twitter_id")
    per_author = (votes.where(handle.isNotNull() & (handle != ""))
                  .groupBy("twitter_id")
                  .agg(F.count(F.lit(1)).alias("votes"),
                       F.min("id").alias("first_id"), _earliest("ticker").alias("first_ticker"),
                       F.max("id").alias("last_id"), F.max_by(F.struct("ticker"), "id")["ticker"].alias("last_ticker")))
    return per_author.where(~F.col("first_ticker").eqNullSafe(F.col("last_ticker")))


def late_vote_share(votes: DataFrame, candidates: DataFrame, opens_at: datetime, closes_at: datetime) -> DataFrame:
    """(ticker, c, before, after, unparsed, outside_share) per known
    candidate: how many of its votes fall before the open, after the close or
    have no readable time, and their share of its votes."""
    t = strict_time("tweet_at")
    counted = votes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("c"),
        F.count(F.when(t < F.lit(opens_at), 1)).alias("before"),
        F.count(F.when(t > F.lit(closes_at), 1)).alias("after"),
        F.count(F.when(t.isNull(), 1)).alias("unparsed"))
    outside = (F.col("before") + F.col("after") + F.col("unparsed")) / F.col("c")
    return _known(counted, candidates).select("ticker", "c", "before", "after", "unparsed", outside.alias("outside_share"))
