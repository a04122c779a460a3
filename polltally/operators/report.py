"""Leaderboard and per-vote report rows.

The tally is computed once per plan and joined back to the votes. Spark's
adaptive execution chooses a broadcast when the tally is small at run time
and otherwise a sort-merge join whose skewed partition (the hot candidate)
it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polltally.functions.text import decode_lines
from polltally.operators.ranking import competition_rank
from polltally.operators.sequence import number_rows, running_total
from polltally.operators.tally import labelled_counts

DETAIL_COLUMNS = ["r", "c", "ticker", "fund", "name", "twitter_id", "comment", "tweet_at"]


def ranked_tally(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, c, name, r) for every candidate with at least one vote."""
    return competition_rank(labelled_counts(votes, candidates), "c", "r")


def ranking(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Leaderboard (r, c, name), ordered by rank then key."""
    return ranked_tally(votes, candidates).orderBy("r", "ticker").select("r", "c", "name")


def ranking_by_key(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Leaderboard keyed by ticker (r, c, ticker), ordered by rank then key."""
    return ranked_tally(votes, candidates).orderBy("r", "ticker").select("r", "c", "ticker")


def tally_by_name(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Unranked counts (c, name), most first; grouped by key, never by label."""
    return (labelled_counts(votes, candidates)
            .orderBy(F.col("c").desc(), "ticker").select("c", "name"))


def order_tally(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(pos, ticker, c, name): 1-based place by count desc, then key."""
    order = [F.col("c").desc(), F.col("ticker")]
    return (running_total(labelled_counts(votes, candidates), order, F.lit(1), "pos")
            .orderBy("pos").select("pos", "ticker", "c", "name"))


def label_votes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every vote whose key the dimension knows, with the stored label."""
    labels = candidates.select("ticker", F.col("name").alias("label"))
    return (votes.join(labels, "ticker", "inner")
            .select("id", "ticker", "label", "fund", "twitter_id", "name", "comment", "tweet_at"))


def standing_rows(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each labelled vote with its candidate's count, rank and stored label:
    (id, ticker, c, r, label, name, twitter_id, comment, tweet_at)."""
    tally = ranked_tally(votes, candidates).withColumnRenamed("name", "label")
    return votes.join(tally, "ticker", "inner").select(
        "id", "ticker", "c", "r", "label", "name", "twitter_id", "comment", "tweet_at")


def attach_standing(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(id, ticker, c, r) for every labelled vote."""
    return standing_rows(votes, candidates).select("id", "ticker", "c", "r")


def report_order() -> list:
    """Count desc, key, time text (nulls first), id: binary text order."""
    return [F.col("c").desc(), F.col("ticker").asc(), F.col("tweet_at").asc_nulls_first(), F.col("id").asc()]


def detail_rows(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Unordered report rows with the vote id:
    (id, r, c, ticker, fund, name, twitter_id, comment, tweet_at), where
    fund is the stored label, not the voter's own line."""
    return standing_rows(votes, candidates).select(
        "id", "r", "c", "ticker", F.col("label").alias("fund"), "name", "twitter_id", "comment", "tweet_at")


def detail_report(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Report rows in report order: count desc, key, time text, id."""
    return detail_rows(votes, candidates).orderBy(*report_order()).select(*DETAIL_COLUMNS)


def comment_listing(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(c, fund, name, twitter_id, comment, tweet_at) in report order."""
    return (detail_rows(votes, candidates).orderBy(*report_order())
            .select("c", "fund", "name", "twitter_id", "comment", "tweet_at"))


def order_detail(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(pos, id, c, ticker, tweet_at): 1-based place in report order."""
    rows = standing_rows(votes, candidates).select("id", "c", "ticker", "tweet_at")
    return running_total(rows, report_order(), F.lit(1), "pos").orderBy("pos").select(
        "pos", "id", "c", "ticker", "tweet_at")


def section_label(r: Column, ticker: Column) -> Column:
    """Section name: rank as decimal text, '_', key ('' key gives 'r_')."""
    return F.concat(r.cast("string"), F.lit("_"), ticker)


def section_labels(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(ticker, r, section) for every ranked candidate."""
    return ranked_tally(votes, candidates).select(
        "ticker", "r", section_label(F.col("r"), F.col("ticker")).alias("section"))


def section_headers(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(section, r, fund, c): one header per section, count desc then key."""
    return (ranked_tally(votes, candidates)
            .orderBy(F.col("c").desc(), "ticker")
            .select(section_label(F.col("r"), F.col("ticker")).alias("section"), "r",
                    F.col("name").alias("fund"), "c"))


def numbered_detail(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Report rows with ``section`` and ``row_no`` (1-based within the
    candidate by time text then id), numbered without one task per key."""
    rows = detail_rows(votes, candidates)
    numbered = number_rows(rows, ["ticker"], [F.col("tweet_at").asc_nulls_first(), F.col("id")], "row_no")
    return numbered.withColumn("section", section_label(F.col("r"), F.col("ticker")))


def section_row_numbers(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """(section, row_no, id, ticker, tweet_at) for every report row. Names and
    comments stay out of the numbering, which stores its rows on the way."""
    rows = standing_rows(votes, candidates).select("id", "r", "ticker", "tweet_at")
    numbered = number_rows(rows, ["ticker"], [F.col("tweet_at").asc_nulls_first(), F.col("id")], "row_no")
    return numbered.select(section_label(F.col("r"), F.col("ticker")).alias("section"), "row_no", "id", "ticker", "tweet_at")


def section_rows(votes: DataFrame, candidates: DataFrame, ticker: str) -> DataFrame:
    """The votes of one candidate with its count and rank from the whole
    leaderboard; the key filter reaches the vote scan."""
    standing = (ranked_tally(votes, candidates).where(F.col("ticker") == F.lit(ticker))
                .select("ticker", "c", "r"))
    return votes.where(F.col("ticker") == F.lit(ticker)).join(standing, "ticker", "inner")


def candidate_section(votes: DataFrame, candidates: DataFrame, ticker: str) -> DataFrame:
    """One candidate's section, in row order: (row_no, id, r, c, name,
    twitter_id, comment, tweet_at)."""
    rows = section_rows(votes, candidates, ticker)
    numbered = number_rows(rows, ["ticker"], [F.col("tweet_at").asc_nulls_first(), F.col("id")], "row_no")
    return numbered.orderBy("row_no").select(
        "row_no", "id", "r", "c", "name", "twitter_id", "comment", "tweet_at")


def comment_search(votes: DataFrame, candidates: DataFrame, word: str) -> DataFrame:
    """(id, r, c, ticker, fund, comment, tweet_at): labelled votes whose
    reason contains ``word`` (exact, case-sensitive), comment decoded to
    lines, in report order, for reading the reasons on one theme."""
    hits = detail_rows(votes, candidates).where(F.instr(F.col("comment"), word) > 0)
    return (hits.orderBy(*report_order())
            .select("id", "r", "c", "ticker", "fund", decode_lines("comment").alias("comment"), "tweet_at"))
