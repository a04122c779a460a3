"""Leaderboard and report jobs over the stored vote and candidate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polltally.operators import ranking as ranking_ops
from polltally.operators import report, standing, tally
from polltally.sources.tables import read_candidates, read_poll_config, read_votes

# The candidate whose section ``candidate_section`` shows by default: the
# most voted key of the sample poll.
DEFAULT_SECTION_TICKER = "Z9A0417K"
# The theme ``comment_search`` looks for by default: "low cost", a common reason.
DEFAULT_SEARCH_WORD = "低コスト"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_votes(spark, data_dir), read_candidates(spark, data_dir)


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard (r, c, name): competition rank, votes and stored label."""
    return report.ranking(*_tables(spark, data_dir))


def ranking_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard keyed by ticker (r, c, ticker)."""
    return report.ranking_by_key(*_tables(spark, data_dir))


def vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, c) per non-null key, without the dimension."""
    return tally.vote_counts(read_votes(spark, data_dir))


def labelled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, c, name) for keys the dimension knows."""
    return tally.labelled_counts(*_tables(spark, data_dir))


def competition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, c, name, r): labelled counts with their competition rank."""
    return ranking_ops.competition_rank(tally.labelled_counts(*_tables(spark, data_dir)))\
        .select("ticker", "c", "name", "r")


def first_seen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, name): the dimension rebuilt from votes, first label wins."""
    return tally.first_seen_candidates(read_votes(spark, data_dir))


def tally_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """(c, name): unranked counts, most first, ties by key."""
    return report.tally_by_name(*_tables(spark, data_dir))


def order_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pos, ticker, c, name): counts with their place in leaderboard order."""
    return report.order_tally(*_tables(spark, data_dir))


def label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of known keys with the stored label beside the voter's line."""
    return report.label_votes(*_tables(spark, data_dir))


def attach_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, ticker, c, r) for every labelled vote."""
    return report.attach_standing(*_tables(spark, data_dir))


def comment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled vote's reason with count and label, in report order."""
    return report.comment_listing(*_tables(spark, data_dir))


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vote report rows with rank, count, key and label, in report order."""
    return report.detail_report(*_tables(spark, data_dir))


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """(pos, id, c, ticker, tweet_at): each labelled vote's report position."""
    return report.order_detail(*_tables(spark, data_dir))


def new_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that votes use but the dimension lacks, with first labels."""
    return tally.new_candidates(*_tables(spark, data_dir))


def section_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, r, section) for every ranked candidate."""
    return report.section_labels(*_tables(spark, data_dir))


def section_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(section, r, fund, c): the header printed above each section."""
    return report.section_headers(*_tables(spark, data_dir))


def section_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(section, row_no, id, ticker, tweet_at) for every report row."""
    return report.section_row_numbers(*_tables(spark, data_dir))


def candidate_section(spark: SparkSession, data_dir: str, ticker: str = DEFAULT_SECTION_TICKER) -> DataFrame:
    """One candidate's report section with row numbers."""
    return report.candidate_section(*_tables(spark, data_dir), ticker)


def tie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(r, c, tied, next_r): how many candidates share each rank."""
    ranked = report.ranked_tally(*_tables(spark, data_dir))
    return ranking_ops.rank_groups(ranked).orderBy("r")


def comment_search(spark: SparkSession, data_dir: str, word: str = DEFAULT_SEARCH_WORD) -> DataFrame:
    """Labelled votes whose reason mentions a word, with rank and label."""
    return report.comment_search(*_tables(spark, data_dir), word)


def cumulative_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard at the end of each poll day."""
    cfg = read_poll_config(spark, data_dir)
    return standing.cumulative_standing(read_votes(spark, data_dir), read_candidates(spark, data_dir),
                                        cfg.opens_at.date(), cfg.closes_at.date())


def standing_when_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vote's candidate stood just before the vote was cast."""
    return standing.standing_when_cast(*_tables(spark, data_dir))
