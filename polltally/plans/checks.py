"""Data-check jobs: what the leaderboard drops, repeats, drift and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polltally.operators import quality, recovery, rings, sketches
from polltally.session import new_run_dir
from polltally.sources.tables import read_candidates, read_poll_config, read_votes


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct choice line per key with its votes, first id and the key's number of variants."""
    return quality.label_variants(read_votes(spark, data_dir))


def repeat_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles with two or more votes, with their votes, distinct candidates and first and last ids."""
    return quality.repeat_voters(read_votes(spark, data_dir))


def repeated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of votes equal in every column but id, with their copies and all ids."""
    return quality.repeated_posts(read_votes(spark, data_dir))


def votes_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes posted before the poll opened, after it closed, or with an unreadable time."""
    cfg = read_poll_config(spark, data_dir)
    return quality.votes_outside_window(read_votes(spark, data_dir), cfg.opens_at, cfg.closes_at)


def unmatched_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes the leaderboard drops (null key or key missing from the dimension), per key."""
    return quality.unmatched_votes(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def unused_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candidates that received no vote."""
    return quality.unused_candidates(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def candidate_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels that differ from the label of the key's earliest vote."""
    return quality.candidate_label_drift(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def ranking_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard counting each author once per candidate."""
    return quality.ranking_distinct_voters(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def comment_stats_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: votes, votes with a reason, comment lines and the longest comment."""
    return quality.comment_stats_by_candidate(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per key from HLL sketches, with exact vote counts."""
    return sketches.approx_distinct_voters(read_votes(spark, data_dir))


def approx_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding at least one percent of the votes, with approximate counts."""
    return sketches.approx_top_candidates(read_votes(spark, data_dir))


def approx_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of each key's votes, with the exact counts beside."""
    return sketches.approx_vote_counts(read_votes(spark, data_dir))


def vote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the votes, write the rows that break a rule to a quarantine
    table with their reason and the others, unchanged, to a passed table;
    returns the quarantine as written."""
    out = new_run_dir(spark, "validated")
    quality.write_validated(read_votes(spark, data_dir), out)
    return spark.read.parquet(f"{out}/{quality.QUARANTINE}")


def repeated_post_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member of a group of repeated posts: (first_id, id, copies)."""
    return quality.repeated_post_members(read_votes(spark, data_dir))


def daily_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per known candidate per UTC day of a readable post time."""
    return quality.daily_votes(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def ranking_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard over the votes posted inside the voting window."""
    cfg = read_poll_config(spark, data_dir)
    return quality.ranking_in_window(read_votes(spark, data_dir), read_candidates(spark, data_dir),
                                     cfg.opens_at, cfg.closes_at)


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used words in each known candidate's reasons."""
    return quality.comment_terms(read_votes(spark, data_dir), read_candidates(spark, data_dir))


def switched_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose last vote names another candidate than their first."""
    return quality.switched_voters(read_votes(spark, data_dir))


def late_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known candidate, its votes outside the voting window and their share."""
    cfg = read_poll_config(spark, data_dir)
    return quality.late_vote_share(read_votes(spark, data_dir), read_candidates(spark, data_dir),
                                   cfg.opens_at, cfg.closes_at)


def voter_rings(spark: SparkSession, data_dir: str, min_chars: int = 15) -> DataFrame:
    """Accounts tied together by identical reasons, a sign of arranged votes."""
    return rings.voter_rings(read_votes(spark, data_dir), min_chars)


def recover_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vote with an unknown key, the stored candidate that it likely meant."""
    return recovery.recover_votes(read_votes(spark, data_dir), read_candidates(spark, data_dir))
