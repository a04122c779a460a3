"""Streaming and incremental jobs over a data folder.

Each job streams one table's files from the folder, runs until everything
available has been processed (``availableNow``) and returns what it
stored. Run again with the same store and checkpoint folders, a job picks up
only the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polltally.session import new_run_dir
from polltally.sources.snapshot import SnapshotStore
from polltally.sources.tables import read_candidates, read_poll_config
from polltally.streaming import listing_load, live_ranking, posts_votes, top_climbs
from polltally.streaming.sources import run_once, table_stream


def load_posts_stream(spark: SparkSession, posts_folder: str, page_url: str, votes_path: str,
                      checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Process the post captures available now; returns the stored votes."""
    run_once(posts_votes.start(table_stream(spark, posts_folder, "posts", file_glob),
                               page_url, votes_path, checkpoint))
    return posts_votes.read_votes(spark, votes_path)


def update_live_ranking(spark: SparkSession, votes_folder: str, candidates: DataFrame, counts_path: str,
                        checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Count the votes available now; returns the leaderboard (r, c, ticker)."""
    run_once(live_ranking.start(table_stream(spark, votes_folder, "votes", file_glob),
                                candidates, counts_path, checkpoint))
    return live_ranking.leaderboard(spark, counts_path)


def report_climbs(spark: SparkSession, votes_folder: str, candidates: DataFrame, out: str, checkpoint: str,
                  places: int = 10, file_glob: str | None = None) -> DataFrame:
    """Report the climbs that the votes available now bring; returns all so far."""
    run_once(top_climbs.start(table_stream(spark, votes_folder, "votes", file_glob), candidates, out, checkpoint, places))
    return top_climbs.reported(spark, out)


def load_listing_incrementally(spark: SparkSession, pages_folder: str, page_url: str, store_root: str,
                               checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Load the page fetches that arrived since the last run; returns the
    stored votes, equal to a full load of every fetch seen so far."""
    store = SnapshotStore(spark, store_root)
    run_once(listing_load.start(table_stream(spark, pages_folder, "listing_pages", file_glob),
                                page_url, store, checkpoint))
    return listing_load.stored_votes(store)


def streaming_posts_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = read_poll_config(spark, data_dir)
    run = new_run_dir(spark, "posts-stream")
    return load_posts_stream(spark, data_dir, cfg.page_url, f"{run}/votes", f"{run}/checkpoint",
                             file_glob="posts.parquet")


def streaming_votes_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "live-ranking")
    return update_live_ranking(spark, data_dir, read_candidates(spark, data_dir), f"{run}/counts",
                               f"{run}/checkpoint", file_glob="votes.parquet")


def streaming_listing_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Follow the folder's page fetches as a stream; returns the stored votes.

    Progress is kept within ``store``: another run with the same one goes on where
    the last stopped. Without it, a new store is filled."""
    store = store or new_run_dir(spark, "listing")
    return load_listing_incrementally(spark, data_dir, read_poll_config(spark, data_dir).page_url, store, f"{store}/loads/progress",
                                      file_glob="listing_pages*.parquet")


def incremental_listing_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the page fetches that are new since the last run on ``store``; returns
    the stored votes, equal to a full load of all fetches seen so far."""
    return streaming_listing_ingest(spark, data_dir, store)


def live_top_climbs(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Each vote that brought its candidate to a better place in the top."""
    run = new_run_dir(spark, "climbs")
    return report_climbs(spark, data_dir, read_candidates(spark, data_dir), f"{run}/reports", f"{run}/checkpoint",
                         places, file_glob="votes.parquet")
