"""Load jobs: from fetched listing pages or captured posts to a stored
snapshot of votes and candidates, and the full run to the report."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from polltally.operators import pages as page_ops
from polltally.operators import posts as post_ops
from polltally.operators import report
from polltally.operators.tally import first_seen_candidates
from polltally.session import new_run_dir
from polltally.sources import exports
from polltally.sources.snapshot import SnapshotStore
from polltally.sources.tables import read_listing_pages, read_poll_config, read_posts, read_votes

QUARANTINE = "quarantine"


class RejectedPages(RuntimeError):
    """Raised in strict mode when any fetched page is rejected."""


@dataclass
class LoadResult:
    store: SnapshotStore
    snapshot_id: str

    def tables(self) -> tuple[DataFrame, DataFrame]:
        return self.store.read(self.snapshot_id)

    def quarantine(self) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.store.root}/snapshots/{self.snapshot_id}/{QUARANTINE}")


def _fail_on(rejected: DataFrame) -> None:
    bad = rejected.limit(5).collect()
    if bad:
        raise RejectedPages(f"rejected pages, first ones: {[(r.page_no, r.reason) for r in bad]}")


def stage_checked_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Parse and check the latest fetch of every page once, and write the
    result (element lists, no HTML) to ``folder``. Later steps read the
    written table, so the HTML pass is never repeated and a lost executor
    does not send the plan back to the raw pages."""
    page_ops.checked_latest_pages(pages).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def load_listing(spark: SparkSession, pages: DataFrame, page_url: str, store_root: str,
                 strict: bool = False) -> LoadResult:
    """Turn fetched listing pages into a new snapshot of votes and candidates.

    Rejected pages go to the snapshot's quarantine table; with ``strict`` any
    reject fails the run before a snapshot is written. The candidates are
    the first-seen labels of the written votes.
    """
    store = SnapshotStore(spark, store_root)
    staged = stage_checked_pages(spark, pages, f"{store.root}/staging/pages-{uuid.uuid4().hex[:12]}")
    rejected = page_ops.rejected_pages(staged)
    if strict:
        _fail_on(rejected)
    votes = page_ops.pages_to_votes(staged, page_url)
    snapshot_id = store.write(votes, first_seen_candidates, extra={QUARANTINE: rejected})
    return LoadResult(store, snapshot_id)


def ingest_listing(spark: SparkSession, data_dir: str, strict: bool = False, store: str | None = None) -> DataFrame:
    """The load job: fetched listing pages to the stored vote table and
    candidate dimension, replacing the previous snapshot of ``store``. Returns
    the stored votes."""
    cfg = read_poll_config(spark, data_dir)
    result = load_listing(spark, read_listing_pages(spark, data_dir), cfg.page_url,
                          store or new_run_dir(spark, cfg.store_name), strict)
    return result.tables()[0]


def write_reports(votes: DataFrame, candidates: DataFrame, path: str, partition_by_section: bool = True) -> None:
    """Write the ranking dataset (with headings) and the detail dataset
    (one folder per section)."""
    exports.write_report(report.ranking(votes, candidates), report.numbered_detail(votes, candidates),
                         path, partition_by_section)


def pages_to_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The whole run: fetched pages to a snapshot, then the ranking and the
    per-candidate report. Returns the detail report over the built tables."""
    cfg = read_poll_config(spark, data_dir)
    run = new_run_dir(spark, cfg.report_name)
    result = load_listing(spark, read_listing_pages(spark, data_dir), cfg.page_url, f"{run}/store", strict)
    votes, candidates = result.tables()
    write_reports(votes, candidates, f"{run}/report")
    return report.detail_report(votes, candidates)


def posts_to_votes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Captured post records to a snapshot of votes and first-seen
    candidates. Returns the stored votes."""
    cfg = read_poll_config(spark, data_dir)
    votes = post_ops.posts_to_votes(read_posts(spark, data_dir), cfg.page_url)
    store = SnapshotStore(spark, store or new_run_dir(spark, cfg.store_name))
    snapshot_id = store.write(votes, first_seen_candidates)
    return store.read(snapshot_id)[0]


def _posts(spark: SparkSession, data_dir: str):
    return read_posts(spark, data_dir)


def split_trim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, lines): each post's lines, split on LF and trimmed of Unicode White_Space."""
    return post_ops.split_trim_lines(_posts(spark, data_dir))


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, lines, n_lines): the non-empty trimmed lines of each post."""
    return post_ops.drop_blank_lines(_posts(spark, data_dir))


def drop_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, lines, dropped): non-empty lines without the campaign URL, and how many had it."""
    return post_ops.drop_link_lines(_posts(spark, data_dir), read_poll_config(spark, data_dir).page_url)


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, encoded): the kept lines of each post joined by the stored line token."""
    return post_ops.encode_lines(_posts(spark, data_dir), read_poll_config(spark, data_dir).page_url)


def extract_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, fund): the raw line after the first medal line with a non-empty next line."""
    return post_ops.extract_choice(_posts(spark, data_dir))


def extract_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, comment): the reason after the arrow with its following lines."""
    return post_ops.extract_comment(_posts(spark, data_dir), read_poll_config(spark, data_dir).page_url)


def complete_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, name, twitter_id): both kept when both are present, else both ''."""
    return post_ops.complete_authors(_posts(spark, data_dir))


def candidate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, fund, key): each vote's key, the choice before its first ASCII space."""
    return post_ops.candidate_keys(read_votes(spark, data_dir))


def decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, text): stored comments with each line token turned into LF."""
    return post_ops.decode_lines(read_votes(spark, data_dir))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, n): display lines of each stored comment."""
    return post_ops.line_count(read_votes(spark, data_dir))


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch with its page number read from the URL."""
    return page_ops.scan_pages(read_listing_pages(spark, data_dir))


def page_refetch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch per page number, with the number of fetches seen."""
    return page_ops.page_refetch_dedup(read_listing_pages(spark, data_dir))


def page_status_check(spark: SparkSession, data_dir: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Each kept page accepted or rejected, with the reason. Rejected pages are
    written to ``quarantine`` under ``out``; with ``strict`` any of them fails
    the run afterwards."""
    out = out or new_run_dir(spark, "page-check")
    page_ops.page_status_check(read_listing_pages(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    page_ops.rejected_pages(checked).write.mode("errorifexists").parquet(f"{out}/{QUARANTINE}")
    if strict:
        _fail_on(spark.read.parquet(f"{out}/{QUARANTINE}"))
    return checked


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of listing pages that gave no votes: the work list for fetching again."""
    return page_ops.listing_gaps(page_status_check(spark, data_dir))


def extract_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, bodies): post body texts of every fetched page with status 200."""
    return page_ops.extract_bodies(read_listing_pages(spark, data_dir))


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, authors): author name and handle of every user link."""
    return page_ops.extract_authors(read_listing_pages(spark, data_dir))


def extract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, times): trimmed time texts of every status element."""
    return page_ops.extract_times(read_listing_pages(spark, data_dir))


def align_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of accepted pages: the i-th body, author and time of each page."""
    return page_ops.aligned_posts(read_listing_pages(spark, data_dir))


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts of all accepted pages in one table, repeats kept."""
    return page_ops.aligned_posts(read_listing_pages(spark, data_dir))


def assign_vote_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_no, pos, id): each post's global listing position."""
    return page_ops.assign_vote_ids(read_listing_pages(spark, data_dir))
