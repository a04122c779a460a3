"""Each job's key columns identify its rows, on the odd tables."""

from __future__ import annotations

import os

import pytest

from polltally.plans import checks, leaderboard, loads, storage

KEYS = [
    (leaderboard.ranking_by_key, ["ticker"]), (leaderboard.vote_counts, ["ticker"]),
    (leaderboard.labelled_counts, ["ticker"]), (leaderboard.competition_rank, ["ticker"]),
    (leaderboard.first_seen_candidates, ["ticker"]), (leaderboard.order_tally, ["pos"]),
    (leaderboard.label_votes, ["id"]), (leaderboard.attach_standing, ["id"]),
    (leaderboard.order_detail, ["pos"]), (leaderboard.new_candidates, ["ticker"]),
    (leaderboard.section_label, ["ticker"]), (leaderboard.section_headers, ["section"]),
    (leaderboard.section_row_numbers, ["section", "row_no"]), (leaderboard.candidate_section, ["row_no"]),
    (leaderboard.tie_groups, ["r"]), (checks.label_variants, ["ticker", "fund"]),
    (checks.repeat_voters, ["twitter_id"]), (checks.switched_voters, ["twitter_id"]), (checks.repeated_posts, ["first_id"]),
    (checks.votes_outside_window, ["id"]), (checks.unmatched_votes, ["ticker"]),
    (checks.unused_candidates, ["ticker"]), (checks.candidate_label_drift, ["ticker"]),
    (checks.ranking_distinct_voters, ["ticker"]), (checks.comment_stats_by_candidate, ["ticker"]),
    (checks.approx_distinct_voters, ["ticker"]), (checks.approx_top_candidates, ["ticker"]),
    (checks.approx_vote_counts, ["ticker"]), (checks.vote_validation, ["id"]),
    (checks.comment_terms, ["ticker", "pos"]), (checks.daily_votes, ["ticker", "day"]),
    (checks.late_vote_share, ["ticker"]),
    (loads.candidate_key, ["id"]), (loads.decode_lines, ["id"]), (loads.line_count, ["id"]),
    (loads.posts_to_votes, ["id"]), (loads.page_refetch_dedup, ["page_no"]),
    (loads.page_status_check, ["page_no"]), (loads.align_posts, ["page_no", "pos"]),
    (loads.assign_vote_ids, ["page_no", "pos"]), (loads.ingest_listing, ["id"]),
    (storage.snapshot_write, ["id"]), (storage.merge_candidates, ["ticker"]),
    (storage.csv_export, ["id"]), (storage.csv_bom_export, ["id"]),
]


@pytest.mark.parametrize("job,key", KEYS, ids=[j.__name__ for j, _ in KEYS])
def test_key_is_unique(spark, data_root, job, key):
    df = job(spark, os.path.join(data_root, "odd"))
    assert df.count() == df.select(*key).distinct().count()
