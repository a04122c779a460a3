"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables, at sf0.01 and on the odd tables (nulls,
repeats, dirty keys). Ordered queries must also match row order."""

from __future__ import annotations

import os

import pytest

from polltally.plans import checks, leaderboard, leaderboard_sql, loads, pages_sql, posts_sql, quality_sql, storage, streams
from tests.conftest import duck, duck_rows, same_rows, spark_rows

CASES = [
    (leaderboard.ranking, leaderboard_sql.RANKING, True),
    (leaderboard.ranking_by_key, leaderboard_sql.RANKING_BY_KEY, True),
    (leaderboard.vote_counts, leaderboard_sql.VOTE_COUNTS, False),
    (leaderboard.labelled_counts, leaderboard_sql.LABELLED_COUNTS, False),
    (leaderboard.competition_rank, leaderboard_sql.COMPETITION_RANK, False),
    (leaderboard.first_seen_candidates, leaderboard_sql.FIRST_SEEN_CANDIDATES, False),
    (leaderboard.tally_by_name, leaderboard_sql.TALLY_BY_NAME, True),
    (leaderboard.order_tally, leaderboard_sql.ORDER_TALLY, True),
    (leaderboard.label_votes, leaderboard_sql.LABEL_VOTES, False),
    (leaderboard.attach_standing, leaderboard_sql.ATTACH_STANDING, False),
    (leaderboard.comment_listing, leaderboard_sql.COMMENT_LISTING, True),
    (leaderboard.detail_report, leaderboard_sql.DETAIL_REPORT, True),
    (leaderboard.order_detail, leaderboard_sql.ORDER_DETAIL, True),
    (leaderboard.new_candidates, leaderboard_sql.NEW_CANDIDATES, False),
    (leaderboard.section_label, leaderboard_sql.SECTION_LABEL, False),
    (leaderboard.section_headers, leaderboard_sql.SECTION_HEADERS, True),
    (leaderboard.section_row_numbers, leaderboard_sql.SECTION_ROW_NUMBERS, False),
    (leaderboard.candidate_section, leaderboard_sql.CANDIDATE_SECTION, True),
    (leaderboard.tie_groups, leaderboard_sql.TIE_GROUPS, True),
    (leaderboard.standing_when_cast, leaderboard_sql.STANDING_WHEN_CAST, False),
    (checks.label_variants, quality_sql.LABEL_VARIANTS, False),
    (checks.repeat_voters, quality_sql.REPEAT_VOTERS, False),
    (checks.repeated_posts, quality_sql.REPEATED_POSTS, False),
    (checks.votes_outside_window, quality_sql.VOTES_OUTSIDE_WINDOW, False),
    (checks.unmatched_votes, quality_sql.UNMATCHED_VOTES, False),
    (checks.unused_candidates, quality_sql.UNUSED_CANDIDATES, False),
    (checks.candidate_label_drift, quality_sql.CANDIDATE_LABEL_DRIFT, False),
    (checks.ranking_distinct_voters, quality_sql.RANKING_DISTINCT_VOTERS, False),
    (checks.comment_stats_by_candidate, quality_sql.COMMENT_STATS_BY_CANDIDATE, False),
    (checks.vote_validation, quality_sql.VOTE_VALIDATION, False),
    (loads.split_trim_lines, posts_sql.SPLIT_TRIM_LINES, False),
    (loads.drop_blank_lines, posts_sql.DROP_BLANK_LINES, False),
    (loads.drop_link_lines, posts_sql.DROP_LINK_LINES, False),
    (loads.encode_lines, posts_sql.ENCODE_LINES, False),
    (loads.extract_choice, posts_sql.EXTRACT_CHOICE, False),
    (loads.extract_comment, posts_sql.EXTRACT_COMMENT, False),
    (loads.complete_authors, posts_sql.COMPLETE_AUTHORS, False),
    (loads.candidate_key, posts_sql.CANDIDATE_KEY, False),
    (loads.decode_lines, posts_sql.DECODE_LINES, False),
    (loads.line_count, posts_sql.LINE_COUNT, False),
    (loads.posts_to_votes, posts_sql.POSTS_TO_VOTES, False),
    (storage.snapshot_write, leaderboard_sql.ALL_VOTES, False),
    (storage.merge_candidates, leaderboard_sql.MERGE_CANDIDATES, False),
    (storage.report_from_store, leaderboard_sql.RANKING, True),
    (storage.json_export, leaderboard_sql.DETAIL_REPORT, False),
    (storage.csv_export, leaderboard_sql.ALL_VOTES, False),
    (storage.csv_bom_export, leaderboard_sql.ALL_VOTES, False),
    (storage.tally_csv_export, leaderboard_sql.TALLY_BY_NAME, True),
    (streams.streaming_posts_votes, posts_sql.POSTS_TO_VOTES, False),
    (streams.streaming_votes_ranking, leaderboard_sql.RANKING_BY_KEY, False),
    (storage.report_export, leaderboard_sql.REPORT_EXPORT, False),
    (storage.report_headings, leaderboard_sql.REPORT_HEADINGS, True),
    (checks.repeated_post_members, quality_sql.REPEATED_POST_MEMBERS, False),
    (checks.daily_votes, quality_sql.DAILY_VOTES, False),
    (checks.ranking_in_window, quality_sql.RANKING_IN_WINDOW, False),
    (checks.comment_terms, quality_sql.COMMENT_TERMS, False),
    (leaderboard.comment_search, leaderboard_sql.COMMENT_SEARCH, True),
    (checks.switched_voters, quality_sql.SWITCHED_VOTERS, False),
    (checks.late_vote_share, quality_sql.LATE_VOTE_SHARE, False),
    (loads.page_scan, pages_sql.PAGE_SCAN, False),
    (loads.page_refetch_dedup, pages_sql.PAGE_REFETCH_DEDUP, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ + ("_" + c[0].__module__.split(".")[-1]) for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    path = os.path.join(data_root, folder)
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert len(got) == len(want)
    assert same_rows(got, want)
    if ordered:
        assert got == want


NUMBERED = [
    (leaderboard.order_tally, leaderboard_sql.ORDER_TALLY),
    (leaderboard.order_detail, leaderboard_sql.ORDER_DETAIL),
    (leaderboard.section_row_numbers, leaderboard_sql.SECTION_ROW_NUMBERS),
    (leaderboard.candidate_section, leaderboard_sql.CANDIDATE_SECTION),
]


@pytest.mark.parametrize("job,sql", NUMBERED, ids=[c[0].__name__ for c in NUMBERED])
def test_numbering_at_larger_scale(spark, data_root, job, sql):
    """Row numbers and positions span many slices at sf0.1."""
    path = os.path.join(data_root, "sf0.1")
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert same_rows(got, want)
